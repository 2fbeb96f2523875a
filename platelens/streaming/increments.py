"""Shared helpers for streaming jobs: output locations, triggers and deduplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platelens.errors import CommitConflict
from platelens.sinks.tables import KeyedTable
from platelens.sinks.versions import VersionedFolder


@dataclass(frozen=True)
class StreamOutput:
    """Output location and trigger configuration for a streaming job.

    Attributes:
        folder: Directory on shared storage for the job's tables and checkpoint. It must not be
            used by any other job.
        every: Trigger interval, such as ``"10 minutes"``. If unset, the job processes all
            available data and stops.
    """

    folder: str
    every: str | None = None

    def path(self, table_name: str) -> str:
        """Return the path to one of the job's tables."""
        return f"{self.folder}/{table_name}"

    def pin(self, spark: SparkSession, **settings: str) -> None:
        """Persist the settings the job's state depends on, and raise if they differ on restart."""
        pinned = VersionedFolder(spark, self.path("settings"))
        if not pinned.version:
            pinned.commit(**settings)
        if pinned.record != settings:
            raise CommitConflict(
                f"{self.folder} was started with {pinned.record}, not {settings}"
            )

    def start(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and a batch key that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint yields new batch keys.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_fn(batch_df, f"{query_id}/{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.path("progress"))

    def keep_current(
        self, df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a keyed table.

        Rows are partially aggregated within each task before the shuffle. A retried micro-batch
        produces the same rows, so the upsert is idempotent.
        """
        KeyedTable(df.sparkSession, self.path(table_name), keys).create(df.schema)

        def upsert_batch(batch_df: DataFrame, _batch_key: str) -> None:
            KeyedTable(batch_df.sparkSession, self.path(table_name), keys).merge(
                batch_df
            )

        return self.start(df, upsert_batch, mode="update")


def first_seen(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, emitting one row when each value first appears.

    Spark's streaming deduplication shuffles all duplicates of a key to the same task.
    Deduplicating within each Arrow batch first keeps a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
