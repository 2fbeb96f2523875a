"""Persistent Parquet tables with atomic appends, merges and partition overwrites.

Plain Parquet has no ``MERGE`` and no atomic overwrite. These classes implement both using ordinary
DataFrame reads and writes plus a commit record that lists the table's data directories.

Streaming writes pass a ``batch_id``, which is committed with the data as ``increment``. This makes
them idempotent: a micro-batch replayed after a restart is not applied twice. The replayed batch is
still evaluated, because a stateful stream only saves its state when its rows are computed.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platelens.plans.ranking import first_per_key
from platelens.sinks.versions import VersionedFolder

DELETED_COLUMN = "_deleted"

_PARTITION_COLUMN = "period"


class _ParquetTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.folder.version > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.folder.commit(schema=schema.jsonValue())

    def _commit(self, batch_id: str | None, **entries) -> None:
        """Commit the written directories, unless this micro-batch was already committed."""
        if batch_id is None:
            self.folder.commit(**entries)
        elif batch_id != self.folder.record.get("increment"):
            self.folder.commit(increment=batch_id, **entries)

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.root}")
        return StructType.fromJson(self.folder.record["schema"])

    def _listed(self, entry: str) -> dict:
        return self.folder.record.get(entry, {})

    def _write(
        self, df: DataFrame, prefix: str, partition_by: str | None = None
    ) -> str:
        subfolder = self.folder.new_subfolder(prefix)
        df.write.parquet(self.folder.path(subfolder), partitionBy=partition_by)
        return subfolder

    def _read(self, schema: StructType, *subfolders: str) -> DataFrame:
        if not subfolders:
            null_columns = [
                F.lit(None).cast(field.dataType.simpleString()) for field in schema
            ]
            return (
                self.spark.range(0).select(*null_columns).toDF(*schema.names).limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *map(self.folder.path, subfolders)
        )


class AppendTable(_ParquetTable):
    """An append-only table with tiered compaction.

    Whenever ``fan_in`` parts contain the same number of appends, they are compacted into one, so
    the number of parts grows logarithmically with the number of appends.
    """

    def __init__(self, spark: SparkSession, root: str, fan_in: int = 16):
        super().__init__(spark, root)
        self.fan_in = fan_in

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append the rows atomically, then compact parts as needed."""
        parts = {**self._listed("parts"), self._write(df, "part"): 1}
        self._commit(batch_id, schema=df.schema.jsonValue(), parts=parts)
        while True:
            parts = self._listed("parts")
            ((appends_per_part, part_count),) = Counter(parts.values()).most_common(1)
            if part_count < self.fan_in:
                return
            parts_to_compact = [
                name for name in parts if parts[name] == appends_per_part
            ][: self.fan_in]
            compacted_part = self._write(
                self._read(self._schema(), *parts_to_compact).hint("rebalance"), "part"
            )
            remaining_parts = {
                name: parts[name] for name in parts if name not in parts_to_compact
            }
            self.folder.commit(
                parts={
                    **remaining_parts,
                    compacted_part: appends_per_part * self.fan_in,
                }
            )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._read(self._schema(), *self._listed("parts"))


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per non-null key, optionally partitioned by ``period``.

    A merge writes only the changed rows, so its cost scales with the change, not the table size.
    Reads apply a partition's change sets on top of its base files. Once a partition has more than
    ``max_change_sets``, they are compacted into a new base for that partition only.

    ``period`` is a low-cardinality integer expression derived from the key, such as its quarter.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
        period: Column | None = None,
    ):
        super().__init__(spark, root)
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.period = period

    def replace(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table. Files are sorted by key so key filters can skip Parquet pages."""
        base = self._write_partitions(df, "base")
        self._commit(batch_id, schema=df.schema.jsonValue(), base=base, changes={})

    def merge(self, changes_df: DataFrame, batch_id: str | None = None) -> None:
        """Atomically upsert one row per key, replacing matched rows in full.

        Rows where the optional boolean ``DELETED_COLUMN`` is true delete their key instead.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        if not self._partitions("base", "changes"):
            self.replace(_drop_deleted(changes_df), batch_id)
            return
        changes_df = changes_df.select(*self._schema().names, DELETED_COLUMN)
        if change_set := self._write_partitions(changes_df, "changes"):
            self._commit(batch_id, changes=self._listed("changes") | change_set)
        change_set_counts = self._partitions("changes")
        if to_compact := {
            name
            for name, count in change_set_counts.items()
            if count > self.max_change_sets
        }:
            base = self._write_partitions(self._current(to_compact), "base")
            remaining = {
                entry: self._without(entry, to_compact) for entry in ("base", "changes")
            }
            self.folder.commit(
                base=remaining["base"] | base, changes=remaining["changes"]
            )

    def merge_differences(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, using a null-safe comparison of all columns."""
        if self.exists():
            existing_df = self.read().select(
                *self.keys, F.struct(*df.columns).alias("_held")
            )
            is_unchanged = F.col("_held").eqNullSafe(F.struct(*df.columns))
            df = (
                df.join(existing_df, self.keys, "left")
                .filter(~is_unchanged)
                .select(*df.columns)
            )
        self.merge(df)

    def read(self, periods_of: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, pruned to the partitions of ``periods_of`` if given."""
        if periods_of is None or self.period is None:
            return self._current(set(self._partitions("base", "changes")))
        (periods,) = periods_of.agg(F.collect_set(self.period)).first()
        return self._current({f"{_PARTITION_COLUMN}={period}" for period in periods})

    def _current(self, partitions: set[str]) -> DataFrame:
        def read_partitions(
            folders: dict[str, list[str]], selected: set[str], schema: StructType
        ):
            paths = [
                f"{name}/{p}"
                for name, partition_dirs in folders.items()
                for p in partition_dirs
                if p in selected
            ]
            return self._read(schema, *paths)

        changed_partitions = partitions & set(self._partitions("changes"))
        unchanged_df = read_partitions(
            self._listed("base"), partitions - changed_partitions, self._schema()
        )
        if not changed_partitions:
            return unchanged_df
        change_schema = self._schema().add(DELETED_COLUMN, "boolean")
        change_sets = [
            read_partitions(
                {name: partition_dirs}, changed_partitions, change_schema
            ).withColumn("_set", F.lit(index))
            for index, (name, partition_dirs) in enumerate(
                self._listed("changes").items()
            )
            if changed_partitions.intersection(partition_dirs)
        ]
        changes_df = reduce(DataFrame.unionByName, change_sets)
        base_df = read_partitions(
            self._listed("base"), changed_partitions, self._schema()
        )
        unmatched_df = unchanged_df.unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )
        if len(change_sets) > 1:
            changes_df = first_per_key(changes_df, self.keys, [F.desc("_set")])
        return unmatched_df.unionByName(_drop_deleted(changes_df).drop("_set"))

    def _partitions(self, *entries: str) -> Counter:
        """Count the directories containing each partition across these commit record entries."""
        partition_lists = (
            partition_dirs
            for entry in entries
            for partition_dirs in self._listed(entry).values()
        )
        return Counter(
            partition
            for partition_dirs in partition_lists
            for partition in partition_dirs
        )

    def _without(self, entry: str, partitions: set[str]) -> dict[str, list[str]]:
        remaining = {
            name: sorted(set(partition_dirs) - partitions)
            for name, partition_dirs in self._listed(entry).items()
        }
        return {
            name: partition_dirs
            for name, partition_dirs in remaining.items()
            if partition_dirs
        }

    def _write_partitions(self, df: DataFrame, prefix: str) -> dict[str, list[str]]:
        """Write a new directory and return ``{name: partitions}``, or ``{}`` if it has no rows."""
        if self.period is None:
            name = self._write(df.sortWithinPartitions(*self.keys), prefix)
            return {} if self._read(df.schema, name).isEmpty() else {name: [""]}
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.period).hint(
            "rebalance", _PARTITION_COLUMN
        )
        name = self._write(
            rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *self.keys),
            prefix,
            _PARTITION_COLUMN,
        )
        partition_dirs = [
            p
            for p in self.folder.files.names(self.folder.path(name))
            if p.startswith(_PARTITION_COLUMN)
        ]
        return {name: partition_dirs} if partition_dirs else {}


def _drop_deleted(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


class PartitionedTable(_ParquetTable):
    """A table whose partitions can be read and overwritten independently."""

    def __init__(self, spark: SparkSession, root: str, partition_column: str):
        super().__init__(spark, root)
        self.column = partition_column

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable, sort_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``, leaving others unchanged.

        Rebalancing produces evenly sized files regardless of partition skew.
        """
        rebalanced_df = df.hint("rebalance", self.column).sortWithinPartitions(
            self.column, *sort_by
        )
        subfolder = self._write(rebalanced_df, "partitions", self.column)
        locations = self.folder.record.get("partitions", {}) | {
            str(v): subfolder for v in partition_values
        }
        self.folder.commit(schema=df.schema.jsonValue(), partitions=locations)

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Partition filters prune directories."""
        schema = self._schema()
        locations = self.folder.record["partitions"]
        partition_value = F.col(self.column).cast("string")
        partition_dfs = [
            self._read(schema, name).filter(
                partition_value.isin([v for v in locations if locations[v] == name])
            )
            for name in sorted(set(locations.values()))
        ]
        return reduce(DataFrame.unionByName, partition_dfs).select(*schema.names)
