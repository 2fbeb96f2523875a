"""An incremental suffix array index, stored as a logarithmic number of levels.

Each batch of documents gets a sparse suffix array: its anchors (see ``suffixes``) sorted by head.
Levels hold 1, 2, 4 or more batches, like the digits of a binary counter. A new array is
merge-scanned against all levels and compacted with levels of equal size, so n batches leave at
most log n levels and rewrite a suffix at most log n times (Bentley and Saxe, "Decomposable
searching problems", 1980).

Each level is a Parquet table, bucketed and sorted by head. All levels use the same bucketing, so
only the new batch is shuffled. A head that repeats within a block of texts is salted after its
first occurrence. Those suffixes are already known to match, and salting them prevents common
passages from skewing a bucket.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelens.filesystem import FileSystem
from platelens.llm import blocks, suffixes
from platelens.llm.documents import select_keyed_texts
from platelens.plans.staging import materialize
from platelens.session import get_shuffle_partitions

_SUFFIX_SCHEMA = "head binary, salt long, key_id long, offset int, matched boolean"
_RUN_KEY = ("head", "salt")
_BLOCK_BYTES = 8 << 20


class SuffixIndex:
    """A suffix index stored at ``path``, created if missing. Supports one writer at a time.

    ``length`` is the minimum repeat length in bytes, and ``buckets`` defaults to the session's
    shuffle partition count. An existing index uses its stored values for both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 100,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = path
        self._files = FileSystem(spark, path)
        self._written = set()
        state = {
            "length": length,
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": {},
        }
        names = self._files.names(path) if self._files.exists(path) else []
        if manifests := [name for name in names if name.startswith("batch-")]:
            state = json.loads(self._files.read_text(f"{path}/{manifests[-1]}"))
        self.length = state["length"]
        self._buckets = state["buckets"]
        self._head = suffixes.head_bytes(self.length)
        self._levels: dict[str, int] = state["levels"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return list(self._levels.values())

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return its matches as ``head_hash``, ``key_id`` and ``offset``.

        Matches are the new suffixes with a duplicate head, plus the existing suffixes that the
        merge scan matched to them. Use ``with_salted`` to add the existing ones the scan missed.
        """
        batch_id = sum(self.level_sizes) + 1
        retained = dict(self._levels)
        compacted = []
        level_size = 1
        while level_size in retained.values():
            compacted.append(retained.popitem()[0])
            level_size *= 2

        anchors_df = (
            select_keyed_texts(documents)
            .select("key_id", "text")
            .mapInArrow(
                partial(_iter_anchor_batches, self.length, self._head), _SUFFIX_SCHEMA
            )
            .repartition(self._buckets, *_RUN_KEY)
            .withColumn("batch", F.lit(batch_id))
        )
        name = self._write(
            _merge_scan([anchors_df, *map(self._read, compacted)], batch_id)
        )
        scanned = self._read(name)
        if retained:
            new_df = scanned.filter(F.col("batch") == batch_id).withColumn(
                "matched", F.lit(False)
            )
            scanned = scanned.unionByName(
                _merge_scan([new_df, *map(self._read, retained)], batch_id)
            )
        matches = materialize(_as_matches(scanned.filter("matched")))

        levels = {**retained, name: level_size}
        state = {"length": self.length, "buckets": self._buckets, "levels": levels}
        self._files.create_text(
            f"{self._folder}/batch-{batch_id:09d}.json", json.dumps(state)
        )
        self._levels = levels
        self._remove(compacted)
        return matches

    def with_salted(self, matches: DataFrame) -> DataFrame:
        """Extend ``matches`` with every salted suffix in the index that shares a matched head."""
        levels = reduce(DataFrame.unionByName, map(self._read, self._levels))
        heads = materialize(matches.select("head_hash").distinct())
        salted = _as_matches(levels.filter(F.col("salt") != 0))
        return matches.unionByName(
            materialize(salted.join(heads, "head_hash", "left_semi"))
        )

    def discard(self) -> None:
        """Delete the levels written by this instance, to clean up a temporary index after a run."""
        self._remove(list(self._written))

    def _remove(self, names: list[str]) -> None:
        """Delete the named levels. Levels from earlier runs are kept, even if superseded."""
        for name in self._written.intersection(names):
            self._files.remove(f"{self._folder}/{name}")
            self._written.remove(name)

    def _write(self, level: DataFrame) -> str:
        name = f"level_{uuid.uuid4().hex}"
        self._written.add(name)
        writer = level.write.bucketBy(self._buckets, *_RUN_KEY).sortBy(*_RUN_KEY)
        writer.saveAsTable(
            name, "parquet", path=f"{self._folder}/{name}", compression="zstd"
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _read(self, name: str) -> DataFrame:
        """Read a level via a short-lived table, as Spark only gets bucketing from its catalog."""
        location = f"{self._folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {name} ({_SUFFIX_SCHEMA}, batch int) USING parquet "
            f"CLUSTERED BY (head, salt) SORTED BY (head, salt) INTO {self._buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        level = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        # Drop the table qualifier: a union only preserves bucketing for unqualified columns.
        return level.toDF(*level.columns)


def _merge_scan(suffix_arrays: list[DataFrame], batch_id: int) -> DataFrame:
    """Merge suffix arrays by bucket and flag groups of equal heads that include the given batch."""
    window = Window.partitionBy(*_RUN_KEY)
    matches_batch = (F.count("*").over(window) > 1) & (
        F.max("batch").over(window) == batch_id
    )
    matched = matches_batch | (F.col("matched") & (F.col("batch") == batch_id))
    return reduce(DataFrame.unionByName, suffix_arrays).withColumn("matched", matched)


def _as_matches(level: DataFrame) -> DataFrame:
    return level.select(F.xxhash64("head").alias("head_hash"), "key_id", "offset")


def _iter_anchor_batches(
    length: int, head: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in blocks.block_slices(batch["text"], _BLOCK_BYTES):
            data, offsets = blocks.get_bytes_and_offsets(batch["text"][block_slice])
            stretches = suffixes.find_stretches(data, offsets, length)
            heads = suffixes.extract_substrings(data, stretches.anchor, head)
            first_idx = suffixes.first_occurrence_indices(heads)
            key_ids = batch["key_id"][block_slice].to_numpy()[stretches.text]
            yield pa.record_batch(
                {
                    "head": heads.cast(pa.binary()),
                    "salt": np.where(
                        first_idx == np.arange(len(first_idx)), 0, key_ids | 1
                    ),
                    "key_id": key_ids,
                    "offset": (stretches.anchor - offsets[stretches.text]).astype(
                        np.int32
                    ),
                    "matched": np.bincount(first_idx)[first_idx] > 1,
                }
            )
