"""Stratified sharding that preserves the corpus's source distribution in every shard.

The rows of each source are shuffled by a seeded hash, and the row with rank r out of n gets the
fractional rank (r + 1/2) / n. Ordering by fractional rank spreads every source evenly, so splitting
that order into equal ranges gives each shard a proportional share of each source.

Texts are shuffled once, partitioned by hash range. This distributes even the largest source across
all tasks, and per-range counts convert a rank within a range to a rank within the source. A row's
global position is then computed from the source sizes, without a second sort.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.plans.joins import lookup_join
from platelens.plans.ranking import number_rows_per_key
from platelens.plans.staging import compute_once, materialize
from platelens.session import get_shuffle_partitions

_SHARD_COLUMNS = ("shard", "slot")


def assign_shards(
    documents: DataFrame, num_shards: int, *, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, replacing any columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous within a shard. The result
    depends on the rows and the seed, not on the input partitioning.

    Null is treated as a regular source. Rows with the same id, or a null id, are adjacent in their
    source's order, and each duplicate row gets its own slot. On a fractional rank tie, the smaller
    source comes first. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    num_ranges = get_shuffle_partitions(documents.sparkSession)
    unsigned_hash = F.shiftright("draw", 32) + 2**31
    hashed_df = documents.select(
        F.struct("*").alias("row"),
        F.to_json(F.struct(F.col(source).alias("name"))).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64("text").alias("tie"),
    ).withColumn("range", F.shiftright(unsigned_hash * num_ranges, 32).cast("int"))

    counts = materialize(hashed_df.groupBy("source", "range").count())
    source_sizes = counts.groupBy("source").agg(F.sum("count").alias("size"))
    sources = number_rows_per_key(source_sizes, ["size"], ["source"], "among_equals")
    # Safe to collect: distinct sizes sum to at most n rows, so there are fewer than sqrt(2n).
    size_histogram = [row.asDict() for row in sources.groupBy("size").count().collect()]
    offset = F.sum("count").over(Window.partitionBy("source").orderBy("range")) - F.col(
        "count"
    )
    offsets_df = counts.select("source", "range", offset.alias("earlier")).join(
        sources, "source"
    )

    local_rank = F.row_number().over(
        Window.partitionBy("range", "source").orderBy("draw", "tie")
    )
    ranked_df = (
        lookup_join(hashed_df, offsets_df, ["source", "range"], spread_by="draw")
        .repartitionById(num_ranges, "range")
        .withColumn("rank", F.col("earlier") + local_rank - 1)
    )
    total_rows = max(sum(entry["size"] * entry["count"] for entry in size_histogram), 1)
    shard = _integer_divide(F.col("place") * num_shards, F.lit(total_rows))
    slot = F.col("place") - _integer_divide(
        shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    data_columns = (
        name for name in documents.columns if name.lower() not in _SHARD_COLUMNS
    )
    return compute_once(ranked_df, place=_global_position(size_histogram)).select(
        *(F.col("row")[name].alias(name) for name in data_columns),
        shard.cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    *,
    source: str = "source",
    seed: int = 0
) -> DataFrame:
    """Write ``assign_shards`` output as Parquet partitioned by ``shard``, and read it back.

    ``path`` must not exist yet. Each file is sorted by slot. A hash range roughly corresponds to a
    range of fractional ranks, so each task writes to only a few shards.
    """
    sharded_df = assign_shards(documents, num_shards, source=source, seed=seed)
    sharded_df.sortWithinPartitions(*_SHARD_COLUMNS).write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _global_position(size_histogram: list[dict]) -> Column:
    """Compute each row's zero-based position in fractional rank order, using exact arithmetic."""
    size = F.col("size")

    def add_preceding_rows(acc: Column, entry: Column) -> Column:
        scaled_rank = (2 * F.col("rank") + 1).cast("decimal(18, 0)") * entry["size"]
        tie_breaker = (entry["size"] >= size).cast("int")
        return acc + entry["count"] * _integer_divide(
            scaled_rank - tie_breaker + size, 2 * size
        )

    sizes = F.from_json(
        F.lit(json.dumps(size_histogram)), "array<struct<size: long, count: long>>"
    )
    return F.aggregate(sizes, F.col("among_equals") - 1, add_preceding_rows)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
