"""Rankings and running aggregates that avoid sorting a whole table or hot key in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.dates import time_bucket
from platelens.plans.skew import find_hot_keys
from platelens.plans.staging import materialize

_TIME_BUCKET_SECONDS = 3600

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must not produce ties.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    """
    partitioned = materialize(
        _partition_by_range(df, order_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    local_rank = F.col("_id") % _IDS_PER_TASK + 1
    numbered = partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.count("*")) + local_rank
    )
    return numbered.drop("_range", "_id")


def running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col``. ``order_by`` must not produce ties."""
    partitioned = materialize(_partition_by_range(df, order_by))
    local_sum = F.sum(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.sum(value_col)) + local_sum
    ).drop("_range")


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over preceding partitions. Collects one value per partition."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    preceding = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets_json = json.dumps(list(accumulate(preceding, initial=0)))
    return F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_range")


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each non-null key. ``order_by`` must not produce ties.

    Hot keys are range-partitioned across tasks; other keys use a window function. Detecting hot
    keys takes an extra pass, so ``df`` is materialized first unless ``counts`` is provided (see
    ``find_hot_keys``).
    """
    if counts is None:
        df = materialize(df)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    is_hot = find_hot_keys(df, keys, counts)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    hot_df = number_rows(df.filter(is_hot), [*keys, *order_by], output_col)
    # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
    offsets = hot_df.groupBy(*keys).agg((F.min(output_col) - 1).alias("_before"))
    hot_df = hot_df.join(F.broadcast(offsets), list(keys))
    hot_df = hot_df.withColumn(output_col, F.col(output_col) - F.col("_before")).drop(
        "_before"
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).unionByName(hot_df)


def running_max(
    events: DataFrame, key: str, timestamp_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``value_cols`` with its maximum for the key at or before the row's timestamp.

    Events are split into hourly buckets to distribute hot keys. Each bucket is processed separately
    and combined with the maximum of the preceding buckets. ``events`` is read twice.
    """
    events = events.withColumn(
        "_slot", time_bucket(timestamp_col, _TIME_BUCKET_SECONDS)
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = (
        events.groupBy(key, "_slot")
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .select(
            key,
            "_slot",
            *(F.max(name).over(prior_window).alias(f"_{name}") for name in value_cols),
        )
    )
    bucket_window = Window.partitionBy(key, "_slot").orderBy(timestamp_col)
    max_exprs = {
        name: F.greatest(F.max(name).over(bucket_window), f"_{name}")
        for name in value_cols
    }
    joined = events.join(prior_max, [key, "_slot"])
    return joined.withColumns(max_exprs).drop(
        "_slot", *(f"_{name}" for name in value_cols)
    )
