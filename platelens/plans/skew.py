"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.session import get_hot_key_threshold

# Any key outside the top MAX_HOT_KEYS holds less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    Keys are counted by their 8-byte hash to keep the shuffle small. The predicate only chooses
    between two equivalent plans, so hash collisions are harmless. To avoid scanning ``df``, pass
    precomputed ``counts`` with the key columns and a ``count`` column.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = df.withColumn("count", F.lit(1)) if counts is None else counts
    hot_keys = (
        counts.groupBy(F.expr(key_hash).alias("key_hash"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > get_hot_key_threshold(df.sparkSession))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return F.expr(
        f"{key_hash} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)})"
    )
