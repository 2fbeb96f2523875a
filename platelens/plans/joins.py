"""Join strategies for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.plans.skew import find_hot_keys
from platelens.plans.staging import Measured, materialize_and_measure
from platelens.session import get_broadcast_threshold, get_shuffle_partitions

TILE_ROWS = 256


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` table that has few rows per key.

    The lookup is measured first and broadcast if it fits the session's broadcast threshold.
    Otherwise it is shuffled, with the hot keys of ``df`` salted by the ``spread_by`` column. A
    sort-merge join is used only if the lookup's size per partition also exceeds the threshold.
    See ``find_hot_keys`` for ``counts``.
    """
    if not isinstance(lookup, Measured):
        lookup = materialize_and_measure(lookup)
    threshold = get_broadcast_threshold(df.sparkSession)
    if lookup.size_bytes <= threshold:
        return df.join(F.broadcast(lookup.table), list(join_keys), how)
    partition_fits = (
        lookup.size_bytes / get_shuffle_partitions(df.sparkSession) <= threshold
    )
    strategy = "shuffle_hash" if partition_fits else "merge"
    return salted_join(
        df,
        lookup.table,
        join_keys,
        how,
        spread_by=spread_by,
        strategy=strategy,
        counts=counts,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    strategy: str = "merge",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys of ``left`` across all partitions.

    Only the ``right`` rows that match a hot key are replicated. The salt is a hash of ``spread_by``
    rather than a random number, so partitioning is deterministic across task retries.
    """
    is_hot = find_hot_keys(left, join_keys, counts)
    if is_hot is None:
        return left.join(right.hint(strategy), list(join_keys), how)
    num_salts = get_shuffle_partitions(left.sparkSession)
    salt = F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(num_salts))).otherwise(0)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0).cast("long")
    replicated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    salted = left.withColumn("_salt", salt)
    return salted.join(replicated.hint(strategy), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, adding each pair's tile ID as ``tile``.

    If a key produces more pairs than fit in a tile, both sides are split into buckets of about
    ``TILE_ROWS`` rows, and each pair of buckets is joined independently. Both sides are read twice.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        df.select(join_key, F.lit(side).alias("side")) for side, df in sides.items()
    ]
    side_counts = [F.count_if(F.col("side") == side).alias(side) for side in sides]
    hot_keys = materialize_and_measure(
        DataFrame.union(*tagged_keys)
        .groupBy(join_key)
        .agg(*side_counts)
        .filter(F.col("_left").cast("double") * F.col("_right") > TILE_ROWS**2)
    )
    num_buckets = {
        side: F.coalesce(F.ceil(F.col(side) / TILE_ROWS), F.lit(1)) for side in sides
    }

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = sides[side].withColumn("_hash", F.xxhash64("*"))
        bucket_ids = {
            side: F.pmod("_hash", num_buckets[side]),
            other_side: F.col("_other"),
        }
        return (
            lookup_join(df, hot_keys, [join_key], "left", spread_by="_hash")
            .withColumn(
                "_other", F.explode(F.sequence(F.lit(0), num_buckets[other_side] - 1))
            )
            .withColumn(
                "tile",
                bucket_ids["_left"] * num_buckets["_right"] + bucket_ids["_right"],
            )
            .select(*sides[side].columns, "tile")
            .repartition(get_shuffle_partitions(df.sparkSession), join_key, "tile")
        )

    return assign_tiles("_left", "_right").join(
        assign_tiles("_right", "_left").hint("merge"), [join_key, "tile"]
    )


def candidate_pairs(members: DataFrame, block_key: str, id_col: str) -> DataFrame:
    """Return member pairs within each block, as the block key and ``<id_col>_a < <id_col>_b``.

    Single-member blocks are dropped before the self-join. The rest are split into tiles of about
    ``TILE_ROWS`` members and joined tile by tile, limiting each join key to about ``TILE_ROWS**2``
    pairs. ``members`` is read three times and should be materialized.
    """
    tile_counts = (
        members.groupBy(block_key)
        .count()
        .filter(F.col("count") > 1)
        .select(block_key, F.ceil(F.col("count") / TILE_ROWS).alias("tiles"))
    )
    tiled = lookup_join(members, tile_counts, [block_key], spread_by=id_col)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tiled.select(
            block_key,
            F.col(id_col).alias(f"{id_col}_{side}"),
            F.pmod(F.xxhash64(id_col), "tiles").alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
                f"tile_{other_side}"
            ),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), [block_key, "tile_a", "tile_b"])
        .filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        .drop("tile_a", "tile_b")
    )
