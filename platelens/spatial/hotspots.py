"""Spatial clustering of venues that are not rated safe."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.functions.geo import chord_length_m, to_cartesian
from platelens.functions.risk import AVOID, SAFE
from platelens.plans.components import with_connected_components
from platelens.plans.joins import lookup_join
from platelens.plans.ranking import top_per_key
from platelens.plans.staging import compute_once, materialize
from platelens.spatial.grids import (
    AXES,
    position_to_cube,
    filter_located_venues,
    explode_nearby_cubes,
)

# Maximum number of points sampled per cube for pairwise comparison.
MAX_SAMPLE_POINTS = 32

# A cube's diagonal (1.732 sides) must fit in the radius, so neighbours are at most two cubes away.
_RADIUS_TO_SIDE_RATIO = 1.74
_RADIUS_IN_CUBES = 2


def risk_hotspots(
    venues: DataFrame, within_m: int = 150, min_venues: int = 3
) -> DataFrame:
    """Cluster unsafe venues into exact connected components, linking those within ``within_m``.

    Space is partitioned into cubes small enough that all venues in a cube are neighbours. The
    graph uses cubes as vertices, each with bounded degree, so dense areas never produce a
    quadratic number of venue pairs.
    """
    radius = chord_length_m(within_m + 0.5)
    cube_size = radius / _RADIUS_TO_SIDE_RATIO
    unsafe_venues = materialize(
        filter_located_venues(venues)
        .filter(F.col("bucket") != SAFE)
        .select(
            "premise_id",
            "bucket",
            to_cartesian(F.col("lat"), F.col("lon")).alias("position"),
        )
        .withColumn("cube", position_to_cube(F.col("position"), cube_size))
    )
    edges = _find_connected_cubes(
        unsafe_venues.select("position").distinct(), cube_size, radius
    )
    clustered_venues = with_connected_components(
        unsafe_venues, "cube", edges, spread_by="premise_id"
    )
    hotspots = clustered_venues.groupBy("component").agg(
        F.min("premise_id").alias("hotspot_id"),
        F.count("*").alias("venues"),
        F.count_if(F.col("bucket") == AVOID).alias("avoid_venues"),
    )
    hotspots = hotspots.filter(F.col("venues") >= min_venues)
    members = lookup_join(
        clustered_venues, hotspots, ["component"], spread_by="premise_id"
    )
    return members.select("premise_id", "hotspot_id", "venues", "avoid_venues")


def _find_connected_cubes(
    points: DataFrame, cube_size: float, radius: float
) -> DataFrame:
    """Return edges ``(a, b)`` between cubes that have points within ``radius`` of each other.

    A small sample from each cube resolves nearly every pair. If the samples have no match and
    either cube has unsampled points, both cubes are subdivided and the check is repeated on the
    subcubes that are close enough.
    """
    cubes = _sample_cube_points(points, cube_size)
    block_size = 2 * _RADIUS_IN_CUBES
    replicated_cubes = explode_nearby_cubes(
        cubes, "block", F.col("cube"), _RADIUS_IN_CUBES, block_size
    )
    indexed_cubes = cubes.withColumn(
        "block", position_to_cube(F.col("cube"), block_size)
    )
    pairs = (
        _as_join_side(replicated_cubes, "left", "block")
        .join(_as_join_side(indexed_cubes, "right", "block").hint("merge"), "block")
        .withColumns({"a": F.col("left.cube"), "b": F.col("right.cube")})
        .filter(F.col("a") < F.col("b"))
    )
    edge_dfs = []
    while True:
        compared_pairs = _filter_cube_pairs(pairs, cube_size, radius)
        edge_dfs.append(compared_pairs.filter("touching").select("a", "b"))
        unresolved_pairs = compared_pairs.filter(~F.col("touching"))
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        cube_size /= 2
        subcubes = _sample_cube_points(points, cube_size)
        pairs = unresolved_pairs.drop("touching").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        for alias in ("left", "right"):
            keyed_subcubes = subcubes.withColumn(
                f"{alias}_cube", position_to_cube(F.col("cube"), 2)
            )
            pairs = pairs.join(
                _as_join_side(keyed_subcubes, alias, f"{alias}_cube"), f"{alias}_cube"
            )


def _sample_cube_points(points: DataFrame, cube_size: float) -> DataFrame:
    """Sample up to ``MAX_SAMPLE_POINTS`` points per occupied cube and flag cubes with more."""
    position, rank = F.col("position"), F.col("rank")
    indexed_points = points.withColumn("cube", position_to_cube(position, cube_size))
    sampled_points = top_per_key(
        indexed_points, ["cube"], [F.xxhash64(position)], MAX_SAMPLE_POINTS + 1, "rank"
    )
    return materialize(
        sampled_points.groupBy("cube").agg(
            F.collect_list(F.when(rank <= MAX_SAMPLE_POINTS, position)).alias("points"),
            (F.max(rank) > MAX_SAMPLE_POINTS).alias("has_more"),
        )
    )


def _as_join_side(cubes: DataFrame, alias: str, join_key: str) -> DataFrame:
    return cubes.select(join_key, F.struct("cube", "points", "has_more").alias(alias))


def _filter_cube_pairs(pairs: DataFrame, cube_size: float, radius: float) -> DataFrame:
    """Keep cube pairs that are connected, or that could be connected through unsampled points."""
    left, right = F.col("left"), F.col("right")

    def is_within_radius(offsets: list[Column]) -> Column:
        return sum(offset * offset for offset in offsets) < radius**2

    def has_neighbour(p: Column) -> Column:
        return F.exists(
            right["points"],
            lambda q: is_within_radius([p[axis] - q[axis] for axis in AXES]),
        )

    index_deltas = [F.abs(left["cube"][axis] - right["cube"][axis]) for axis in AXES]
    candidate_pairs = pairs.filter(
        is_within_radius(
            [F.greatest(delta - 1, F.lit(0)) * cube_size for delta in index_deltas]
        )
    )
    return materialize(
        compute_once(candidate_pairs, touching=F.exists(left["points"], has_neighbour))
        .filter(F.col("touching") | left["has_more"] | right["has_more"])
        .select("a", "b", "touching", left["cube"], right["cube"])
        .toDF("a", "b", "touching", "left_cube", "right_cube")
    )
