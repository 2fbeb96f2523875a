"""K-nearest-neighbour search for safe alternatives to venues rated ``AVOID``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelens.functions.geo import distance_m, to_cartesian
from platelens.functions.risk import AVOID, SAFE
from platelens.plans.joins import lookup_join, tiled_join
from platelens.plans.ranking import top_per_key
from platelens.plans.staging import materialize, materialize_and_measure
from platelens.spatial.grids import (
    AXES,
    position_to_cube,
    filter_located_venues,
    struct_per_axis,
    explode_nearby_cubes,
)

_POINT_COLUMNS = ["lat", "lon"]

# Cubes with more safe venues than this are subdivided, down to the distance rounding precision.
_DENSITY_THRESHOLD = 64
_REFINEMENT_FACTOR = 4
_MIN_SIDE_M = 1

# Margin for distances that can tie after rounding to whole metres.
_TOLERANCE_M = 1.001


def nearest_safe_venues(
    venues: DataFrame, k: int = 3, within_m: int = 500
) -> DataFrame:
    """Find the exact ``k`` nearest safe venues within ``within_m`` of each venue rated ``AVOID``.

    Co-located venues share one search, and at most ``k`` safe venues per point can appear in the
    results, so a food court or a geocoder's default location costs no more than a single venue.
    """
    venues = materialize(
        filter_located_venues(venues).select(
            "premise_id", "score", "bucket", *_POINT_COLUMNS
        )
    )
    avoid_venues = venues.filter(F.col("bucket") == AVOID).select(
        "premise_id", *_POINT_COLUMNS
    )
    safe_venues = top_per_key(
        venues.filter(F.col("bucket") == SAFE),
        _POINT_COLUMNS,
        ["premise_id"],
        k,
        "_rank",
    )
    pairs = find_knn_candidates(
        avoid_venues.select(*_POINT_COLUMNS).distinct(),
        safe_venues.drop("_rank"),
        k,
        within_m,
    )
    distance = distance_m(
        F.col("lat"), F.col("lon"), F.col("safe.lat"), F.col("safe.lon")
    )
    pairs_in_radius = pairs.withColumn("distance_m", distance).filter(
        F.col("distance_m") <= within_m
    )
    nearest = top_per_key(
        pairs_in_radius, _POINT_COLUMNS, ["distance_m", "safe.premise_id"], k, "rank_no"
    ).select(
        *_POINT_COLUMNS,
        "rank_no",
        F.col("safe.premise_id").alias("safe_premise_id"),
        F.col("safe.score").alias("safe_score"),
        "distance_m",
    )
    return lookup_join(
        avoid_venues, nearest, _POINT_COLUMNS, spread_by="premise_id"
    ).drop(*_POINT_COLUMNS)


def find_knn_candidates(
    query_points: DataFrame, safe_venues: DataFrame, k: int, within_m: int
) -> DataFrame:
    """Pair each query point with the safe venues that could be among its ``k`` nearest.

    Each query point is first joined only to the venue counts and bounding boxes of nearby cubes.
    Accumulating the counts in distance order bounds the search radius, and cubes beyond it are
    pruned. Dense cubes are then subdivided, so only the closest part of a dense area is joined.
    """
    position = to_cartesian(F.col("lat"), F.col("lon"))
    cube_size = within_m + _TOLERANCE_M
    candidates = safe_venues.select(F.struct("*").alias("safe"), position.alias("at"))
    candidates = materialize(
        candidates.withColumn("cube", position_to_cube(F.col("at"), cube_size))
    )
    queries = query_points.select(
        *_POINT_COLUMNS, position.alias("from"), F.lit(cube_size).alias("reach")
    )
    queries = explode_nearby_cubes(queries, "cube", F.col("from"), cube_size, cube_size)

    query_dfs, candidate_dfs = [], []
    while True:
        candidates = candidates.withColumns(
            {"around": F.col("cube"), "cube": position_to_cube(F.col("at"), cube_size)}
        )
        cube_stats = materialize_and_measure(
            candidates.groupBy("around", "cube").agg(*_extent_aggregates())
        )
        queries = queries.select(
            *_POINT_COLUMNS, "from", "reach", F.col("cube").alias("around")
        )
        queries = lookup_join(queries, cube_stats, ["around"], spread_by="from")
        queries = materialize(_narrow_search_radius(queries, k))

        should_subdivide = (F.col("venues") > _DENSITY_THRESHOLD) & F.lit(
            cube_size > _MIN_SIDE_M
        )
        cell = F.struct(F.lit(cube_size).alias("side"), "cube.*").alias("cell")
        query_dfs.append(
            queries.filter(~should_subdivide).select(*_POINT_COLUMNS, cell)
        )
        candidate_dfs.append(candidates.select("safe", cell))
        queries = queries.filter(should_subdivide)
        cube_size = cube_size / _REFINEMENT_FACTOR
        if queries.isEmpty():
            return tiled_join(
                *(reduce(DataFrame.union, dfs) for dfs in (query_dfs, candidate_dfs)),
                "cell",
            )
        dense_cubes = queries.select("cube").distinct()
        candidates = lookup_join(
            candidates, dense_cubes, ["cube"], "left_semi", spread_by="at"
        )


def _extent_aggregates() -> list[Column]:
    return [
        F.count("*").alias("venues"),
        struct_per_axis(lambda axis: F.min(f"at.{axis}")).alias("low"),
        struct_per_axis(lambda axis: F.max(f"at.{axis}")).alias("high"),
    ]


def _narrow_search_radius(queries: DataFrame, k: int) -> DataFrame:
    """Shrink each radius to a bound guaranteed to hold ``k`` venues and prune cubes beyond it."""

    def compute_bbox_distance(
        axis_distance: Callable[[Column, Column], Column],
    ) -> Column:
        offsets = [
            [F.col(bound)[a] - F.col("from")[a] for bound in ("low", "high")]
            for a in AXES
        ]
        return F.sqrt(sum(axis_distance(low, high) ** 2 for low, high in offsets))

    min_distance = compute_bbox_distance(
        lambda low, high: F.greatest(low, -high, F.lit(0))
    )
    max_distance = compute_bbox_distance(lambda low, high: F.greatest(-low, high))
    query_window = Window.partitionBy(*_POINT_COLUMNS)
    radius_bound = (
        F.min(F.when(F.col("so_far") >= k, F.col("farthest"))).over(query_window)
        + _TOLERANCE_M
    )
    return (
        queries.withColumns({"nearest": min_distance, "farthest": max_distance})
        .filter(F.col("nearest") <= F.col("reach"))
        .withColumn("so_far", F.sum("venues").over(query_window.orderBy("farthest")))
        .withColumn("reach", F.least("reach", radius_bound))
        .filter(F.col("nearest") <= F.col("reach"))
        .select(*_POINT_COLUMNS, "from", "reach", "cube", "venues")
    )
