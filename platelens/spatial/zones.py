"""Cluster venues into compact inspection zones using k-means on planar lat/lon coordinates."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.plans.staging import (
    compute_once,
    materialize,
    materialize_and_measure,
    spread,
)
from platelens.spatial.grids import filter_located_venues

NUM_ZONES = 20

# Converged once moving the centres to their zone means would cut the cost by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_EPSILON = 1e-10
_MAX_ITERATIONS = 200

Centres = list[tuple[float, float]]


def inspection_zones(
    venues: DataFrame, num_zones: int = NUM_ZONES, seed: int = 1
) -> DataFrame:
    """Assign each venue with coordinates to the zone with the nearest centre. No zone is empty.

    Returns fewer than ``num_zones`` zones only if there are fewer distinct points than that.
    """
    venues = materialize(
        filter_located_venues(venues).select("premise_id", "lat", "lon")
    )
    distinct = materialize_and_measure(
        venues.groupBy("lat", "lon").agg(F.count("*").alias("weight"))
    )
    if distinct.rows <= num_zones:
        centres = [(point.lat, point.lon) for point in distinct.table.collect()]
    else:
        # Sort the points so that the seeded k-means sees them in a deterministic order.
        points = materialize(
            spread(distinct, "lat", "lon").sortWithinPartitions("lat", "lon")
        )
        centres = _refine_centres(
            points, _fit_initial_centres(points, num_zones, seed), num_zones
        )
    return _with_nearest_centre(venues, sorted(centres)).select(
        "premise_id",
        "lat",
        "lon",
        "nearest.zone_no",
        "nearest.centre_lat",
        "nearest.centre_lon",
    )


def _fit_initial_centres(points: DataFrame, num_zones: int, seed: int) -> Centres:
    vectors = points.select(
        array_to_vector(F.array("lat", "lon")).alias("features"), "weight"
    )
    # The block solver fails if initialization finds fewer than k centres.
    kmeans = KMeans(
        k=max(num_zones, 2), weightCol="weight", maxIter=5, seed=seed, solver="row"
    )
    return [
        tuple(centre.tolist())
        for centre in kmeans.fit(vectors).clusterCenters()[:num_zones]
    ]


def _refine_centres(points: DataFrame, centres: Centres, num_zones: int) -> Centres:
    """Run Lloyd iterations until the centres converge and no cluster is empty.

    Spark's k-means tests convergence on centre movement and may leave empty clusters, so this
    checks the cost reduction directly and reseeds empty clusters at the points farthest from
    their centres.
    """
    weight = F.col("weight")
    distance = F.col("nearest.squared_distance")
    for _ in range(_MAX_ITERATIONS):
        zone_stats = (
            _with_nearest_centre(points, centres)
            .groupBy("nearest.centre_lat", "nearest.centre_lon")
            .agg(
                F.sum(weight).alias("weight"),
                (F.sum(weight * F.col("lat")) / F.sum(weight)).alias("lat"),
                (F.sum(weight * F.col("lon")) / F.sum(weight)).alias("lon"),
                F.sum(weight * distance).alias("cost"),
                F.when(F.count("*") > 1, F.max(F.struct(distance, "lat", "lon"))).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        improvement = sum(
            zone.weight
            * ((zone.lat - zone.centre_lat) ** 2 + (zone.lon - zone.centre_lon) ** 2)
            for zone in zone_stats
        )
        cost = sum(zone.cost for zone in zone_stats)
        if (
            len(zone_stats) == num_zones
            and improvement <= _CONVERGENCE_TOLERANCE * cost + _EPSILON
        ):
            return centres
        farthest = sorted(
            (zone.farthest for zone in zone_stats if zone.farthest), reverse=True
        )
        centres = [
            (point.lat, point.lon) for point in (zone_stats + farthest)[:num_zones]
        ]
    raise RuntimeError(f"the zones did not settle in {_MAX_ITERATIONS} passes")


def _with_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    candidates = F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"),
        lambda centre, index: F.struct(
            ((lat - centre[0]) ** 2 + (lon - centre[1]) ** 2).alias("squared_distance"),
            (index + 1).alias("zone_no"),
            centre[0].alias("centre_lat"),
            centre[1].alias("centre_lon"),
        ),
    )
    return compute_once(points, nearest=F.array_min(candidates))
