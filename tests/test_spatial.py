"""Tests for nearest neighbours, hotspots and zones on dense, polar and degenerate point sets."""

import math
import random
from collections import defaultdict
from statistics import fmean

import pytest

from platelens.plans.joins import TILE_ROWS
from platelens.spatial import queries
from platelens.spatial.nearest import find_knn_candidates
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    feed,
    feed_row,
    collect_tuples,
    write_tables,
)

DEGREES_PER_METRE = 180 / (math.pi * 6_371_000)


def write_venue_tables(tables_dir, points):
    rows = [
        feed_row(f"Venue {i}", outcome=outcome, latitude=repr(lat), longitude=repr(lon))
        for i, (lat, lon, outcome) in enumerate(points)
    ]
    return write_tables(tables_dir, inspection_feed=feed(*rows))


@pytest.fixture(scope="module")
def crowded_map(tmp_path_factory):
    rng = random.Random(4)

    def make_cluster(lat, lon, max_offset_m, num_venues, outcomes=("Pass", "Closed")):
        def jitter(centre):
            return centre + rng.uniform(-max_offset_m, max_offset_m) * DEGREES_PER_METRE

        return [
            (
                min(jitter(lat), 90),
                (jitter(lon) + 180) % 360 - 180,
                rng.choice(outcomes),
            )
            for _ in range(num_venues)
        ]

    points = make_cluster(43.65, -79.38, 2000, 500) + make_cluster(
        43.65, -79.38, 15, 400
    )
    points += make_cluster(43.66, -79.38, 0, 200) + make_cluster(-17, 180, 600, 80)
    points += [
        (89.999, lon, rng.choice(["Pass", "Closed"])) for lon in range(-180, 180, 20)
    ]
    # Space each pair of clusters so that only their outermost venues can be neighbours.
    for lon, metres_apart in enumerate([166, 168, 169, 170, 171]):
        for lat in (5, 5 + metres_apart * DEGREES_PER_METRE):
            points += make_cluster(lat, lon, 10, 150, ["Closed"])
    return write_venue_tables(tmp_path_factory.mktemp("map"), points)


@pytest.mark.parametrize(
    "name", ["nearest_safe_venues", "risk_hotspots", "risk_map_grid"]
)
def test_spatial_queries_match_reference_on_dense_clusters(spark, crowded_map, name):
    result_df = getattr(queries, name)(spark, crowded_map)
    assert_same_rows(
        collect_dicts(result_df), collect_dicts(run_reference_sql(crowded_map, name))
    )


@pytest.mark.parametrize("metres", [30, 0.1])
def test_knn_candidates_are_pruned_to_cluster_boundary_and_tiled(spark, metres):
    rng = random.Random(6)

    def make_cluster_df(north_offset_m):
        offsets = [
            (north_offset_m + rng.uniform(0, metres), rng.uniform(0, metres))
            for _ in range(1500)
        ]
        points = [
            (9 + y * DEGREES_PER_METRE, 9 + x * DEGREES_PER_METRE) for y, x in offsets
        ]
        return spark.createDataFrame(points, "lat double, lon double")

    pairs_df = find_knn_candidates(
        make_cluster_df(0), make_cluster_df(220), k=3, within_m=500
    )
    tile_sizes = [
        size
        for (size,) in collect_tuples(pairs_df.groupBy("cell", "tile").count(), "count")
    ]
    # The boundary band is 5 m deep: two 2 m grid cells plus 1 m for rounding.
    assert 3 * 1500 <= sum(tile_sizes) <= 1500**2 * min(5 / metres, 1)
    assert max(tile_sizes) < 2 * TILE_ROWS**2


def check_zones(spark, tables_dir):
    rows = collect_dicts(queries.inspection_zones(spark, tables_dir))
    located_venues = collect_dicts(run_reference_sql(tables_dir, "located_venues"))
    assert sorted(row["premise_id"] for row in rows) == sorted(
        v["premise_id"] for v in located_venues
    )

    zones = defaultdict(list)
    for row in rows:
        zones[row["zone_no"], row["centre_lat"], row["centre_lon"]].append(
            (row["lat"], row["lon"])
        )
    num_distinct_points = len({point for points in zones.values() for point in points})
    assert sorted(zone[0] for zone in zones) == list(
        range(1, min(20, num_distinct_points) + 1)
    )

    cost = cost_reduction = 0
    for (_, *centre), points in zones.items():
        for point in points:
            min_distance = min(math.dist(point, zone[1:]) for zone in zones)
            assert math.dist(point, centre) <= min_distance + 1e-9
            cost += math.dist(point, centre) ** 2
        cost_reduction += (
            len(points) * math.dist(centre, [fmean(axis) for axis in zip(*points)]) ** 2
        )
    assert cost_reduction <= 0.01 * cost + 1e-9


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_zones_converge_and_are_non_empty(spark, request, tables):
    check_zones(spark, request.getfixturevalue(tables))


def test_zones_separate_nearly_identical_points(spark, tmp_path):
    points = [(40 + step * 1e-7, 100.0, "Pass") for step in range(20)] + [
        (-40.0, 1.0, "Pass")
    ] * 99
    check_zones(spark, write_venue_tables(tmp_path, points))
