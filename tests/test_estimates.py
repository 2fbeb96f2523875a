"""Test that sketches and near-duplicate search stay within their documented error bounds."""

import random
import string
from collections import defaultdict
from itertools import combinations

import pytest

from platelens.analytics import queries
from platelens.datasets import load_feed_page_rows
from platelens.matching.near_duplicates import choose_lsh_params, near_duplicate_places
from tests.brute_force import trigrams
from tests.support import (
    run_reference_sql,
    collect_dicts,
    feed,
    feed_row,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_premises_are_within_five_percent(spark, folder):
    def to_month_index(day):
        return day.year * 12 + day.month

    premises_by_month = defaultdict(list)
    for row in collect_dicts(run_reference_sql(folder, "clean_rows")):
        premises_by_month[to_month_index(row["visit_date"])].append(row["premise_id"])
    estimates = collect_dicts(queries.approx_premises_inspected(spark, folder))
    assert sorted(to_month_index(row["month_start"]) for row in estimates) == sorted(
        premises_by_month
    )
    for row in estimates:
        month = to_month_index(row["month_start"])
        premises_12mo = {
            premise
            for lag in range(12)
            for premise in premises_by_month.get(month - lag, [])
        }
        assert row["row_count"] == len(premises_by_month[month])
        assert row["premises"] == pytest.approx(
            len(set(premises_by_month[month])), rel=0.05, abs=2
        )
        assert row["premises_12mo"] == pytest.approx(
            len(premises_12mo), rel=0.05, abs=2
        )


def test_gap_quantile_rank_error_is_within_half_percent(spark, folder):
    groups = defaultdict(list)
    for visit in collect_dicts(run_reference_sql(folder, "visit_gaps")):
        if visit["gap"]:
            groups[visit["visit_date"].year, visit["result"]].append(visit["gap"])
    estimates = collect_tuples(queries.approx_visit_gaps(spark, folder))
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for year, result, count, *quantiles in estimates:
        gaps = groups[year, result]
        assert count == len(gaps)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in gaps
            assert sum(gap < estimate for gap in gaps) <= (probability + 0.005) * count
            assert sum(gap <= estimate for gap in gaps) >= (probability - 0.005) * count


def check_near_duplicates(spark, folder, **options):
    keys = sorted(
        row["place_key"]
        for row in collect_dicts(run_reference_sql(folder, "latest_by_place"))
    )
    expected_pairs = set()
    for (key_a, a), (key_b, b) in combinations(
        [(key, trigrams(key)) for key in keys], 2
    ):
        overlap = len(a & b)
        if overlap and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            expected_pairs.add((key_a, key_b, overlap / len(a | b)))
    actual_pairs = collect_tuples(
        near_duplicate_places(load_feed_page_rows(spark, folder), **options)
    )
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.98 * len(expected_pairs)
    return set(actual_pairs)


def test_near_duplicates_have_high_recall_and_no_false_positives(spark, folder):
    check_near_duplicates(spark, folder)


def test_splitting_skewed_buckets_preserves_pairs(strained, tmp_path):
    rng = random.Random(6)
    streets = ["".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(200)]
    name = "The Very Long Name Of A Noodle Chain"
    rows = [
        feed_row(name, street + suffix)
        for street in streets
        for suffix in (" St", " Street")
    ]
    folder = write_tables(tmp_path, inspection_feed=feed(*rows))
    pairs = check_near_duplicates(strained, folder, crowded_bucket=3)
    assert (
        pairs == check_near_duplicates(strained, folder, crowded_bucket=1000) != set()
    )


def test_buckets_are_not_materialized_and_pairs_are_independent_of_lane_size(
    spark, tmp_path, stored_tables, monkeypatch
):
    rng = random.Random(8)
    names = ["".join(rng.choices(string.ascii_lowercase, k=30)) for _ in range(300)]
    rows = [feed_row(name, "1 St") for name in names]
    rows += [feed_row(name, "1 Str") for name in names[:40]]
    folder = write_tables(tmp_path, inspection_feed=feed(*rows))
    pairs = check_near_duplicates(spark, folder)
    assert len(pairs) == 40
    assert max(df.count() for df in stored_tables) <= len(rows)

    monkeypatch.setattr("platelens.matching.near_duplicates.LANE_ENTRIES", 20)
    assert check_near_duplicates(spark, folder) == pairs


@pytest.mark.parametrize("keys", [0, 10**4, 10**10])
def test_lsh_params_meet_target_recall_at_any_scale(keys):
    hashes_per_band, num_bands = choose_lsh_params(keys, threshold=0.8, miss_rate=0.005)
    assert (1 - 0.8**hashes_per_band) ** num_bands <= 0.005
