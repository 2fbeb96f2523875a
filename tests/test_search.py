"""Tests for search on skewed, repetitive text that exercises its optimizations."""

import random
from datetime import date, timedelta

import pytest

from platelens.datasets import load_feed_places
from platelens.lookup import queries
from platelens.lookup.search import search_many
from platelens.lookup.suggestions import find_candidate_names
from platelens.lookup.typeahead import StoredIndex
from platelens.plans.staging import materialize_and_measure
from platelens.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    feed,
    feed_row,
    collect_tuples,
    parse_utc,
    write_tables,
)

ALPHABET = "aab я🍜"


def add_random_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "z", "a"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables with small-alphabet names, many tied dates and one place with 2,500 rows."""
    rng = random.Random(2)

    def random_text(max_length):
        return "".join(rng.choices(ALPHABET, k=rng.randint(1, max_length)))

    def random_date():
        return rng.choice(
            [None, str(date(2025, 1, 1) + timedelta(days=rng.randrange(20)))]
        )

    names = [random_text(rng.choice([3, 12, 70])) for _ in range(600)]
    rows = [feed_row(name, random_text(6), random_date()) for name in names]
    rows += [feed_row("Fair", "1 Ground", random_date()) for _ in range(2500)]
    search_terms = [add_random_typos(rng, name) for name in names] + [
        random_text(10) for _ in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        inspection_feed=feed(*rows),
        search_requests=[
            {"request_id": request_id, "typed_at": parse_utc("2025-08-01"), "q": q}
            for request_id, q in enumerate(search_terms)
        ],
    )


@pytest.mark.parametrize(
    "name", ["search_many", "search_suggestions", "typeahead_index", "history_timeline"]
)
def test_lookup_queries_match_reference_on_skewed_text(strained, crowded_tables, name):
    result_df = getattr(queries, name)(strained, crowded_tables)
    assert_same_rows(
        collect_dicts(result_df), collect_dicts(run_reference_sql(crowded_tables, name))
    )


@pytest.mark.parametrize("k", [1, 5, 20])
def test_recent_places_fast_path_preserves_top_k_hits(spark, crowded_tables, k):
    searches_df = read_table(spark, crowded_tables, "search_requests")
    hits_df = search_many(load_feed_places(spark, crowded_tables), searches_df, k)
    expected = [
        hit
        for hit in collect_dicts(run_reference_sql(crowded_tables, "search_many"))
        if hit["hit_no"] <= k
    ]
    assert_same_rows(collect_dicts(hits_df), expected)


def test_long_search_term_is_matched_without_truncation(spark, tmp_path):
    name = "".join(random.Random(4).choices(ALPHABET, k=30_000))
    search_terms = [name[-20_000:] + "x", name[-20_000:] + "y", name[-5:] + "x"]
    tables_dir = write_tables(
        tmp_path,
        inspection_feed=feed(feed_row(name + "x")),
        search_requests=[
            {"request_id": request_id, "typed_at": parse_utc("2025-08-01"), "q": q}
            for request_id, q in enumerate(search_terms)
        ],
    )
    hits = collect_tuples(queries.search_many(spark, tables_dir), "q", "hit_no")
    assert sorted(hits) == sorted((q, 1) for q in search_terms if q.endswith("x"))


def test_fragment_fetch_uses_shard_partition_pruning(
    spark, crowded_tables, tmp_path, capsys
):
    index_df = queries.typeahead_index(spark, crowded_tables, str(tmp_path))
    hits_df = StoredIndex(spark, str(tmp_path)).fetch("Я🍜")
    assert (
        sorted(collect_tuples(hits_df))
        == sorted(collect_tuples(index_df.filter("fragment = 'я🍜'")))
        != []
    )
    hits_df.explain()
    assert "PartitionFilters: [isnotnull(shard" in capsys.readouterr().out


@pytest.mark.parametrize("search", ["", "́", "%", "b|c", "e|1", " KING"])
def test_search_is_literal_and_never_spans_name_and_address(
    spark, awkward_tables, search
):
    hits_df = queries.lookup_places(spark, awkward_tables, search)
    assert_same_rows(
        collect_dicts(hits_df), brute_force.lookup_places(awkward_tables, search)
    )


def test_candidate_pairs_are_bounded_for_many_short_names(spark):
    def make_short_text_rows(start_code_point):
        return [(chr(start_code_point + n) + "館", 1) for n in range(2000)]

    search_terms_df = spark.createDataFrame(
        make_short_text_rows(0x4E00), "needle string, requests long"
    )
    names_df = spark.createDataFrame(
        make_short_text_rows(0x6000), "suggestion string, count long"
    )
    pairs_df = find_candidate_names(
        materialize_and_measure(search_terms_df), materialize_and_measure(names_df)
    )
    pair_counts = collect_tuples(
        pairs_df.groupBy("needle", "suggestion").count(), "suggestion", "count"
    )
    assert len(pair_counts) == 2000 and all(
        name == "\u6000館" and count < 20 for name, count in pair_counts
    )


def test_history_queries_normalize_and_materialize_only_distinct_spellings(
    spark, sample_tables, stored_tables, capsys
):
    queries.history_timeline(spark, sample_tables)
    queries.place_history(spark, sample_tables).explain()
    assert "reflect" not in capsys.readouterr().out
    assert stored_tables and not any(
        "src_seq" in table.columns for table in stored_tables
    )


def test_search_many_does_not_materialize_substrings(
    spark, crowded_tables, stored_tables
):
    queries.search_many(spark, crowded_tables)
    assert not any(
        {"src_seq", "bytes"} <= set(table.columns) for table in stored_tables
    )
