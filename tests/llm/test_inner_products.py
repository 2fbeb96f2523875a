"""Test top-k inner product search against brute-force scoring of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platelens.llm import inner_products, queries
from platelens.llm.inner_products import quantize, top_inner_products
from tests.llm.corpus import run_reference_sql, table
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force(query_rows, candidate_rows, k):
    def filter_valid(rows):
        return [(n, tuple(v)) for n, v in rows if None not in (n, v) and None not in v]

    def score(left, right):
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    for query_id, query in set(filter_valid(query_rows)):
        hits = sorted(
            (-score(query, v), n)
            for n, v in filter_valid(candidate_rows)
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(hits[:k], 1)
        )


def test_nearest_vectors_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(sample_tables, "embeddings", "nearest_vectors")
    assert_same_rows(
        collect_dicts(queries.nearest_vectors(spark, sample_tables)),
        collect_dicts(expected),
    )


@pytest.mark.parametrize(
    "extreme", [[], [(-7, [2**62, -(2**62)]), (-8, [-(2**62), 2**62])]]
)
def test_handles_ties_and_edge_case_vectors_across_tiles(spark, extreme):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 2) * (1 + n % 7) for _ in range(5)]) for n in range(600)
    ]
    rows += [(n, [9, 9, 9, 9, 9]) for n in range(600, 900)]
    edge_cases = [
        (-1, None),
        (-2, [1, None]),
        (-3, []),
        (-4, [0] * 5),
        (-5, [-50]),
        (None, [99] * 5),
    ]
    query_rows = rows[::40] * 2 + edge_cases + extreme
    candidate_rows = rows + rows[:50] + edge_cases + extreme
    result_df = top_inner_products(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, candidate_rows),
        7,
        block_values=120,
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force(query_rows, candidate_rows, 7)
    )


def test_handles_few_candidates_and_empty_inputs(spark):
    pair_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(collect_tuples(top_inner_products(pair_df, pair_df))) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_tuples(top_inner_products(pair_df, empty_df)) == []
    assert collect_tuples(top_inner_products(empty_df, pair_df)) == []


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -1e-9], [float("nan")], [float("-inf")], [1.0, None], None]
    input_df = table(
        spark, enumerate(rows), n=pa.int32(), x=pa.list_(pa.float32())
    ).orderBy("n")
    assert collect_tuples(input_df.select(quantize(F.col("x"), 1024))) == [
        ([512, -1],),
        *[(None,)] * 4,
    ]


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 16)) * rng.lognormal(3, 1, (20_000, 1))
    vectors = pa.table(
        {"id": range(len(values)), "values": values.astype(int).tolist()}
    )
    rotated = inner_products._rotate_vectors(
        vectors, np.linalg.svd(values.T @ values)[0], 12
    )
    score_fn, scored = inner_products._scores, []
    monkeypatch.setattr(
        inner_products,
        "_scores",
        lambda *args: scored.extend(args[1]) or score_fn(*args),
    )
    inner_products._scan_top_k(
        rotated.take(slice(50)), rotated.take(np.argsort(-rotated.length)), 10
    )
    assert 0 < len(scored) < 0.01 * 50 * len(values)
