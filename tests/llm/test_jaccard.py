"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from platelens.llm import queries, shingles
from platelens.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tests.llm.corpus import (
    run_reference_sql,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def brute_force(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{index} for index in range(len(rows))]
    min_similarity = Fraction(str(threshold))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            a not in groups[b]
            and left
            and len(left & right) >= min_similarity * len(left | right)
        ):
            for index in (merged := groups[a] | groups[b]):
                groups[index] = merged
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        ids = {rows[index][0] for index in group} - {None}
        yield doc_id, len(shingle_set), min(ids, default=None), len(group)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, 120)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    passage = random_text(rng, 60)
    numeric_words = list(map(str, range(40)))
    long_text = random_text(rng, 30_000)
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [
        " ".join(numeric_words[:size])
        for size in (1, 2, 3, 8, 9, 11, 12, 20, 22, 24, 30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(60)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 90),
        "A\tb\x0bC",
        " a b c ",
        "É x",
        "é x",
        "a b",
    ]
    texts += [None, None, "", " \n"]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return docs + [docs[0], (docs[1][0], "same id"), (None, texts[2]), (None, "no id")]


def test_near_duplicate_groups_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(sample_tables, "documents", "near_duplicate_groups")
    assert_same_rows(
        collect_dicts(queries.near_duplicate_groups(spark, sample_tables)),
        collect_dicts(expected),
    )


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 3, 0.9), ("strained", 5, 0.8)]
)
def test_groups_match_brute_force_across_tiles(
    request, rows, session, width, threshold
):
    input_df = documents(request.getfixturevalue(session), rows)
    groups_df = find_jaccard_groups(
        input_df, width=width, threshold=threshold, tile_sets=6
    )
    assert Counter(collect_tuples(groups_df)) == Counter(
        brute_force(rows, width, threshold)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(random.Random(2), 200)
    expected = [
        (3, text),
        (3, "another text"),
        (4, None),
        (5, ""),
        (6, ""),
        (None, "no id"),
    ]
    input_df = documents(
        spark, [(9, text + " more"), (3, text), (None, text), *expected]
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns
    assert Counter(collect_tuples(result_df, "doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []


def test_signatures_prune_dissimilar_sets_without_computing_overlap(monkeypatch):
    rng = random.Random(3)
    passage = random_text(rng, 100)
    shingle_sets = shingles.build_shingle_sets(
        pa.array([f"{passage} {random_text(rng, 50)}" for _ in range(50)]), 5
    )
    monkeypatch.delattr(shingles, "_overlap")
    assert (
        len(
            set(
                shingles.link_tile(
                    pa.array(shingle_sets), np.arange(50), Fraction(4, 5)
                )
            )
        )
        == 50
    )
