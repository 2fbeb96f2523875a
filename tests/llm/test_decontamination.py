"""Test benchmark leak detection against a brute-force comparison of all windows and items."""

import random
import re
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from platelens.llm.decontamination import drop_leaks, find_leaks
from tests.llm.corpus import documents, apply_random_edits, random_text, table
from tests.support import collect_tuples


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def simhash(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    bits = (hashes[:, None] >> np.arange(60, dtype=np.uint64) & 1).astype(int)
    return [min(len(word), 8) for word in words] @ (2 * bits - 1) > 0


def brute_force(rows, items, threshold, radius):
    items = [
        (item_id, split_words(text))
        for item_id, text in set(items)
        if len(split_words(text)) > 4
    ]
    shingle_counts = Counter(
        shingle for _, words in items for shingle in shingles(words)
    )
    for doc_id, text in set(rows):
        words = split_words(text)
        for item_id, item in items:
            weights = {
                shingle: ceil(255 / shingle_counts[shingle])
                for shingle in shingles(item)
            }
            matches = []
            for start in range(len(words) if shingles(words) & set(weights) else 0):
                window = words[start : start + len(item)]
                overlap = sum(weights.get(s, 0) for s in shingles(window)) / sum(
                    weights.values()
                )
                if (
                    overlap >= threshold
                    and (distance := sum(simhash(window) ^ simhash(item))) <= radius
                ):
                    matches.append(
                        (doc_id, item_id, overlap, start, len(item), distance)
                    )
            if matches:
                yield max(matches, key=lambda match: match[2])


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(3)
    template = random_text(rng, 12)
    texts = [random_text(rng, size) for size in (5, 9, 20, 37, 37, 60, 90)]
    texts += [f"{template} {random_text(rng, 6)}" for _ in range(4)]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[2]),
        (20, None),
        (21, "too few words"),
    ]
    passages = [template, "too few words"]
    for text in texts:
        passages += [
            text,
            text.upper().replace(" ", ",\n"),
            text[: len(text) * 9 // 10],
        ]
        passages += [
            apply_random_edits(rng, text, num_edits) for num_edits in (1, 2, 6)
        ]
    rows = [
        (
            doc_id,
            f"{random_text(rng, rng.choice([0, 85, 200]))} {text} {random_text(rng, doc_id % 3 * 40)}",
        )
        for doc_id, text in enumerate(passages)
    ]
    rows += [rows[2], (2, "clean"), (None, texts[4]), (-1, None), (-2, "")]
    return rows + [(-3, f"{random_text(rng, 20_000)} {texts[1]}")], items


@pytest.mark.parametrize(
    ("session", "threshold", "radius"), [("spark", 0.8, 14), ("strained", 0.4, 7)]
)
def test_find_leaks_matches_brute_force(request, planted, session, threshold, radius):
    spark, (rows, items) = request.getfixturevalue(session), planted
    leaks_df = find_leaks(
        documents(spark, rows),
        benchmark(spark, items),
        threshold=threshold,
        radius=radius,
    )
    expected = Counter(brute_force(rows, items, threshold, radius))
    assert Counter(collect_tuples(leaks_df)) == expected
    assert {leak[0] for leak in expected} >= {None, -3} and any(
        leak[5] > 4 for leak in expected
    )


def test_drop_leaks_preserves_clean_rows(spark, planted):
    rows, items = planted
    input_df = documents(spark, rows)
    result_df = drop_leaks(input_df, benchmark(spark, items))
    clean_rows = [row for row in rows if not any(brute_force([row], items, 0.8, 14))]
    assert result_df.columns == input_df.columns
    assert Counter(collect_tuples(result_df, "doc_id", "text")) == Counter(clean_rows)


def test_empty_corpus_or_benchmark_has_no_leaks(spark, planted):
    rows, items = planted
    assert find_leaks(documents(spark, []), benchmark(spark, items)).isEmpty()
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).isEmpty()
