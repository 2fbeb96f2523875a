"""Test repeated substring removal against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import pytest

from platelens.llm import queries
from platelens.llm.repeats import remove_new_repeats, remove_repeats
from platelens.llm.suffix_index import SuffixIndex, _merge_scan
from tests.llm.corpus import documents, apply_random_edits, random_text
from tests.support import load, collect_tuples


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        results[doc_id, text] = doc_id, len(data), spans, deduplicated
    return [results[row] for row in rows]


def collect_results(result_df):
    return Counter(
        (
            doc_id,
            size,
            tuple((span["start"], span["end"]) for span in spans),
            deduplicated,
        )
        for doc_id, size, spans, deduplicated in collect_tuples(result_df)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, 150)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(6)))
    digits = "".join(rng.choices("0123456789", k=300))
    for size in (99, 100, 101, 60, 60, 60, 60, 60, 60, 60, 200):
        texts += [
            f"{random_text(rng, 30)}{digits[:size]}{random_text(rng, 30)}",
            digits[-size:],
        ]
    texts += [
        digits[:100] + digits[-100:],
        digits[50:120],
        digits[120:190],
        "🍜" * 26 + "🍝",
    ]
    texts += ["a" * 5000, "ab" * 300, "".join(rng.choices("ab", k=3000)), None, ""]
    rng.shuffle(texts)
    return list(enumerate([*texts, f"{random_text(rng, 40_000)} {digits}"], -9))


def test_repeated_passages_match_brute_force_on_sample(spark, sample_tables):
    input_rows = [
        (row["doc_id"], row["text"]) for row in load(sample_tables, "documents")
    ]
    assert sorted(
        collect_tuples(queries.repeated_passages(spark, sample_tables))
    ) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(input_rows, 100)
    )


@pytest.mark.parametrize(
    ("session", "length", "batches"), [("strained", 100, 3), ("spark", 13, 1)]
)
def test_remove_repeats_handles_overlaps_and_edge_cases(
    request, rows, session, length, batches
):
    rows = [*rows, *rows[:9], (rows[0][0], "Z" * 150), (None, rows[-1][1][:400])]
    input_df = documents(request.getfixturevalue(session), rows)
    result_df = remove_repeats(input_df, length, batches=batches)
    assert collect_results(result_df) == Counter(brute_force(rows, length))


def test_persistent_index_merges_equal_sized_levels(spark, rows, tmp_path, capsys):
    expected = brute_force(rows, 100)
    batch_size = len(rows) // 3 + 1
    for start, level_sizes in zip(
        range(0, len(rows), batch_size), ([1], [2], [2, 1]), strict=True
    ):
        index = SuffixIndex(spark, str(tmp_path))
        batch_df = documents(spark, rows[start : start + batch_size])
        result_df = remove_new_repeats(
            index, batch_df, indexed=documents(spark, rows[:start])
        )
        assert collect_results(result_df) == Counter(
            expected[start : start + batch_size]
        )
        assert index.level_sizes == level_sizes

    _merge_scan([index._read(level) for level in index._levels], 3).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="level_*")


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeats(documents(spark, []))) == []
