"""Test token attribution against reference offsets from Hugging Face ``tokenizers``."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platelens.llm import queries
from platelens.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields,
)
from tests.llm.corpus import documents, table
from tests.support import collect_dicts, load, collect_tuples

SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_file(queries.TOKEN_RANKS)


@pytest.fixture(scope="module")
def check():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None

    def assert_matches_reference(row, text, spans, rule):
        token_counts = [0] * len(spans)
        spans_per_token = []
        for token_start, token_end in tokenizer.encode(
            text or "", add_special_tokens=False
        ).offsets:
            overlaps = {
                i: min(token_end, end) - max(token_start, start)
                for i, (start, end) in enumerate(spans)
            }
            weights = {i: overlap for i, overlap in overlaps.items() if overlap > 0}
            spans_per_token.append(len(weights))
            if weights and rule != "split":
                weights = {
                    (
                        min(weights)
                        if rule == "first"
                        else max(weights, key=weights.get)
                    ): 1
                }
            for i, weight in weights.items():
                token_counts[i] += weight / sum(weights.values())
        assert [section["tokens"] for section in row["sections"]] == pytest.approx(
            token_counts
        )
        expected = (
            len(spans_per_token),
            sum(count > 1 for count in spans_per_token),
            spans_per_token.count(0),
        )
        assert (row["n_tokens"], row["n_crossing"], row["n_unassigned"]) == expected

    return assert_matches_reference


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_reference_for_arbitrary_spans(spark, ranks, check, rule):
    rng = random.Random(1)
    parts = ["international", " understanding", "🫠", "é", "\n\n", "  ", "'ll", "42"]
    parts.append("<|endoftext|>")
    bounds = [None, *range(-3, 70)]
    rows = [
        (
            "".join(rng.choices(parts, k=i % 12)),
            [("s", *rng.sample(bounds, 2)) for _ in range(4)],
        )
        for i in range(300)
    ]
    rows += [
        rows[5],
        (None, [("s", 0, 5)]),
        ("text", None),
        ("text", [None]),
        ("text", []),
    ]
    input_df = table(spark, rows, text=pa.string(), asked=SPANS_TYPE)
    results = collect_dicts(attribute_tokens(input_df, ranks, F.col("asked"), rule))
    assert len(results) == len(rows)
    for row in results:
        spans = [
            (span["start"], span["end"]) if span else (0, 0)
            for span in row["asked"] or []
        ]
        check(
            row, row["text"], [(0, 0) if None in span else span for span in spans], rule
        )


def test_sentence_spans_cover_all_sample_tokens(spark, sample_tables, check):
    texts = {row["doc_id"]: row["text"] for row in load(sample_tables, "documents")}
    rows = collect_dicts(queries.sentence_tokens(spark, sample_tables))
    assert len(rows) == len(texts)
    assert all(
        sum(s["tokens"] for s in row["sections"]) == row["n_tokens"] for row in rows
    )
    for row in [row for row in rows if row["n_tokens"] < 300]:
        spans = [(section["start"], section["end"]) for section in row["sections"]]
        check(row, texts[row["doc_id"]], spans, "largest")


def test_token_spanning_two_fields_is_counted_once(spark, ranks):
    input_df = table(
        spark, [("under", "standing"), (None, None)], a=pa.string(), b=pa.string()
    )
    input_df = concat_fields(
        input_df.withColumn("a", F.concat(F.lit(" "), "a")), ["a", "b"], separator=""
    )
    result_df = attribute_tokens(input_df, ranks, F.col("sections"))
    assert sorted(
        collect_tuples(result_df, "n_tokens", "sections.name", "sections.tokens")
    ) == [
        (0, ["a", "b"], [0, 0]),
        (1, ["a", "b"], [0, 1]),
    ]


def test_line_attribution_handles_large_empty_and_null_texts(spark, ranks):
    input_df = documents(
        spark, [(1, "a\n" + " " * 1_200_000 + "end"), (2, ""), (None, None)]
    )
    results = collect_tuples(
        attribute_tokens(input_df, ranks), "n_tokens", "sections.tokens"
    )
    assert sorted(results) == [(0, []), (0, []), (1_200_002, [2, 1_200_000])]
    assert collect_tuples(attribute_tokens(documents(spark, []), ranks)) == []
