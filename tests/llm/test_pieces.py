"""Test the transducer against the SentencePiece library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from platelens.llm import queries, transducer
from platelens.llm.pieces import decode_pieces, encode_and_verify, encode_pieces
from platelens.llm.transducer import PieceTransducer
from tests.llm.corpus import documents, table
from tests.support import load, collect_tuples


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def assert_same_ids(model, texts):
    encode = PieceTransducer(model).encoder()
    reference = SentencePieceProcessor(model_proto=model)
    texts = list(texts)
    for batch in (texts[::2], texts[1::2], [""], []):
        actual = encode(pa.array(batch, pa.string())).to_pylist()
        for text, ids in zip(batch, actual, strict=True):
            assert ids == reference.encode(text), repr(text)


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_piece(text, score=0, kind=1):
    return field(1, field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind))


def test_sample_ids_match_sentencepiece_and_round_trip(spark, sample_tables, library):
    expected = [
        (r["doc_id"], library.encode(r["text"]))
        for r in load(sample_tables, "documents")
    ]
    actual = sorted(collect_tuples(queries.piece_ids(spark, sample_tables)))
    assert actual == [(doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected)]


def test_random_pieces_and_special_characters_match_sentencepiece(model_path, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    edge_cases = [
        *"\t\n\r\0▁ \U0010ffff🫠ｗ7.-=aa",
        "<s>",
        "<0x41>",
        *(" " * n for n in range(40)),
    ]
    parts = (
        rng.choice(rng.choice([pieces, pieces[:900], edge_cases]))
        for _ in range(60_000)
    )
    assert_same_ids(Path(model_path).read_bytes(), map("".join, zip(*[parts] * 6)))


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(2)
    pieces = {
        "".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(60)
    } | set("ab▁")
    model = serialize_piece("<unk>", kind=2) + b"".join(
        serialize_piece(p, -rng.randint(1, 99)) for p in sorted(pieces)
    )
    model += field(2, b"") + field(3, b"")
    assert_same_ids(
        model, ("".join(rng.choices("aabb  z", k=n % 30)) for n in range(2000))
    )


def test_ids_are_independent_of_cache_and_search_batch_size(model_path, monkeypatch):
    monkeypatch.setattr(transducer, "_REMEMBERED_BYTES", 0)
    monkeypatch.setattr(transducer, "_STARTS_AT_ONCE", 7)
    texts = [
        "naïve café",
        "the naïve reader",
        "",
        "日本語 and 🫠",
        "the the the",
        "=" * 99,
    ]
    assert_same_ids(Path(model_path).read_bytes(), texts)


def test_round_trip_fails_only_for_text_with_whitespace_marker(
    spark, model_path, library
):
    texts = [None, "", " two  spaces ", "é🫠\0", "a▁b"]
    input_df = documents(spark, list(enumerate(texts)))
    verified_df = input_df.select(
        "doc_id", encode_and_verify(F.col("text"), model_path).alias("pieces")
    )
    assert sorted(collect_tuples(verified_df.select("doc_id", "pieces.*"))) == [
        (n, None if text is None else library.encode(text), text != "a▁b")
        for n, text in enumerate(texts)
    ]


def test_rejects_model_with_character_map():
    with pytest.raises(ValueError, match="character map"):
        PieceTransducer(serialize_piece("<unk>", kind=2) + field(3, field(2, b"rules")))


def test_edge_case_rows_round_trip(spark, model_path, library):
    texts = [
        None,
        "",
        " ",
        "\n",
        "a",
        "a",
        "é🫠\0",
        "ab" * 100_000,
        " " * 50_000 + "end",
    ]
    input_df = documents(spark, [(None, text) for text in texts])
    encoded_df = input_df.withColumn("ids", encode_pieces(F.col("text"), model_path))
    rows = collect_tuples(
        encoded_df.select("text", "ids", decode_pieces(F.col("ids"), model_path))
    )
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (None if text is None else library.encode(text), text)
    assert (
        collect_tuples(
            documents(spark, []).select(encode_pieces(F.col("text"), model_path))
        )
        == []
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_path, library):
    rng = random.Random(3)
    byte_and_piece_ids = [*range(3, 300)] * 100 + [*range(300, 32000)]
    rows = [rng.choices(byte_and_piece_ids, k=n % 9) for n in range(500)]
    rows += [[1, 22557, 0, 2], [0, 22557]]
    indexed_rows = enumerate([*rows, [None, -1, 32000]])
    input_df = table(spark, indexed_rows, n=pa.int32(), ids=pa.list_(pa.int32()))
    decoded = sorted(
        collect_tuples(input_df.select("n", decode_pieces(F.col("ids"), model_path)))
    )
    assert decoded == list(
        enumerate(library.decode(ids) or "" for ids in [*rows, [0, 0, 0]])
    )
