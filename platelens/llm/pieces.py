"""SentencePiece encoding and decoding of a column, each in one pass without a shuffle.

The model is compiled once and serialized with the job, so only the driver needs the model file.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from platelens.llm import blocks
from platelens.llm.transducer import PieceTransducer

# Python escapes each invalid UTF-8 byte as a surrogate; SentencePiece replaces each with U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")

# Cached words are hashed once per block, so larger blocks trade memory for speed.
_BLOCK_BYTES = 2 << 20

_compile = lru_cache(maxsize=2)(PieceTransducer)


def encode_pieces(text: Column, model_path: str) -> Column:
    """Encode text by its shortest path through the model, producing the same ids as SentencePiece.

    Texts are encoded in full, without BOS or EOS tokens. Null input returns null, and an empty
    string returns an empty array.
    """
    model = _compile(Path(model_path).read_bytes())
    return blocks.map_blocks_with_setup(
        model.encoder, "array<int>", text, limit=_BLOCK_BYTES
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of ids to text by applying the model in reverse, which is unambiguous.

    Null input returns null. Control pieces are skipped, null or out-of-vocabulary ids decode as
    the unknown piece, and invalid UTF-8 bytes become U+FFFD. A literal whitespace marker (U+2581)
    in the original text decodes as a space.
    """
    model = _compile(Path(model_path).read_bytes())
    return blocks.map_blocks(_make_decoder(model), "string", ids)


def encode_and_verify(text: Column, model_path: str) -> Column:
    """Encode text like ``encode_pieces`` and check that the ids decode back to the input.

    Returns a struct of ``ids`` and ``round_trip``. Decoding in the same call avoids sending the ids
    to a worker a second time. For null text, ``ids`` is null and ``round_trip`` is true.
    """
    model = _compile(Path(model_path).read_bytes())

    def setup() -> blocks.BlockFunction:
        encode = model.encoder()
        decode = _make_decoder(model)

        def encode_and_verify_block(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            matches_input = pc.equal(decode(ids), texts).fill_null(True)
            return blocks.to_struct_array(ids=ids, round_trip=matches_input)

        return encode_and_verify_block

    schema = "ids array<int>, round_trip boolean"
    return blocks.map_blocks_with_setup(setup, schema, text, limit=_BLOCK_BYTES)


def _make_decoder(model: PieceTransducer) -> blocks.BlockFunction:
    surfaces = pa.array(model.surfaces, pa.binary())
    unknown_id = model.unknown
    has_surface = pc.binary_length(surfaces).to_numpy() > 0
    has_prefix = np.array(model.starts_word) & model.adds_prefix

    def decode(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        is_emitted = has_surface[ids]
        counts = np.bincount(
            pc.list_parent_indices(rows).to_numpy()[is_emitted], minlength=len(rows)
        )
        ids = ids[is_emitted]
        row_bytes = pc.binary_join(
            blocks.to_list_array(surfaces.take(ids), counts), b""
        ).to_pylist()
        prefix_lengths = np.append(has_prefix[ids], False)[
            blocks.lengths_to_offsets(counts)[:-1]
        ].tolist()
        texts = [
            _decode_utf8(data[prefix_length:])
            for data, prefix_length in zip(row_bytes, prefix_lengths)
        ]
        return pc.if_else(rows.is_null(), None, pa.array(texts, pa.string()))

    return decode


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
