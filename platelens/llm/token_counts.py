"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries.
Instead, each token's character span is joined to the sections it overlaps, and an attribution rule
handles tokens that overlap several. Spans never cross documents, so the join needs no shuffle.
"""

import base64
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.llm import blocks
from platelens.llm.documents import text_or_empty, with_struct_fields

ATTRIBUTION_RULES = ("largest", "first", "split")

# Section delimiter patterns.
LINE_END = r"\n+"
SENTENCE_END = r"[.!?\n](?:(?<=\n)|\s)\s*"

# Pre-tokenization pattern for byte-level BPE.
WORD_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# A very long whitespace run overflows the tokenizer's stack unless it is at the end of the input.
# There is always a token boundary before the run's last character, so the text is split there.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
_LONG_RUN_THRESHOLD = 100_000

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate fields into ``text``, with their spans in ``sections``. Nulls count as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    start, sections = F.lit(0), []
    for field, value in zip(fields, values):
        end = start + F.length(value)
        name = F.lit(field).alias("name")
        sections.append(F.struct(name, start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": F.array(*sections)})


def attribute_tokens(
    documents: DataFrame,
    ranks_path: str,
    sections: Column | str = LINE_END,
    rule: str = "largest",
) -> DataFrame:
    """Count each text's tokens using a tiktoken rank file and attribute them to its sections.

    ``sections`` is either a regex matching the end of a section, or an array of ``name``,
    ``start`` and exclusive ``end`` in code points. ``rule`` handles tokens that overlap several
    sections: ``largest`` picks the largest overlap (the first listed on ties), ``first`` picks the
    first listed section, and ``split`` divides the token in proportion to the overlaps.

    Adds ``n_tokens``, ``n_crossing`` (tokens in several sections), ``n_unassigned`` (tokens in no
    section) and ``sections``, each with its ``tokens`` count. Existing columns with those names are
    replaced. The section counts and ``n_unassigned`` sum to ``n_tokens``.

    Null text and null sections are treated as empty. Spans are clipped to the text, and a span
    that is reversed or has a null bound is empty. Each row is counted in full and independently.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    tokenizer = tiktoken.Encoding(
        Path(ranks_path).name,
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    size_by_token_id = np.zeros(tokenizer.n_vocab, np.int64)
    size_by_token_id[list(ranks.values())] = [len(token) for token in ranks]

    def count_tokens(texts: pa.Array, spans: pa.Array) -> pa.Array:
        token_sizes = [
            size_by_token_id[_encode(tokenizer, text)] for text in texts.to_pylist()
        ]
        return _attribute(texts, token_sizes, spans, rule)

    if isinstance(sections, str):
        counts = blocks.map_blocks(
            lambda texts: count_tokens(texts, _split_sections(texts, sections)),
            _COUNTS_SCHEMA,
            text_or_empty(),
        )
    else:
        counts = blocks.map_blocks(
            count_tokens, _COUNTS_SCHEMA, text_or_empty(), sections
        )
    return with_struct_fields(documents, counts)


def _encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    runs = _LONG_SPACE.finditer(text) if len(text) > _LONG_RUN_THRESHOLD else ()
    offsets = [0, *(run.end() - 1 for run in runs if run.end() < len(text)), len(text)]
    parts = (text[start:end] for start, end in pairwise(offsets))
    return np.concatenate(
        [tokenizer.encode_to_numpy(p, disallowed_special=()) for p in parts]
    )


def _split_sections(texts: pa.Array, delimiter: str) -> pa.Array:
    """Split each text into contiguous unnamed sections that include their trailing delimiter."""
    starts, ends, counts = [], [], []
    for text in texts.to_pylist():
        offsets = sorted(
            {0, len(text), *(match.end() for match in re.finditer(delimiter, text))}
        )
        starts += offsets[:-1]
        ends += offsets[1:]
        counts.append(len(offsets) - 1)
    bounds = {"start": pa.array(starts, pa.int64()), "end": pa.array(ends, pa.int64())}
    return blocks.to_list_array(
        blocks.to_struct_array(name=pa.nulls(len(ends)), **bounds), counts
    )


def _attribute(
    texts: pa.Array, token_sizes: list[np.ndarray], spans: pa.Array, rule: str
) -> pa.Array:
    """Interval-join tokens, given as sizes in bytes, to spans using block-relative offsets."""
    data, _ = blocks.get_bytes_and_offsets(texts)
    char_cumsum = np.cumsum((data & 0xC0) != 0x80)
    byte_offsets = blocks.lengths_to_offsets(np.concatenate(token_sizes))
    token_start = char_cumsum[byte_offsets[:-1]] - 1
    token_end = char_cumsum[byte_offsets[1:] - 1]

    lengths = pc.utf8_length(texts).to_numpy()
    flat_spans = spans.flatten()
    text_idx = pc.list_parent_indices(spans).to_numpy()
    raw_start, raw_end = (
        pc.struct_field(flat_spans, bound) for bound in ("start", "end")
    )
    start = (
        raw_start.fill_null(0).to_numpy().astype(np.int64).clip(0, lengths[text_idx])
    )
    end = pc.if_else(raw_start.is_valid(), raw_end, 0).fill_null(0).to_numpy()
    end = end.astype(np.int64).clip(start, lengths[text_idx])
    low, high = (
        bound + blocks.lengths_to_offsets(lengths)[text_idx] for bound in (start, end)
    )

    first_token = np.searchsorted(token_end, low, "right")
    section_idx, local_idx = blocks.expand_runs(
        (np.searchsorted(token_start, high) - first_token) * (low < high)
    )
    token_idx = first_token[section_idx] + local_idx
    overlap = np.minimum(token_end[token_idx], high[section_idx])
    overlap -= np.maximum(token_start[token_idx], low[section_idx])
    sections_per_token = np.bincount(token_idx, minlength=len(token_start))
    weights = np.ones(len(token_idx))
    crossing = np.flatnonzero(sections_per_token[token_idx] > 1)
    weights[crossing] = _attribution_weights(
        token_idx[crossing], overlap[crossing], rule
    )

    offsets = blocks.lengths_to_offsets([len(sizes) for sizes in token_sizes])
    section_counts = blocks.to_struct_array(
        name=pc.struct_field(flat_spans, "name").cast(pa.string()),
        start=start,
        end=end,
        tokens=np.bincount(section_idx, weights, len(flat_spans)).astype(float),
    )
    return blocks.to_struct_array(
        n_tokens=np.diff(offsets),
        n_crossing=np.diff(
            np.searchsorted(np.flatnonzero(sections_per_token > 1), offsets)
        ),
        n_unassigned=np.diff(
            np.searchsorted(np.flatnonzero(sections_per_token == 0), offsets)
        ),
        sections=blocks.to_list_array(
            section_counts, np.bincount(text_idx, minlength=len(texts))
        ),
    )


def _attribution_weights(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the weight of each token-section pair. A token's pairs must be in section order."""
    if rule == "split":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    order = (
        np.argsort(-overlap, kind="stable")
        if rule == "largest"
        else np.arange(len(token_idx))
    )
    weights = np.zeros(len(token_idx))
    weights[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return weights
