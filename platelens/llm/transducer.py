"""A SentencePiece model as a weighted finite-state transducer from UTF-8 bytes to piece ids.

The transducer is the composition of

- the *normaliser*, which normalises spaces and marks the start of the text;
- the *lexicon*, a trie of the pieces whose final arcs emit an id and return to the root, with a
  high-cost *byte fallback* arc for every byte;
- for a BPE model, a *filter* whose state is the previous piece. A sequence of pieces is a valid BPE
  encoding if and only if every adjacent pair is, so all other transitions have infinite weight.

Weights are in the tropical semiring: they are summed along a path, and the minimum-weight path is
chosen. In a unigram model, a piece's weight is its negative log probability; in a BPE model, only
the fallback and the filter are weighted.

Every path returns to the root between two bytes that are not adjacent in any piece. Texts are split
at these points, and the uncached parts of each block of texts are composed with the transducer
together, using vectorized array operations.
"""

import struct
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from platelens.llm import blocks
from platelens.llm.merge_filter import MergeFilter, PairPredicate

SPACE = "\u2581"

# Field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " \u2047 "

_INVALID_UTF8_BYTE = 0xFF
_CONTINUATION_BYTES = range(0x80, 0xC0)
_STARTS_AT_ONCE = 1 << 15
_REMEMBERED_BYTES = 8 << 20


class PieceTransducer:
    """A compiled unigram or BPE model.

    Raises ``ValueError`` for a model with a character map, user-defined or unused pieces, or
    spaces as suffixes.
    """

    def __init__(self, model: bytes):
        fields = list(_iter_protobuf_fields(model))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normaliser = dict(_iter_protobuf_fields(dict(fields).get(_NORMALISER, b"")))
        texts = [entry[_TEXT].decode() for entry in entries]
        kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
        costs = [
            -struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or normaliser.get(_CHARACTER_MAP)
            or {_USER_DEFINED, _UNUSED} & set(kinds)
        ):
            raise ValueError(
                "only plain unigram and BPE models without a character map compile"
            )

        self.adds_prefix = bool(normaliser.get(_DUMMY_PREFIX, True))
        self.surfaces = [_surface_bytes(text, kind) for text, kind in zip(texts, kinds)]
        self.starts_word = [text.startswith(SPACE) for text in texts]
        self.unknown = kinds.index(_UNKNOWN)
        self._squeezes = bool(normaliser.get(_SQUEEZE_SPACES, True))

        vocabulary = [text.replace(SPACE, " ") for text in texts]
        pieces = {vocabulary[i]: i for i, kind in enumerate(kinds) if kind == _NORMAL}
        fallback_weight = (
            max((costs[i] for i in pieces.values()), default=0) + _UNKNOWN_PENALTY
        )
        self._filter = None
        if trainer.get(_MODEL_TYPE) == _BPE:
            self._filter = MergeFilter(pieces, costs)
            pieces = {
                text: i for text, i in pieces.items() if self._filter.is_reachable[i]
            }
            costs, fallback_weight = [0] * len(texts), 1

        byte_ids = {
            self.surfaces[i][0]: i for i, kind in enumerate(kinds) if kind == _BYTE
        }
        outputs = {text.encode(): (i, costs[i]) for text, i in pieces.items()}
        for byte in range(256):
            weight = 0 if byte in _CONTINUATION_BYTES else fallback_weight
            outputs.setdefault(
                bytes([byte]), (byte_ids.get(byte, self.unknown), weight)
            )
        self._lexicon = _ByteTrie(outputs)
        self._emits_unknown = len(byte_ids) < 256

    def encoder(self) -> blocks.BlockFunction:
        """Return a function that encodes texts as id lists, caching the paths of recent parts."""
        is_valid_pair = self._filter and self._filter.remembering()
        cached_parts, cached_paths = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

        def encode(texts: pa.Array) -> pa.Array:
            nonlocal cached_parts, cached_paths
            if cached_parts.nbytes > _REMEMBERED_BYTES:
                cached_parts, cached_paths = cached_parts[:0], cached_paths[:0]
            parts, part_offsets = self._lexicon.independent_parts(
                self._normalise(texts)
            )
            encoded = pa.concat_arrays([cached_parts, parts]).dictionary_encode()
            new_parts, codes = (
                encoded.dictionary[len(cached_parts) :],
                encoded.indices[len(cached_parts) :],
            )
            cached_parts = encoded.dictionary
            cached_paths = pa.concat_arrays(
                [cached_paths, self._shortest_paths(new_parts, is_valid_pair)]
            )
            paths = cached_paths.take(codes)
            ids, offsets = (
                paths.flatten().to_numpy(),
                paths.offsets.to_numpy()[part_offsets],
            )
            if self._emits_unknown:
                ids, offsets = self._join_unknowns(ids, offsets)
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
            )

        return encode

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._squeezes:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE)
        prefix = pc.if_else(
            pc.not_equal(texts, ""), " " if self.adds_prefix else "", ""
        )
        return pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, SPACE, " "), ""
        )

    def _shortest_paths(
        self, parts: pa.Array, is_valid_pair: PairPredicate | None
    ) -> pa.ListArray:
        """Return the piece ids on each part's shortest path, relaxing arcs from left to right.

        The filter leaves a single best path to each position, so that path's last piece serves as
        the filter state.
        """
        data, offsets = blocks.get_bytes_and_offsets(parts)
        data = np.insert(data, offsets[1:], _INVALID_UTF8_BYTE)
        sizes = np.diff(offsets)
        offsets = blocks.lengths_to_offsets(sizes + 1)
        distance = np.full(len(data), np.inf)
        distance[offsets[:-1]] = 0
        prev_pos = np.full(len(data), -1, np.int32)
        last_piece = np.full(len(data), self.unknown, np.int32)
        for start, end, piece, weight in self._lexicon.arcs_by_offset(
            data, offsets[:-1], sizes
        ):
            cost = distance[start] + weight
            is_better = cost < distance[end]
            if is_valid_pair:
                is_better &= is_valid_pair(last_piece[start], piece)
            (better,) = is_better.nonzero()
            end = end[better]
            distance[end], prev_pos[end], last_piece[end] = (
                cost[better],
                start[better],
                piece[better],
            )

        is_on_path = np.zeros(len(data), bool)
        pos = offsets[1:] - 1
        while len(pos := pos[prev_pos[pos] >= 0]):
            is_on_path[pos], pos = True, prev_pos[pos]
        ends = np.flatnonzero(is_on_path)
        return blocks.to_list_array(
            last_piece[ends], np.diff(np.searchsorted(ends, offsets))
        )

    def _join_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids within each text, for models without byte pieces."""
        is_known = np.append(ids != self.unknown, True)
        keep_mask = is_known | np.roll(is_known, 1)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], blocks.lengths_to_offsets(keep_mask)[offsets]


class _ByteTrie:
    """A trie that maps byte strings to an id and a weight. State 0 is the root."""

    def __init__(self, outputs: dict[bytes, tuple[int, float]]):
        arcs, final_states = {}, {}
        for piece_bytes, output in outputs.items():
            state = 0
            for byte in piece_bytes:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            final_states[state] = output
        self._arcs = pd.Index(list(arcs))
        self._piece = np.full(len(arcs) + 1, -1, np.int32)
        self._weight = np.zeros(len(arcs) + 1)
        self._piece[list(final_states)], self._weight[list(final_states)] = zip(
            *final_states.values()
        )

        can_split = np.ones((256, 256), bool)
        can_split[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece_bytes in outputs for pair in pairwise(piece_bytes)}:
            can_split[pair] = False
        self._may_cut = can_split.ravel()

    def independent_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts where no piece can cross. Return the parts and per-text offsets into them."""
        data, offsets = blocks.get_bytes_and_offsets(texts)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return parts, np.searchsorted(boundaries, offsets)

    def arcs_by_offset(
        self, data: np.ndarray, part_starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the start, end, id and weight of each match, batched by offset within its part.

        Arcs in the same batch have distinct end positions.
        """
        longest_first = part_starts[np.argsort(-sizes, kind="stable")]
        # Start positions are indexed by offset, then by part.
        cumulative_counts = blocks.lengths_to_offsets(
            len(sizes) - np.cumsum(np.bincount(sizes))
        )
        for base in range(0, cumulative_counts[-1], _STARTS_AT_ONCE):
            start_idx = np.arange(
                base, min(base + _STARTS_AT_ONCE, cumulative_counts[-1])
            )
            offset = np.searchsorted(cumulative_counts, start_idx, "right") - 1
            starts = longest_first[start_idx - cumulative_counts[offset]] + offset
            row, end, state = self._matches(data, starts)
            arcs = starts[row], end, self._piece[state], self._weight[state]
            boundaries = np.flatnonzero(np.diff(offset[row])) + 1
            for low, high in pairwise([0, *boundaries.tolist(), len(row)]):
                yield [values[low:high] for values in arcs]

    def _matches(self, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Walk the trie from all starts. Return each match's start index, end and final state."""
        row = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        matches = []
        for depth in count():
            pos = starts[row] + depth
            state = self._arcs.get_indexer(state << 8 | data[pos]) + 1
            (final,) = (self._piece[state] >= 0).nonzero()
            matches.append((row[final], pos[final] + 1, state[final]))
            (active,) = (state > 0).nonzero()
            row, state = row[active], state[active]
            if not len(row):
                columns = [np.concatenate(column) for column in zip(*matches)]
                order = np.argsort(columns[0], kind="stable")
                return [column[order] for column in columns]


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}
        .get(kind, text)
        .replace(SPACE, " ")
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 128:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
