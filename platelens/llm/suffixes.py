"""Executor-side helpers to sample a text's suffixes using minimizers.

A *window* is a substring of the minimum repeat length, and a suffix's *head* is its first few
bytes. A window's *anchor* (its minimizer) is the suffix with the lowest head hash among those whose
head lies inside the window. Identical windows have anchors at the same relative offset, so a suffix
array of only the anchors finds every repeat (Grabowski and Raniszewski, "Sampling the suffix array
with minimizers", 2015). Consecutive windows that share an anchor form a *stretch*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_HEAD_BYTES = 24
_WORD_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


class Stretches(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``start``, with block-relative positions."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "Stretches":
        """Select stretches by index array or boolean mask."""
        return Stretches(*(field[selection] for field in self))


def head_bytes(window_size: int) -> int:
    """Return the number of leading bytes the index sorts suffixes by, given the window size."""
    if window_size < _WORD_BYTES:
        raise ValueError(f"a repeat must have at least {_WORD_BYTES} bytes")
    return min(_HEAD_BYTES, max(window_size // 2, _WORD_BYTES))


def find_stretches(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Group all windows of the texts delimited by ``offsets`` into stretches."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_anchor = -1
    for base in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        anchor = base + _find_anchors(
            data[base : base + _WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        is_start = np.diff(anchor, prepend=prev_anchor) != 0
        low, high = np.searchsorted(offsets, [base, base + len(anchor)])
        is_start[offsets[low:high] - base] = True
        starts.append(base + np.flatnonzero(is_start))
        anchors.append(anchor[starts[-1] - base])
        prev_anchor = anchor[-1]
    start = np.concatenate(starts)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start, len(data))[1:], offsets[text_idx + 1] - window_size + 1
    )
    return Stretches(text_idx, start, end - start, np.concatenate(anchors)).take(
        end > start
    )


def _find_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor position, choosing the leftmost on ties."""
    head_size = head_bytes(window_size)
    num_heads = len(data) - head_size + 1
    words = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1).copy()
    hashes = np.zeros(num_heads, np.uint64)
    for offset in (
        *range(0, head_size - _WORD_BYTES, _WORD_BYTES),
        head_size - _WORD_BYTES,
    ):
        hashes ^= words[offset : offset + num_heads]
        hashes *= _HASH_MULTIPLIER
    hashes = hashes & ~_POSITION_MASK | np.arange(num_heads, dtype=np.uint64)
    covered = 1
    heads_per_window = window_size - head_size + 1
    while step := min(covered, heads_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return (hashes & _POSITION_MASK).view(np.int64)


def extract_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """Extract a substring of ``size`` bytes at each position in ``starts``."""
    strings = sliding_window_view(data, size)[starts] if len(starts) else b""
    return pa.Array.from_buffers(
        pa.binary(size), len(starts), [None, pa.py_buffer(strings)]
    )


def first_occurrence_indices(strings: pa.Array) -> np.ndarray:
    """Return the index of each string's first occurrence."""
    codes = strings.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]
