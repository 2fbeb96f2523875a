"""Executor-side helpers to build sorted word shingle sets and compare the sets in a tile."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platelens.llm import blocks

SKETCH_SLOTS = 1 << 22

_HASH_BITS = 56
_MAX_LOG_FREQUENCY = 127
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4


class ShingleHashes(NamedTuple):
    """Hashes of each word and of the shingle starting at that word, with padding between texts.

    The shingles of text ``i`` are ``shingles[starts[i]:ends[i]]``.
    """

    words: np.ndarray
    shingles: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> ShingleHashes:
    """Hash every shingle of ``width`` words after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = blocks.split_words(pc.ascii_lower(texts))
    vocabulary = words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.bincount(words.text, minlength=len(texts))
    offsets = blocks.lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.code)) + words.text * width] = hashes[words.code]
    mixed = np.zeros(offsets[-1], np.uint64)
    for word_idx in range(width):
        mixed = (
            mixed ^ mixed >> 29 ^ padded[word_idx : word_idx - width]
        ) * _HASH_MULTIPLIER
    shingles = (mixed >> 64 - _HASH_BITS).view(np.int64)
    ends = offsets[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
    return ShingleHashes(padded.view(np.int64), shingles, offsets[:-1], ends)


def build_shingle_sets(
    texts: pa.Array, width: int, log_frequencies: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text.

    If ``log_frequencies`` is given (one per sketch slot), shingles of the rarest words sort first.
    """
    words, shingles, starts, ends = hash_shingles(texts, width)
    if log_frequencies is not None:
        cumsum = blocks.lengths_to_offsets(log_frequencies[sketch_slots(words)])[:-1]
        shingles |= (
            np.minimum(cumsum[width:] - cumsum[:-width], _MAX_LOG_FREQUENCY)
            << _HASH_BITS
        )
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def sketch_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word or shingle hashes to their slots in a frequency sketch."""
    return hashes & SKETCH_SLOTS - 1


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def link_tile(
    sets: pa.ListArray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the cluster ``labels`` of sets whose Jaccard similarity is at least ``threshold``.

    Each set's signature is a bitmap of its hashed shingles. Every bit that differs between two
    signatures implies a shingle found in only one set, so the Hamming distance gives an upper
    bound on the overlap. Pairs that pass this filter are intersected exactly, unless they are
    already in the same cluster. A merged cluster takes the smaller label.
    """
    values = sets.flatten().to_numpy()
    sizes = pc.list_value_length(sets).to_numpy().astype(int)
    arrays = [
        values[start:end] for start, end in pairwise(blocks.lengths_to_offsets(sizes))
    ]
    bits = np.zeros((len(sets), 64 * (_BITS_PER_SHINGLE * sizes.max() // 64 + 1)), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), values % bits.shape[1]] = True
    signatures = np.packbits(bits, axis=1).view(np.uint64)

    numerator = threshold.numerator
    denominator = threshold.denominator
    labels = labels.copy()
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        size_sums = sizes[candidates] + sizes[i]
        required = -(-numerator * size_sums // (numerator + denominator))
        hamming = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            axis=1, dtype=int
        )
        bound = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[candidates], sizes[i])
        )
        for j, min_overlap in zip(
            candidates[bound >= required], required[bound >= required]
        ):
            if labels[j] != labels[i] and _overlap(arrays[i], arrays[j]) >= min_overlap:
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
    return labels


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
