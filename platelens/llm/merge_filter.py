"""Check which pieces can be adjacent in a byte-pair encoding (BPE) tokenization."""

from collections.abc import Callable
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd

from platelens.llm.blocks import lengths_to_offsets

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_CACHE_BITS = 19
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class MergeFilter:
    """Validate adjacent pieces against BPE merges, given a text-to-id mapping and per-id costs.

    ``is_reachable`` indicates, for each id, whether running BPE on the piece's text produces that
    piece. An id that is not in ``piece_ids`` may be adjacent to any other.
    """

    def __init__(self, piece_ids: dict[str, int], costs: list[float]):
        cost_by_text = {text: costs[piece_id] for text, piece_id in piece_ids.items()}
        text_by_id = {piece_id: text for text, piece_id in piece_ids.items()}
        symbol_ids = {
            text: i
            for i, text in enumerate(
                dict.fromkeys(["", *piece_ids, *"".join(piece_ids)])
            )
        }
        merges = {
            symbol_ids[text[:split]] << 32 | symbol_ids[text[split:]]: cost
            for text, cost in cost_by_text.items()
            for split in range(1, len(text))
            if text[:split] in symbol_ids and text[split:] in symbol_ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_cost = np.array([*merges.values(), inf])

        steps_by_id = [
            _merge_steps(text_by_id.get(piece_id, ""), cost_by_text)
            for piece_id in range(len(costs))
        ]
        self.is_reachable = [
            steps[-1][1] == text_by_id.get(i) for i, steps in enumerate(steps_by_id)
        ]
        self._first_step = lengths_to_offsets([len(steps) for steps in steps_by_id])
        step_costs, first_symbols, last_symbols = zip(
            *(step for steps in steps_by_id for step in steps)
        )
        self._step_cost = np.array(step_costs)
        self._first_symbol = np.array([symbol_ids[text] for text in first_symbols])
        self._last_symbol = np.array([symbol_ids[text] for text in last_symbols])

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE produces each pair of ids without merging across their boundary."""
        allowed = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pair_indices):
            left_cost = self._step_cost[left]
            right_cost = self._step_cost[right]
            boundary_key = self._last_symbol[left] << 32 | self._first_symbol[right]
            boundary_cost = self._merge_cost[self._merges.get_indexer(boundary_key)]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            allowed[pair_indices[crosses_boundary]] = False
            (pending,) = (
                ~crosses_boundary & (np.minimum(left_cost, right_cost) < inf)
            ).nonzero()
            advance_left = (left_cost <= right_cost)[pending]
            left = left[pending] + advance_left
            right = right[pending] + ~advance_left
            pair_indices = pair_indices[pending]
        return allowed

    def remembering(self) -> PairPredicate:
        """Return ``may_follow`` memoized with a fixed-size cache of recent pairs."""
        # Each entry packs a pair key with its result in the lowest bit.
        cache = np.full(1 << _CACHE_BITS, -1)

        def cached_may_follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_keys = left.astype(np.int64) << 31 | right
            slots = pair_keys * _HASH_MULTIPLIER >> 64 - _CACHE_BITS & len(cache) - 1
            entries = cache[slots]
            (misses,) = (entries >> 1 != pair_keys).nonzero()
            if len(misses):
                results = self.may_follow(left[misses], right[misses])
                cache[slots[misses]] = entries[misses] = (
                    pair_keys[misses] << 1 | results
                )
            return (entries & 1).astype(bool)

        return cached_may_follow


def _merge_steps(
    text: str, cost_by_text: dict[str, float]
) -> list[tuple[float, str, str]]:
    """Run BPE on one piece and return each merge's cost and pre-merge first and last symbols."""
    symbols, steps = list(text) or [""], []
    while True:
        costs = [
            cost_by_text.get(left + right, inf) for left, right in pairwise(symbols)
        ]
        steps.append((min(costs, default=inf), symbols[0], symbols[-1]))
        if steps[-1][0] == inf:
            return steps
        index = costs.index(steps[-1][0])
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
