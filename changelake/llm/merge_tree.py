"""Byte-pair encoding (BPE) merges using segment trees over the ranks of adjacent pairs.

Each piece of text has a row of token slots and a segment tree. A leaf packs the rank of the pair starting at its
slot followed by the slot index, and an internal node stores the minimum of its children. The root is therefore the
leftmost pair of lowest rank. A merge updates three leaves and their paths to the root, so a piece of ``n``
bytes takes ``O(n log n)``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

EMPTY = -1
SLOT_BITS = 32
SLOT_MASK = (1 << SLOT_BITS) - 1
NO_MERGE = (1 << 30) - 1
# Below this row count, NumPy call overhead outweighs the benefit of vectorizing across rows.
LOCKSTEP_ROWS = 24


def pair_key[T: (int, np.ndarray)](left: T, right: T) -> T:
    """Pack two tokens into one integer key, which is negative if either slot is empty."""
    return left << SLOT_BITS | right


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules indexed by rank: the ``pair_key`` of each mergeable pair and its resulting token."""

    pairs: pd.Index
    results: np.ndarray

    def apply(self, slots: np.ndarray) -> np.ndarray:
        """Apply merges to each row until none remain. Rows must be a power of two wide and end with ``EMPTY``."""
        tokens = slots.ravel().copy()
        levels = [self._leaves(tokens, np.roll(tokens, -1), np.arange(len(tokens)))]
        while len(levels[-1]) > len(slots):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        if len(slots) >= LOCKSTEP_ROWS:
            return self._in_lockstep(tokens, levels).reshape(slots.shape)
        return np.reshape(
            self._in_turn(tokens.tolist(), [level.tolist() for level in levels]),
            slots.shape,
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        return (
            self.pairs.get_indexer(pair_key(left, right)) & NO_MERGE
        ) << SLOT_BITS | slots & SLOT_MASK

    def _in_lockstep(self, tokens: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Apply merges vectorized across rows, with one merge per unfinished row in each iteration."""
        next_slot = np.arange(1, len(tokens) + 1)
        prev_slot = np.arange(-1, len(tokens) - 1)
        roots = levels[-1]
        while len(roots := roots[roots >> SLOT_BITS != NO_MERGE]):
            slot = roots & SLOT_MASK
            predecessor = prev_slot[slot]
            removed = next_slot[slot]
            successor = next_slot[slot] = next_slot[removed]
            prev_slot[successor] = slot
            tokens[slot], tokens[removed] = self.results[roots >> SLOT_BITS], EMPTY
            left = np.concatenate([predecessor, slot])
            right = np.concatenate([slot, successor])
            levels[0][left] = self._leaves(tokens[left], tokens[right], left)
            levels[0][removed] = NO_MERGE << SLOT_BITS
            nodes = np.concatenate([removed, left])
            for children, parents in zip(levels, levels[1:], strict=False):
                minimum = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = minimum
            roots = levels[-1][nodes[: len(removed)]]
        return tokens

    def _in_turn(self, tokens: list[int], levels: list[list[int]]) -> list[int]:
        """Apply merges sequentially. Used for batches of only a few rows, which are typically very long."""
        next_slot = list(range(1, len(tokens) + 1))
        prev_slot = list(range(-1, len(tokens) - 1))
        level_pairs = list(zip(levels, levels[1:], strict=False))
        for row in range(len(levels[-1])):
            while (rank := levels[-1][row] >> SLOT_BITS) != NO_MERGE:
                slot = levels[-1][row] & SLOT_MASK
                removed = next_slot[slot]
                next_slot[slot], prev_slot[next_slot[removed]] = (
                    next_slot[removed],
                    slot,
                )
                tokens[slot], tokens[removed] = int(self.results[rank]), EMPTY
                for node in (prev_slot[slot], slot, removed):
                    pair = (
                        pair_key(tokens[node], tokens[next_slot[node]])
                        if tokens[node] != EMPTY
                        else EMPTY
                    )
                    levels[0][node] = (
                        self._ranks.get(pair, NO_MERGE) << SLOT_BITS | node & SLOT_MASK
                    )
                    for children, parents in level_pairs:
                        minimum = min(children[node], children[node ^ 1])
                        node >>= 1
                        if parents[node] == minimum:
                            break
                        parents[node] = minimum
        return tokens

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
