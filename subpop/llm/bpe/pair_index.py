"""Apply BPE merges to a batch of words using an inverted index from token pairs to positions.

Only ranks that occur are visited, in ascending order. All positions of a rank are merged in one
step, and only the adjacent pairs are reindexed. Stale entries are deleted lazily: they stay in the
index and are skipped when their rank is processed.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from subpop.llm.arrays import runs, sums

TOMBSTONE = -1


class MergeTable(NamedTuple):
    """Merge lookup table: ``(left, right, result)`` ``rules`` by rank, and sorted pair ``keys``."""

    rules: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: Sequence[tuple[int, int, int]]) -> MergeTable:
        table = np.array(rules, np.int64).reshape(-1, 3)
        # A sentinel key that matches no pair keeps every binary search in bounds.
        keys = np.append(table[:, 0] << 32 | table[:, 1], np.iinfo(np.int64).max)
        ranks = np.argsort(keys)
        return cls(table, keys[ranks], ranks)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those pairs."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.keys.searchsorted(keys)
        has_rule = self.keys[indices] == keys
        return has_rule, self.ranks[indices[has_rule]]


class PairIndex:
    """Non-empty words as doubly linked token lists, with a ``TOMBSTONE`` sentinel at both ends."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, merges: MergeTable
    ) -> None:
        self._merges, self._offsets = merges, offsets
        sentinel_idx = len(tokens)
        self._tokens = np.append(tokens, np.int32(TOMBSTONE))
        self._next = np.arange(1, sentinel_idx + 2)
        self._previous = np.arange(-1, sentinel_idx)
        self._next[offsets - 1] = self._previous[offsets] = sentinel_idx
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._index(np.arange(sentinel_idx))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting tokens and the token count per word."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        is_live = self._tokens != TOMBSTONE
        return self._tokens[is_live], sums(is_live, self._offsets)

    def _index(self, positions: np.ndarray) -> None:
        has_rule, ranks = self._merges.find(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        entries = np.sort(ranks << 32 | positions[has_rule])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        offsets = runs(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left, right, merged_id = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._tokens[positions] == left)
            & (self._tokens[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._tokens[positions], self._tokens[right_positions] = merged_id, TOMBSTONE
        self._next[positions], self._previous[successors] = successors, positions
        self._index(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of equal tokens, keeping every other one from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
