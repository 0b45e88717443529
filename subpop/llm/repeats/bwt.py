"""Find suffixes that share a minimum-length prefix using the Burrows-Wheeler transform (BWT).

Extending all suffix array intervals backwards, breadth first, yields the longest common prefix
(LCP) values of adjacent suffixes in increasing order (Beller, Gog, Ohlebusch and Schnattinger,
2013). When the search stops at the minimum length, the unassigned entries are exactly those whose
LCP is at least that length.
"""

from __future__ import annotations

import numpy as np

from subpop.llm.arrays import changes, lengths_to_offsets


def prefix_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per position, equal for positions that start the same ``length`` bytes."""
    symbol_codes = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    symbols = np.append(symbol_codes.take(data), np.uint16(0))
    suffixes = suffix_array(symbols, length)
    lcp = lcp_array(symbols.take(suffixes - 1), length)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffixes] = np.cumsum(lcp < length) - 1
    return class_ids[:-1]


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    ``symbols`` must end with a unique 0 sentinel. Backward search for patterns of up to ``depth``
    symbols is correct regardless of how ties beyond that depth are ordered.
    """
    size = len(symbols)
    position_bits = len(symbols).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (64 - position_bits) // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        if ranks_per_key * rank_bits + position_bits <= 64:
            # Sorting keys with the position in the low bits is several times faster than argsort.
            packed_keys = np.sort(
                keys << position_bits | np.arange(size, dtype=np.uint64)
            )
            order = (packed_keys & ((1 << position_bits) - 1)).view(np.int64)
        else:
            order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(changes(keys.take(order)), dtype=np.uint64) - 1


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor, capped at ``max_lcp``."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    last_to_first[symbol_order] = np.arange(size)
    # For each row, find the previous and next rows with the same symbol.
    is_run_start = changes(bwt.take(symbol_order))
    prev_occurrence[symbol_order] = np.where(is_run_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, size, np.int32)
    for depth in range(max_lcp):
        offsets = lengths_to_offsets(ends - starts)
        interval_ids = np.zeros(offsets[-1], np.int64)
        interval_ids[offsets[1:-1]] = 1
        np.cumsum(interval_ids, out=interval_ids)
        rows = (starts - offsets[:-1]).take(interval_ids) + np.arange(offsets[-1])

        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        # Extended intervals are disjoint, so sorting starts and ends separately keeps them paired.
        first_rows = rows.compress(
            prev_occurrence.take(rows) < starts.take(interval_ids)
        )
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.take(interval_ids))
        starts = np.sort(last_to_first.take(first_rows))
        ends = np.sort(last_to_first.take(last_rows)) + 1

        is_unvisited = lcp.take(ends) == max_lcp
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp[:-1]
