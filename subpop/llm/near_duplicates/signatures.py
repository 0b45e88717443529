"""Shingle sets, their SuperMinHash signatures (Ertl, 2017) and the bands of those."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col

from subpop.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix,
    lengths_to_offsets,
    parent_indices,
    sums,
)
from subpop.llm.texts import TextArray, map_texts, window_hashes


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if their sets of ``words``-word shingles share ``percent`` of their union.

    Signatures have ``bands * rows`` values. With the defaults, a pair right at the threshold shares
    no band less than once in seven million times; a lower threshold needs fewer rows or more bands.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words, bands and rows must be positive, and percent from 1 to 100"
            )

    def links[Count](self, shared: Count, size: Count, other_size: Count) -> Count:
        """The exact test, for columns and arrays alike."""
        return 100 * shared >= self.percent * (size + other_size - shared)


def shingles(text: str, similarity: Similarity) -> Column:
    """A text's set, as the 64-bit hashes of its distinct shingles."""

    def as_lists(texts: TextArray) -> pa.Array:
        elements, offsets = shingle_sets(texts, similarity.words)
        return pa.ListArray.from_arrays(offsets, elements.view(np.int64))

    return map_texts(col(text), as_lists, "array<bigint>")


def minhash_signature(text: str, similarity: Similarity) -> Column:
    """The size of a text's set, a digest of all of it, and a key for each band of its signature."""
    fields = "n_shingles bigint, digest binary, bands array<bigint>"
    return map_texts(
        col(text), partial(_compute_signatures, similarity=similarity), fields
    )


def shingle_sets(texts: TextArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes and their offsets. A text of too few words is one shingle."""
    capitals = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    lowered = TextArray(texts.data | capitals * np.uint8(0x20), texts.offsets)
    words = lowered.words()
    counts = np.diff(words.offsets)
    missing = np.maximum(width - counts, 0) * (counts > 0)
    padded = np.insert(lowered.hashes(words), np.repeat(words.offsets[1:], missing), 0)

    elements, text, _ = window_hashes(
        padded, lengths_to_offsets(counts + missing), width
    )
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    for first, last in pairwise(offsets.tolist()):
        elements[first:last].sort()
    distinct = changes(text, elements)
    return elements[distinct], lengths_to_offsets(sums(distinct, offsets))


def superminhash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` values for each set.

    Every element shuffles the slots in its own way, and offers the slot of rank ``j`` the value
    ``j`` plus a random fraction; a slot keeps the least offer. As no element can win many slots,
    the share of equal slots varies less than with independent hashes. All elements take one step of
    their shuffles together, and a set stops once every slot has an offer, since later ones are
    higher.
    """
    unset = np.iinfo(np.uint64).max
    rank_bits = size.bit_length()
    values = np.full((len(offsets) - 1, size), unset)
    slots = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(elements))
    sets = parent_indices(offsets)
    shuffles = np.arange(len(elements)) * size
    seeds = elements
    open_sets = np.flatnonzero(np.diff(offsets))
    for rank in range(size):
        if not len(open_sets):
            break
        seeds = seeds + GOLDEN_RATIO_64
        draws = mix(seeds)
        picks = (
            shuffles
            + rank
            + ((draws & 0xFFFFFFFF) * (size - rank) >> 32).view(np.int64)
        )
        offers = draws >> rank_bits | np.uint64(rank << 64 - rank_bits)
        np.minimum.at(values.ravel(), sets * size + slots[picks], offers)
        slots[picks] = slots[shuffles + rank]

        unfinished = values[open_sets].max(axis=1) == unset
        if not unfinished.all():
            go_on = np.repeat(unfinished, np.diff(offsets)[open_sets])
            sets = sets[go_on]
            shuffles = shuffles[go_on]
            seeds = seeds[go_on]
            open_sets = open_sets[unfinished]
    return values


def _compute_signatures(texts: TextArray, similarity: Similarity) -> pa.Array:
    elements, offsets = shingle_sets(texts, similarity.words)
    signatures = superminhash(elements, offsets, similarity.bands * similarity.rows)
    keys = np.arange(similarity.bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(similarity.rows):
        keys = mix(keys + signatures[:, row :: similarity.rows])
    digests = [
        xxhash.xxh3_128_digest(elements[first:last])
        for first, last in pairwise(offsets)
    ]
    bands = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * similarity.bands, keys.ravel().view(np.int64)
    )
    columns = [np.diff(offsets), pa.array(digests, pa.binary()), bands]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])
