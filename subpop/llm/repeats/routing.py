"""Group the text segments that must be compared, without shuffling text or missing any match.

A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so equal windows
have equal anchors and adjacent windows usually share one. Windows whose anchor occurs in no other
text cannot repeat. The rest are grouped by the anchor's position in one chosen text, its owner. All
anchors of a copied passage have the same owner, so the passage is shuffled as a single segment.

The occurrences of a hot (very frequent) anchor are split across several groups, marked *partial*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from subpop.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix,
    parent_indices,
    concat_ranges,
    runs,
    sums,
)
from subpop.llm.texts import TextArray, rebatch

# Consecutive windows of one text. The key holds the anchor until it is replaced by the group id.
SEGMENT_DTYPE = np.dtype(
    [("key", "<u8"), ("row", "<u8"), ("start", "<i4"), ("windows", "<u2")]
)

_MAX_WINDOWS = 1024

# Anchors with at most this many occurrences share a region size, which keeps their passages intact.
_RARE_ANCHOR_THRESHOLD = 64

# Long texts are salted, and their segments merged, in sections of 2 ** _SECTION_BITS bytes.
_SECTION_BITS = 15

_BATCH_BYTES, _PILE_BYTES = 8 << 20, 16 << 20


@dataclass(frozen=True)
class Search:
    """``length`` is the minimum repeat length in bytes. Other fields tune the plan, not the result.

    Longer anchors produce more records but fewer chance matches, which pays off on a very large
    corpus. ``group_bytes`` is the approximate maximum size of a group. An anchor that occurs more
    than ``batch_occurrences`` times in a batch is grouped locally instead of shuffled to one task.
    """

    length: int = 50
    anchor_length: int = 24
    group_bytes: int = 256 << 10
    batch_occurrences: int = 64

    def __post_init__(self) -> None:
        if (
            min(
                self.length,
                self.anchor_length,
                self.group_bytes,
                self.batch_occurrences,
            )
            < 1
        ):
            raise ValueError("all sizes of a search must be positive")


def route_segments(df: DataFrame, search: Search, tasks: int) -> DataFrame:
    """Return packed segments (``stretches``) for each ``row`` whose ``content`` may share a window."""

    def shuffle_by_task(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartitionById(tasks, "task").select("stretches")

    shuffle_schema = "task int, stretches binary"
    # Sort so that a retried task sees the same batches regardless of input row order.
    sorted_df = df.select("row", "content").sortWithinPartitions("row")
    anchored_df = sorted_df.mapInArrow(
        partial(_anchor_partition, search=search, tasks=tasks), shuffle_schema
    )
    grouped_df = shuffle_by_task(anchored_df).mapInArrow(
        partial(_group_partition, search=search, tasks=tasks), shuffle_schema
    )
    return shuffle_by_task(grouped_df).mapInArrow(
        _gather_partition, "row bigint, stretches binary"
    )


def is_partial(group_ids: np.ndarray) -> np.ndarray:
    return group_ids & 1 == 1


def substring_hashes(texts: TextArray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes in ``texts.data``, in order of position."""
    limbs = mix(texts.limbs() << 8 * max(8 - length, 0))
    count = max(len(limbs) - length + 1, 0)
    hashes = limbs[:count]
    for offset in range(8, length, 8):
        hashes = hashes * GOLDEN_RATIO_64 + limbs[min(offset, length - 8) :][:count]
    return hashes


def _anchor_partition(
    batches: Iterator[pa.RecordBatch], search: Search, tasks: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "content", _BATCH_BYTES):
        distinct = batch.filter(changes(batch["row"].to_numpy()))
        row_ids = distinct["row"].to_numpy().view(np.uint64)
        segment_chunks = []
        for texts in TextArray.of(distinct["content"]).chunks(1 << 16):
            segment_chunks.append(_anchor(texts, row_ids[: len(texts)], search))
            row_ids = row_ids[len(texts) :]
        pending, grouped = _split_off_hot_anchors(
            np.concatenate(segment_chunks), search.batch_occurrences, search
        )
        yield _pack_for_shuffle(pending, "key", tasks)
        yield _pack_for_shuffle(grouped, "row", tasks)


def _anchor(texts: TextArray, row_ids: np.ndarray, search: Search) -> np.ndarray:
    """Split windows into segments that share an anchor. Anchors are even; partial group ids are odd."""
    anchor_length = min(search.anchor_length, search.length)
    min_hashes = substring_hashes(texts, anchor_length)
    covered = 1
    hashes_per_window = search.length - anchor_length + 1
    while step := min(covered, hashes_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    num_windows = np.maximum(texts.lengths - search.length + 1, 0)
    num_splits = -(-num_windows // _MAX_WINDOWS)
    is_start = changes(min_hashes)
    is_start[
        np.repeat(texts.offsets[:-1], num_splits)
        + _MAX_WINDOWS * concat_ranges(0 * num_splits, num_splits)
    ] = True
    positions = np.flatnonzero(is_start)
    text_indices = parent_indices(np.searchsorted(positions, texts.offsets))
    starts = positions - texts.offsets[text_indices]
    counts = np.minimum(
        np.diff(positions, append=len(min_hashes)), num_windows[text_indices] - starts
    )

    segments = np.empty(len(positions), SEGMENT_DTYPE)
    segments["key"], segments["row"] = (
        mix(min_hashes[positions]) << 1,
        row_ids[text_indices],
    )
    segments["start"], segments["windows"] = starts, counts
    return segments.compress(counts > 0)


def _group_partition(
    batches: Iterator[pa.RecordBatch], search: Search, tasks: int
) -> Iterator[pa.RecordBatch]:
    pending = np.empty(0, SEGMENT_DTYPE)
    for incoming in _unpack_shuffled(batches):
        is_grouped = is_partial(incoming["key"])
        yield _pack_for_shuffle(incoming.compress(is_grouped), "row", tasks)
        pending = np.concatenate([pending, incoming.compress(~is_grouped)])
        pending, grouped = _split_off_hot_anchors(
            pending, max(1, search.group_bytes // search.length), search
        )
        yield _pack_for_shuffle(grouped, "row", tasks)
    yield _pack_for_shuffle(
        _assign_groups(pending.compress(pending["windows"] > 0), search, True),
        "row",
        tasks,
    )


def _split_off_hot_anchors(
    segments: np.ndarray, max_occurrences: int, search: Search
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments still pending grouping, and the segments of hot anchors, already grouped.

    A marker segment with zero windows stays pending for each hot anchor, so that all its other
    occurrences are marked partial as well.
    """
    anchors = np.sort(segments["key"])
    frequent = anchors[max_occurrences:][
        anchors[max_occurrences:] == anchors[:-max_occurrences]
    ]
    hot_anchors = np.union1d(frequent, segments["key"][segments["windows"] == 0])
    if not len(hot_anchors):
        return segments, segments[:0]
    markers = np.zeros(len(hot_anchors), SEGMENT_DTYPE)
    markers["key"] = hot_anchors
    is_hot = (
        hot_anchors.take(hot_anchors.searchsorted(segments["key"]), mode="clip")
        == segments["key"]
    )
    grouped = _assign_groups(
        segments.compress(is_hot & (segments["windows"] > 0)), search, False
    )
    return np.concatenate([segments.compress(~is_hot), markers]), grouped


def _assign_groups(
    segments: np.ndarray, search: Search, has_all_occurrences: bool
) -> np.ndarray:
    """Replace anchors with group ids. If ``has_all_occurrences``, drop anchors unique to one text."""
    segments = segments.take(np.argsort(segments["key"]))
    if has_all_occurrences:
        offsets = runs(segments["key"])
        is_shared = sums(changes(segments["key"], segments["row"]), offsets) > 1
        segments = segments.compress(np.repeat(is_shared, np.diff(offsets)))
    if not len(segments):
        return segments

    offsets = runs(segments["key"])
    anchor_indices = parent_indices(offsets)
    bytes_per_anchor = sums(
        segments["windows"].astype(np.int64) + search.length, offsets
    )
    salt_bits = _bit_length(bytes_per_anchor // search.group_bytes)
    # The more occurrences share a group, the smaller the region of the owner text it may cover.
    occurrences_per_group = np.maximum(
        np.diff(offsets) >> salt_bits, _RARE_ANCHOR_THRESHOLD
    )
    region_bits = _bit_length(search.group_bytes // occurrences_per_group // 2)

    section_hashes = mix(
        segments["row"] + (segments["start"] >> _SECTION_BITS).astype(np.uint64)
    )
    salt = section_hashes >> (64 - salt_bits[anchor_indices]).astype(np.uint64)
    order = np.lexsort((segments["start"], section_hashes, anchor_indices))
    segments = segments.take(order)
    section_hashes = section_hashes[order]
    bucket_offsets = runs(anchor_indices, salt[order])
    owners = bucket_offsets[:-1]
    owner_region_bits = region_bits[anchor_indices[owners]]
    region_ids = (
        segments["start"][owners] >> owner_region_bits << 6 | owner_region_bits
    ).astype(np.uint64)
    partial_flags = (salt_bits[anchor_indices[owners]] > 0) | (not has_all_occurrences)
    segments["key"] = np.repeat(
        mix(section_hashes[owners] + region_ids) << 1 | partial_flags,
        np.diff(bucket_offsets),
    )
    return segments


def _gather_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = np.empty(0, SEGMENT_DTYPE)
    for incoming in _unpack_shuffled(batches):
        merged = _merge_adjacent_segments(np.concatenate([merged, incoming]))
    offsets = runs(merged["row"])
    row_ids = merged["row"][offsets[:-1]].view(np.int64)
    blobs = TextArray.of_numbers(merged, offsets).to_arrow()
    yield pa.record_batch({"row": row_ids, "stretches": blobs})


def _merge_adjacent_segments(segments: np.ndarray) -> np.ndarray:
    """Deduplicate segments and merge adjacent ones of the same text, group and section."""
    segments = segments.take(
        np.lexsort([segments[name] for name in ("start", "key", "row")])
    )
    segments = segments.compress(changes(segments))
    starts = segments["start"]
    is_start = changes(segments["row"], segments["key"], starts >> _SECTION_BITS)
    is_start[1:] |= starts[1:] != (starts + segments["windows"])[:-1]
    merged = segments.compress(is_start)
    merged["windows"] = sums(
        segments["windows"], np.append(np.flatnonzero(is_start), len(is_start))
    )
    return merged


def _pack_for_shuffle(
    segments: np.ndarray, partition_key: str, tasks: int
) -> pa.RecordBatch:
    """Pack segments into one row per target task; a row per segment would cost ten times more."""
    task_ids = ((segments[partition_key] >> 1) % tasks).astype(
        np.min_scalar_type(tasks)
    )
    order = np.argsort(task_ids, kind="stable")
    offsets = runs(task_ids[order])
    blobs = TextArray.of_numbers(segments.take(order), offsets).to_arrow()
    return pa.record_batch(
        {"task": task_ids[order[offsets[:-1]]].astype(np.int32), "stretches": blobs}
    )


def _unpack_shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in rebatch(batches, "stretches", _PILE_BYTES):
        yield TextArray.of(batch["stretches"]).data.view(SEGMENT_DTYPE)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
