"""Partition segments by group and find repeated windows with the Burrows-Wheeler transform.

A window that repeats within its group is a confirmed duplicate. The first occurrence in a *partial*
group may still appear in an earlier document in another part of that group, so it is reshuffled by
its own hash and matched in a second pass. Each part forwards a passage only once, no matter how
frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from subpop.llm.arrays import (
    changes,
    mix,
    lengths_to_offsets,
    parent_indices,
    split_by_weight,
    concat_ranges,
    runs,
    sums,
)
from subpop.llm.repeats.bwt import prefix_classes
from subpop.llm.repeats.routing import SEGMENT_DTYPE, is_partial, substring_hashes
from subpop.llm.texts import TextArray, rebatch

# Byte ranges of the content in its source text. Rows with null content hold confirmed repeats.
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENT_SCHEMA = (
    f"`group` bigint, doc bigint, row bigint, spans {_SPANS_TYPE}, content binary"
)

# Small enough for a block to fit in the CPU cache and for its suffixes to sort in three passes.
_BLOCK_BYTES = 52 << 10
_BATCH_BYTES = 4 << 20


def find_repeated_spans(routed_df: DataFrame, length: int, tasks: int) -> DataFrame:
    """Find the repeated spans in ``(doc, row, content, stretches)`` rows.

    Returns ``(doc, row, spans)`` rows. The spans may overlap.
    """

    def apply_by_group(segments: DataFrame, match_fn: Callable) -> DataFrame:
        sorted_df = segments.repartition(tasks, "group").sortWithinPartitions(
            "group", "row", "spans"
        )
        return sorted_df.mapInArrow(partial(match_fn, length=length), _SEGMENT_SCHEMA)

    segments = routed_df.mapInArrow(
        partial(_extract_segments, length=length), _SEGMENT_SCHEMA
    )
    matched_df = apply_by_group(
        apply_by_group(segments, _match_segments), _match_windows
    )
    return matched_df.select("doc", "row", "spans")


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "content", _BATCH_BYTES // 4):
        texts = TextArray.of(batch["content"])
        packed = TextArray.of(batch["stretches"])
        segments = packed.data.view(SEGMENT_DTYPE)
        text_indices = parent_indices(packed.offsets // SEGMENT_DTYPE.itemsize)
        ends = segments["start"] + segments["windows"].astype(np.int64) + length - 1
        # Texts with colliding row hashes also receive each other's segments, which only adds work.
        in_bounds = ends <= texts.lengths[text_indices]
        segments = segments.compress(in_bounds)
        text_indices = text_indices[in_bounds]
        ends = ends[in_bounds]
        starts = segments["start"]
        spans = _build_span_lists(starts, ends, np.arange(len(ends) + 1))
        content = texts.cut(
            texts.offsets[text_indices] + starts, ends - starts
        ).to_arrow()
        yield _build_segment_batch(segments["key"], batch, text_indices, spans, content)


def _match_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        results = []
        for block in _blocks(batch):
            windows = _BlockWindows(block, length)
            results.append(windows.settled())
            if (partial_mask := is_partial(block["group"].to_numpy())).any():
                results.append(windows.unsettled(partial_mask))
        yield pa.concat_batches(results)


def _match_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        is_confirmed = pc.is_null(batch["content"])
        windows = batch.filter(pc.invert(is_confirmed))
        group_sizes = np.diff(runs(windows["group"].to_numpy()))
        blocks = _blocks(windows.filter(np.repeat(group_sizes > 1, group_sizes)))
        repeated = [
            block.filter(_BlockWindows(block, length).repeated) for block in blocks
        ]
        yield pa.concat_batches([batch.filter(is_confirmed), *repeated])


class _BlockWindows:
    """All windows in a block's segments, flagged if an earlier document in the block has them too."""

    def __init__(self, block: pa.RecordBatch, length: int) -> None:
        self._block = block
        self._length = length
        self._texts = TextArray.of(block["content"])
        window_counts = self._texts.lengths - length + 1
        self._at = concat_ranges(self._texts.offsets[:-1], window_counts)
        self._segment = parent_indices(lengths_to_offsets(window_counts))
        self._classes = prefix_classes(self._texts.data, length).take(self._at)

        doc_ids = np.repeat(block["doc"].to_numpy(), window_counts)
        min_doc_ids = np.full(len(self._texts.data) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self._classes, doc_ids)
        self.repeated = doc_ids > min_doc_ids.take(self._classes)

    def settled(self) -> pa.RecordBatch:
        """Return the spans of confirmed repeats, one row per segment."""
        window_indices = np.flatnonzero(self.repeated)
        first_windows, spans = self._spans(
            window_indices, changes(self._segment[window_indices])
        )
        segment_indices = self._segment[first_windows]
        row_ids = self._block["row"].to_numpy()[segment_indices]
        return _build_segment_batch(
            row_ids,
            self._block,
            segment_indices,
            spans,
            pa.nulls(len(row_ids), pa.binary()),
        )

    def unsettled(self, partial_mask: np.ndarray) -> pa.RecordBatch:
        """Return the unmatched windows of partial groups, one row per distinct window per text."""
        window_indices = np.flatnonzero(~self.repeated & partial_mask[self._segment])
        row_ids = self._block["row"].to_numpy()[self._segment[window_indices]]
        order = np.lexsort(
            (self._starts(window_indices), row_ids, self._classes[window_indices])
        )
        window_indices = window_indices[order]
        first_windows, spans = self._spans(
            window_indices, changes(self._classes[window_indices], row_ids[order])
        )
        positions = self._at[first_windows]
        hashes = mix(substring_hashes(self._texts, self._length)[positions])
        content = self._texts.cut(
            positions, np.full(len(positions), self._length)
        ).to_arrow()
        return _build_segment_batch(
            hashes, self._block, self._segment[first_windows], spans, content
        )

    def _starts(self, window_indices: np.ndarray) -> np.ndarray:
        segment_starts = self._block["spans"].flatten().field("start").to_numpy()
        return (
            self._at[window_indices]
            + (segment_starts - self._texts.offsets[:-1])[self._segment[window_indices]]
        )

    def _spans(
        self, window_indices: np.ndarray, is_row_start: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each output row's first window and the merged spans of its sorted windows."""
        starts = self._starts(window_indices)
        is_span_start = is_row_start | (np.diff(starts, prepend=0) > self._length)
        offsets = np.append(
            np.flatnonzero(is_row_start[is_span_start]), is_span_start.sum()
        )
        ends = starts[np.roll(is_span_start, -1)] + self._length
        return window_indices[is_row_start], _build_span_lists(
            starts[is_span_start], ends, offsets
        )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by group so that no group is split across batches."""
    buffered = []
    for batch in rebatch(batches, "content", _BATCH_BYTES):
        if last_group_start := int(runs(batch["group"].to_numpy())[-2]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offsets = runs(batch["group"].to_numpy())
    group_bytes = sums(TextArray.of(batch["content"]).lengths, offsets)
    return (
        batch[offsets[start] : offsets[end]]
        for start, end in split_by_weight(group_bytes, _BLOCK_BYTES)
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _build_segment_batch(
    group_keys: np.ndarray,
    source: pa.RecordBatch,
    indices: np.ndarray,
    spans: pa.Array,
    content: pa.Array,
) -> pa.RecordBatch:
    columns = [
        group_keys.astype(np.int64),
        source["doc"].take(indices),
        source["row"].take(indices),
    ]
    return pa.record_batch(
        [*columns, spans, content], ["group", "doc", "row", "spans", "content"]
    )
