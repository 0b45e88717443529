"""Vectorized access to a text column as one contiguous byte array, processed in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from subpop.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    parent_indices,
    split_by_weight,
    concat_ranges,
    sums,
)

CHUNK_BYTES = 1 << 19

# Per-row overhead added to each text's size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64


class Spans(NamedTuple):
    """Byte ranges, such as words. Text ``i`` has the ranges at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextArray:
    """Byte strings stored contiguously in ``data`` and delimited by ``offsets``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_numbers(cls, values: np.ndarray, offsets: np.ndarray) -> TextArray:
        """Create a view of each list of numbers as its raw bytes."""
        return cls(values.view(np.uint8), offsets.astype(np.int64) * values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def part(self, start: int, end: int) -> TextArray:
        offsets = self.offsets[start : end + 1]
        return TextArray(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> TextArray:
        """Copy the given byte ranges of ``data`` into a new array."""
        return TextArray(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def chunks(
        self, chunk_bytes: int = CHUNK_BYTES, row_bytes: int = ROW_BYTES
    ) -> Iterator[TextArray]:
        return (
            self.part(*bounds)
            for bounds in split_by_weight(self.lengths + row_bytes, chunk_bytes)
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and each text's offset into them. The data must be valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return code_points, self.offsets - np.searchsorted(continuations, self.offsets)

    def spaces(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def split(self, is_separator: np.ndarray) -> Spans:
        """Split each text at the bytes marked in ``is_separator`` and return the non-empty spans."""
        boundary_before = np.append(True, is_separator)
        boundary_after = np.append(is_separator, True)
        boundary_before[self.offsets] = boundary_after[self.offsets] = True
        starts = np.flatnonzero(boundary_before[:-1] & ~is_separator)
        ends = np.flatnonzero(boundary_after[1:] & ~is_separator) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.split(self.spaces())

    def limbs(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian 64-bit integer."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        limb_counts = (spans.ends - spans.starts + 7) >> 3
        offsets = lengths_to_offsets(limb_counts)
        positions = np.repeat(spans.starts - 8 * offsets[:-1], limb_counts) + np.arange(
            0, 8 * offsets[-1], 8
        )
        remaining_bytes = np.repeat(spans.ends, limb_counts) - positions
        limbs = self.limbs()[positions] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return sums(
            mix(mix(limbs) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64), offsets
        )


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, list index and start index of each window of ``width`` hashes within a list."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for step in range(1, width):
        combined = (combined ^ (combined >> 29)) * GOLDEN_RATIO_64 + hashes[
            step : step + count
        ]
    list_indices = parent_indices(offsets)
    starts = np.flatnonzero(list_indices[:count] == list_indices[width - 1 :])
    return mix(combined[starts]), list_indices[starts], starts


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to code points, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup_table.take(code_points)


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def release_memory() -> None:
    """Return unused memory to the OS; a reused worker would otherwise retain each allocator's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    column: Column,
    func: Callable[[TextArray], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``column`` in an Arrow UDF; no other column leaves the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(TextArray.of, batches):
            yield from map(func, texts.chunks(chunk_bytes, row_bytes))
            release_memory()

    # The optimizer would duplicate a deterministic UDF call in every filter and expression using it.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that end once ``column`` reaches ``target_bytes`` or input runs out."""
    buffered, remaining_bytes = [], target_bytes
    release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + ROW_BYTES)
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
            release_memory()
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)
