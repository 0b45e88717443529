"""Pack tokenized documents into training sequences of several context sizes.

Each document is assigned to the smallest tier that fits it, so short documents avoid the cost of
long context windows. Tiers are packed longest first, and leftover space is filled from the shorter
tiers. Sequences of the same tier with similar attention cost are then grouped into steps, one
sequence per data-parallel rank, to avoid stragglers (based on Yao et al., 2025).

Documents are randomized with a single shuffle and packed in pools with a fixed token budget. Every
sequence except the last in a pool is completely full.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from subpop.llm.texts import TextArray, rebatch
from subpop.llm.token_ids import TOKEN_ID_DTYPE

TIERS = (1024, 2048, 4096)

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step",
    "rank",
)

# Sequence and step IDs use this many low bits for a per-task counter, below the partition ID.
_TASK_SHIFT = 36


class Piece(NamedTuple):
    length: int
    doc: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = Piece(self.length - length, self.doc, self.start + length)
        return self._replace(length=length), remainder


class Window(NamedTuple):
    tier: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_into_sequences(
    docs: DataFrame,
    eos_token_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_tokens: int = 4 << 20,
    key: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Append ``eos_token_id`` to each document, split it into pieces and pack them into sequences.

    Returns one row per piece: ``key``, ``doc_tokens``, its packed token ``ids``, its ``start`` and
    ``length`` in the document, its ``sequence_id`` and ``offset`` in the sequence, and that
    sequence's ``tier``, ``step`` and ``rank``. Sequence and step IDs are unique but not
    consecutive. The last step of each tier in a pool may have fewer than ``ranks`` sequences.

    Null or empty ``ids`` produce only the EOS token, and a document longer than the largest tier
    spans multiple sequences. Rows with null or duplicate keys are packed like any other. Other
    columns are dropped, and empty input produces empty output.
    """
    if not tiers or min(*tiers, ranks, pool_tokens) < 1:
        raise ValueError("tiers, ranks and pool_tokens must be positive")
    ids_with_eos = concat(
        coalesce(ids, lit(b"")), lit(np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes())
    )
    tokens_df = docs.select(col(key).alias("key"), ids_with_eos.alias("ids"))
    placement_ddl = ", ".join(f"`{name}` bigint" for name in _PLACEMENT_COLUMNS)
    piece_schema = StructType.fromDDL(f"doc_tokens bigint, ids binary, {placement_ddl}")
    schema = StructType(
        [StructField("key", tokens_df.schema["key"].dataType), *piece_schema]
    )

    # Sort so that a retried task builds the same pools regardless of input row order.
    shuffle_key = xxhash64("key", "ids")
    shuffled_df = (
        tokens_df.withColumn("lot", shuffle_key)
        .hint("rebalance", "lot")
        .sortWithinPartitions("lot", "key")
    )
    pack_fn = partial(
        _pack_partition, tiers=sorted(set(tiers)), ranks=ranks, pool_tokens=pool_tokens
    )
    return shuffled_df.mapInArrow(pack_fn, schema).withColumnRenamed("key", key)


def fill_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Bin-pack documents of the given lengths into windows. ``tiers`` must be sorted ascending.

    The longest pending piece determines the tier of each new window. The window is filled greedily
    with the longest piece that fits, so pieces of the same tier take priority over shorter tiers.
    Only when none fits is the shortest piece split to fill the window, and its remainder requeued.
    """
    pending = sorted(
        Piece(min(tiers[-1], length - start), doc, start)
        for doc, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    windows = []
    while pending:
        window = Window(tiers[bisect_left(tiers, pending[-1].length)], [])
        free_space = window.tier
        while free_space and pending:
            if num_fitting := bisect_left(pending, (free_space + 1,)):
                piece = pending.pop(num_fitting - 1)
            else:
                piece, remainder = pending.pop(0).cut(free_space)
                insort(pending, remainder)
            window.pieces.append(piece)
            free_space -= piece.length
        windows.append(window)
    return windows


def balance_steps(
    windows: Sequence[Window], ranks: int
) -> Iterator[tuple[Window, ...]]:
    """Group same-tier windows with similar attention cost into steps of up to ``ranks`` windows."""
    sorted_windows = sorted(
        windows, key=lambda window: (window.tier, window.attention_cost()), reverse=True
    )
    for _, tier_windows in groupby(sorted_windows, key=lambda window: window.tier):
        yield from batched(tier_windows, ranks)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tiers: Sequence[int],
    ranks: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << _TASK_SHIFT
    sequence_ids = count(base_id)
    step_ids = count(base_id)
    for pool in rebatch(batches, "ids", pool_tokens * TOKEN_ID_DTYPE.itemsize):
        ids, placements = TextArray.of(pool["ids"]), []
        windows = fill_windows((ids.lengths // TOKEN_ID_DTYPE.itemsize).tolist(), tiers)
        for step_windows, step_id in zip(balance_steps(windows, ranks), step_ids):
            for rank, (window, sequence_id) in enumerate(
                zip(step_windows, sequence_ids)
            ):
                offset = 0
                for length, doc, start in window.pieces:
                    placement = sequence_id, offset, window.tier, step_id, rank
                    placements.append((doc, start, length, *placement))
                    offset += length
        yield _build_piece_batch(pool["key"], ids, placements)


def _build_piece_batch(
    keys: pa.Array, ids: TextArray, placements: list[tuple[int, ...]]
) -> pa.RecordBatch:
    """Build one row per piece. In document order pieces are contiguous, so ``ids`` is not copied."""
    doc_indices, *placement_values = np.array(sorted(placements)).T
    placement_columns = dict(zip(_PLACEMENT_COLUMNS, placement_values, strict=True))
    offsets = np.append(
        ids.offsets[doc_indices] + placement_columns["start"] * TOKEN_ID_DTYPE.itemsize,
        len(ids.data),
    )
    doc_columns = {
        "key": keys.take(doc_indices),
        "doc_tokens": ids.lengths[doc_indices] // TOKEN_ID_DTYPE.itemsize,
    }
    return pa.record_batch(
        doc_columns
        | {"ids": TextArray(ids.data, offsets).to_arrow()}
        | placement_columns
    )
