"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

The number of rows each input partition sends to each target is sampled first, from the distribution
those counts have under a uniform permutation. Each partition then permutes its rows and distributes
them by those counts, and each target permutes the rows it receives (Gustedt, 2003). A target is a
*cell*: a contiguous range of one shard's slots, smaller than an input partition, so no shard has to
fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from subpop.llm.arrays import runs
from subpop.sources.workspace import stored

# monotonically_increasing_id() stores the row position in these low bits, and the partition id above.
_POSITION_BITS = 33

# Cells are sorted uncompressed, so each gets only a fraction of the data a scan task streams.
_CELLS_PER_PARTITION = 4


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, each row's position in a uniformly random permutation.

    Shards are numbered from 0 and differ in size by at most one row; slots are consecutive from 0.
    Column values are never inspected, so nulls, duplicate rows and empty or long texts each get
    their own slot, and empty input yields empty output. The result is deterministic for the same
    seed and input partitions. The input is materialized once, so a retried task sees each row at
    the position where it was counted.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    indexed_df = df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("id")
    )
    indexed_df = stored(indexed_df, "sharding")
    partition_sizes = _partition_sizes(indexed_df)
    cells_per_shard = max(
        1,
        math.ceil(
            _CELLS_PER_PARTITION * np.count_nonzero(partition_sizes) / num_shards
        ),
    )
    cell_sizes = _split_evenly(
        _split_evenly(partition_sizes.sum(), num_shards), cells_per_shard
    )

    @arrow_udf("cell int, shard int, first_slot bigint")
    def assign_cells_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _assign_cells(batches, partition_sizes, cell_sizes, seed)

    cell_window = Window.partitionBy("cell").orderBy(xxhash64(lit(seed), "id"), "id")
    assigned_df = (
        indexed_df.withColumn("target", assign_cells_udf("id"))
        .select("row", "id", "target.*")
        .repartitionById(cell_sizes.size, "cell")
        .withColumn("slot", col("first_slot") + row_number().over(cell_window) - 1)
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    ``population`` holds the size of each category. NumPy's sampler is limited to a billion items,
    so this adds or removes items with binomial draws until the total matches. All items are treated
    symmetrically, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(population)
    while deficit := sample_size - int(sampled.sum()):
        pool = population - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def sample_contingency_row(
    partition_id: int, row_sums: np.ndarray, col_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Return one row of a random contingency table with margins ``row_sums`` and ``col_sums``.

    The partition range is bisected repeatedly, and each bisection splits the column sums with its
    own seeded draw. All tasks therefore agree on the table without ever materializing it.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_col_sums = sample_multivariate_hypergeometric(
            rng, col_sums, int(row_sums[low:middle].sum())
        )
        if partition_id < middle:
            high, col_sums = middle, lower_col_sums
        else:
            low, col_sums = middle, col_sums - lower_col_sums
    return col_sums


def _partition_sizes(indexed_df: DataFrame) -> np.ndarray:
    counts = dict(
        indexed_df.groupBy(shiftright("id", _POSITION_BITS)).count().collect()
    )
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total, along a new last axis, into sizes that differ by at most one."""
    return (totals[..., None] + np.arange(num_parts)[::-1]) // num_parts


def _assign_cells(
    batches: Iterator[pa.Array],
    partition_sizes: np.ndarray,
    cell_sizes: np.ndarray,
    seed: int,
) -> Iterator[pa.Array]:
    """Assign each row id to a cell. ``cell_sizes`` has one row per shard."""
    first_slots = (np.cumsum(cell_sizes, axis=1) - cell_sizes).ravel()
    current_partition, target_cells = None, None
    for batch in batches:
        partition_ids, positions = np.divmod(batch.to_numpy(), 1 << _POSITION_BITS)
        cells = np.empty(len(batch), np.int32)
        for start, end in pairwise(runs(partition_ids)):
            if partition_ids[start] != current_partition:
                current_partition = int(partition_ids[start])
                counts = sample_contingency_row(
                    current_partition, partition_sizes, cell_sizes.ravel(), seed
                )
                target_cells = np.repeat(np.arange(cell_sizes.size), counts)
                np.random.default_rng(
                    [seed, current_partition, current_partition + 1]
                ).shuffle(target_cells)
            cells[start:end] = target_cells[positions[start:end]]
        fields = [cells, cells // cell_sizes.shape[1], first_slots[cells]]
        yield pa.StructArray.from_arrays(fields, ["cell", "shard", "first_slot"])
