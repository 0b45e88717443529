"""Fit mixtures using only a fixed-size summary of the values, which is never refined.

Cell boundaries are placed at quantiles, so cells are narrow wherever values are dense, regardless
of scale or outliers. Each quantile value gets its own cell, which isolates frequent values, and
boundaries in the tails are spaced geometrically.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from subpop.fitting.iteration import Fittable, validate_values
from subpop.fitting.kernel import (
    Parameters,
    WeightedPoints,
    Segments,
    SufficientStatistics,
    e_step,
    pool_moments,
)
from subpop.fitting.summary import Cells, Summary, summarize_by_boundaries
from subpop.model import Mixture
from subpop.operators.profile import select_finite_values

MAX_CELLS = 4096


def build_summary_cells(
    values_df: DataFrame, max_cells: int = MAX_CELLS
) -> Cells | None:
    """Bin column ``x`` into at most ``max_cells`` cells in two scans; return None if empty."""
    probabilities = _quantile_probabilities(max_cells)
    if not (
        quantiles := values_df.approxQuantile(
            "x", probabilities.tolist(), float(probabilities[1]) / 2
        )
    ):
        return None
    return Summary.collect(
        summarize_by_boundaries(values_df, _cell_boundaries(np.array(quantiles)))
    ).cells


class CondensedColumn(Fittable):
    """A single summary of a column's finite values, with up to six weighted points per cell."""

    def __init__(self, df: DataFrame, column: str, max_cells: int = MAX_CELLS) -> None:
        self._values = select_finite_values(df, column)
        self.cells = build_summary_cells(self._values, max_cells)
        block_summary = BlockSummary.of(self.cells)
        self.n = block_summary.n
        self.std = block_summary.std
        self._points = self.cells and self.cells.points()

    def check(self, k: int) -> None:
        validate_values(self.n, self.std, self._has_distinct, k)

    def statistics(self, model: Mixture) -> SufficientStatistics:
        return e_step(self._points, Parameters.of(model))

    def _has_distinct(self, count: int) -> bool:
        distinct_lower_bound = len(np.union1d(self.cells.low, self.cells.high))
        return (
            distinct_lower_bound >= count
            or self._values.distinct().limit(count).count() == count
        )


class BlockSummary(Fittable):
    """A mergeable summary that represents values as blocks with a count, mean and variance.

    All values in a block share the same responsibilities (Verbeek, Nunnink and Vlassis, 2006). The
    log-likelihood is then a true lower bound that increases with every iteration, however coarse
    the blocks are, and no component can become narrower than the values assigned to it.
    """

    COLUMNS = "count double, mean double, variance double"

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows.reshape(-1, 3)
        self.n = round(self.rows[:, 0].sum())
        self.std = (
            math.sqrt(_pool(self.rows, np.array([len(self.rows)]))[0, 2])
            if self.n
            else 0.0
        )

    @classmethod
    def of(cls, cells: Cells | None) -> BlockSummary:
        if cells is None:
            return cls(np.empty(0))
        counts = cells.sums[:, 0]
        half_widths = cells.width / 2
        first_moments, second_moments = cells.sums[:, 1:3].T / counts
        means = np.clip(
            cells.centre + first_moments * half_widths, cells.low, cells.high
        )
        stds = np.sqrt(np.abs(second_moments - first_moments**2)) * half_widths
        stds = np.minimum(stds, cells.high / 2 - cells.low / 2)
        with np.errstate(over="ignore"):
            return cls(np.column_stack([counts, means, stds**2]))

    def pooled_with(
        self, other: BlockSummary, max_blocks: int = MAX_CELLS
    ) -> BlockSummary:
        """Merge this summary with ``other`` into at most ``max_blocks`` blocks."""
        rows = np.concatenate([self.rows, other.rows])
        if not len(rows):
            return self
        rows = rows[np.argsort(rows[:, 1])]
        counts, merge_keys, _ = rows.T
        if len(rows) > max_blocks:
            probabilities = _quantile_probabilities(max_blocks)
            quantiles = np.quantile(
                merge_keys, probabilities, weights=counts, method="inverted_cdf"
            )
            merge_keys = np.searchsorted(
                _cell_boundaries(quantiles), merge_keys, side="right"
            )
        return BlockSummary(_pool(rows, np.unique(merge_keys, return_counts=True)[1]))

    def check(self, k: int) -> None:
        validate_values(self.n, self.std, lambda count: len(self.rows) >= count, k)

    def statistics(self, model: Mixture) -> SufficientStatistics:
        counts, means, variances = self.rows.T
        points = WeightedPoints(means, counts, Segments(np.array([len(means)])))
        return e_step(points, Parameters.of(model), variances)


def _quantile_probabilities(max_cells: int) -> np.ndarray:
    if max_cells < 16:
        raise ValueError(f"a summary needs at least 16 cells, got {max_cells}")
    return np.linspace(0, 1, max_cells // 4)


def _cell_boundaries(quantiles: np.ndarray) -> np.ndarray:
    """Return up to four boundaries per quantile; the first and last quantiles are the min and max."""
    boundaries = [quantiles, np.nextafter(quantiles, quantiles[-1])]
    median = quantiles[len(quantiles) // 2]
    for inner, outer in (quantiles[[1, 0]], quantiles[[-2, -1]]):
        if outer_offset := outer / 2 - median / 2:
            inner_offset = (
                (inner / 2 - median / 2) or outer_offset * 2.0**-52 or outer_offset
            )
            boundaries.append(
                2
                * (
                    median / 2
                    + np.geomspace(
                        inner_offset, outer_offset, len(quantiles), endpoint=False
                    )
                )
            )
    return np.unique(np.concatenate(boundaries))


def _pool(rows: np.ndarray, segment_sizes: np.ndarray) -> np.ndarray:
    """Merge each segment of consecutive blocks, as given by ``segment_sizes``, into one block."""
    return np.column_stack(pool_moments(*rows.T, Segments(segment_sizes)))
