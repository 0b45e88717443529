"""Compact summaries on which EM takes the same steps as on the raw values, at any data size.

An EM iteration only sums smooth functions of the value. A single Spark aggregation bins the values
into narrow cells and computes the first twelve power sums of each. These determine six weighted
points per cell that give the same sum as the cell's values for every polynomial up to degree eleven
(Gaussian quadrature; Golub and Welsch, 1969), so hundreds of iterations share a single scan.

No values are sampled or dropped, and accuracy is checked: before an iteration is accepted,
:meth:`Cells.errors` estimates the approximation error under the current model. When a component
becomes too narrow, the values are summarized again with finer cells around it. A cell with a single
distinct value is exact, so refinement always terminates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, least, lit, when

from subpop.fitting.kernel import (
    MIN_SOFT_COUNT,
    Parameters,
    WeightedPoints,
    Segments,
    SufficientStatistics,
    e_step,
)
from subpop.functions.numbers import power_of_two_at_most
from subpop.model import Mixture
from subpop.sources.tables import create_small_table

POINTS_PER_CELL = 6
NUM_POWER_SUMS = 2 * POINTS_PER_CELL

CELL_TYPE = "struct<centre: double, width: double, low: double, high: double, sums: array<double>>"

# A cell's width is at most 1/RESOLUTION of the focus radius or of its distance from the focus,
# whichever is larger.
RESOLUTION = 128

# Maximum estimated relative error allowed in a component's statistics.
TOLERANCE = 1e-10

# Relative noise of a power sum; finer structure inside a cell cannot be recovered from the sums.
_NOISE_FLOOR = 1e-14

# A component whose std shrinks below this ratio in one iteration has collapsed onto a single value.
_MIN_NARROWING_RATIO = 1e-6

# Quadrature error on a logistic curve of slope 1 over [-1, 1]. Scales with slope ** NUM_POWER_SUMS.
_UNIT_ERROR = 2 / math.pi ** (NUM_POWER_SUMS + 1) / 4 ** (POINTS_PER_CELL - 1)

# Number of consecutive points that compress_points merges into one cell.
_POINTS_PER_RUN = 16 * POINTS_PER_CELL


class Focus(NamedTuple):
    """An interval with uniformly fine cells. Outside it, cell width grows with distance."""

    centre: Column | float
    radius: Column | float

    def reach(self, x: Column) -> Column:
        """Return the length scale at ``x``; a cell may span at most a fixed fraction of it."""
        return greatest(F.abs(x - self.centre), lit(self.radius))


def get_model_foci(model: Mixture) -> list[Focus]:
    return [Focus(mean, std) for mean, std, weight in model.components if weight > 0]


def summarize(
    values: DataFrame,
    keys: Sequence[str],
    foci: Sequence[Focus],
    row_weight: Column | float = 1.0,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Aggregate column ``x``, weighted by ``row_weight``, into a ``cell`` struct per group and cell.

    The number of cells grows only logarithmically with the range of the values (see
    :func:`cell_count_upper_bound`), so map-side aggregation reduces a group of any size before the
    shuffle.
    """
    x = col("x")
    target_width = least(*[focus.reach(x) for focus in foci], lit(1e290)) / resolution
    # Widths are powers of two and no finer than double precision, so centres and offsets are exact.
    width = power_of_two_at_most(
        greatest(target_width, F.abs(x) * 2.0**-53, lit(math.ulp(0)))
    )
    binned = (
        values.select(*keys, x, lit(row_weight).alias("_count"), width.alias("_width"))
        .withColumn("_index", expr("bigint(rint(x / _width))"))
        .withColumn("_offset", expr("(x / _width - _index) * 2"))
    )
    cell = _cell_aggregate("_index * _width", "_width")
    return binned.groupBy(*keys, "_width", "_index").agg(cell).drop("_width", "_index")


def summarize_by_boundaries(values: DataFrame, edges: np.ndarray) -> DataFrame:
    """Like :func:`summarize`, with one cell between each consecutive pair of ascending ``edges``."""
    strides = [1 << bit for bit in reversed(range(len(edges).bit_length()))]
    bounds = create_small_table(
        values.sparkSession, [(edges,)], "cuts array<double>"
    ).scalar()
    index = col("_index")
    start = get(bounds, index)
    end = get(bounds, index + 1)
    binned = values.select("x", lit(1.0).alias("_count"), lit(0).alias("_index"))
    for stride in strides:
        next_index = when(get(bounds, index + stride) <= col("x"), index + stride)
        binned = binned.withColumn("_index", next_index.otherwise(index))
    return (
        binned.withColumn("_half", greatest(end / 2 - start / 2, lit(math.ulp(0))))
        .withColumn("_centre", start + col("_half"))
        .withColumn("_offset", expr("(x - _centre) / _half"))
        .groupBy(index)
        .agg(_cell_aggregate("first(_centre)", "2 * first(_half)"))
        .drop(index)
    )


def _cell_aggregate(centre: str, width: str) -> Column:
    sums = ", ".join(
        f"sum(_count{' * _offset' * power})" for power in range(NUM_POWER_SUMS)
    )
    return expr(
        f"struct({centre} AS centre, {width} AS width, min(x) AS low, max(x) AS high, "
        f"array({sums}) AS sums) AS cell"
    )


def cell_count_upper_bound(
    foci: Sequence[Focus], low: float, high: float, resolution: int
) -> float:
    """Return an upper bound on the number of cells needed for values from ``low`` to ``high``.

    On each side, a focus has up to ``2 * resolution`` cells within its radius, plus ``resolution``
    more for each doubling of the distance, until a focus further out determines the cell width.
    """
    cells = 0.0
    for focus, (side, end) in itertools.product(foci, [(-1, low), (1, high)]):
        neighbours = [
            (side * (other.centre - focus.centre), other.radius) for other in foci
        ]
        cutoffs = [
            max(distance, radius) for distance, radius in neighbours if distance > 0
        ]
        extent = min([side * (end - focus.centre), *cutoffs])
        cells += (resolution + 2) * (3 + math.log2(max(extent / focus.radius, 1)))
    return cells


class Cells(NamedTuple):
    """The summary cells of several fits, concatenated into flat arrays."""

    centre: np.ndarray
    width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    fits: Segments

    @classmethod
    def from_arrow(cls, cells: pa.StructArray, sizes: np.ndarray) -> Cells:
        """Build from ``cell`` structs, with ``sizes[fit]`` consecutive structs per fit."""
        *bounds, sums = cells.flatten()
        sums = sums.flatten().to_numpy().reshape(-1, NUM_POWER_SUMS)
        return cls(*(field.to_numpy() for field in bounds), sums, Segments(sizes))

    def of_fits(self, fit_mask: np.ndarray) -> Cells:
        cell_mask = self.fits.expand(fit_mask)
        return Cells(
            *(field[cell_mask] for field in self[:-1]),
            Segments(self.fits.sizes[fit_mask]),
        )

    def points(self) -> WeightedPoints:
        """Return the weighted quadrature points that approximate the values."""
        counts = self.sums[:, :1]
        has_spread = self.low < self.high
        offsets, weights = _gauss_quadrature(self.sums / counts, has_spread)
        # Noise can put a node with negligible weight far outside its cell, whose edges are at +-1.
        values = (
            self.centre[:, None] + np.clip(offsets, -2, 2) * self.width[:, None] / 2
        )
        values = np.where(has_spread[:, None], values, self.low[:, None])
        has_weight = weights > 0
        sizes = self.fits.sum(has_weight.sum(axis=1))
        return WeightedPoints(
            values[has_weight], (weights * counts)[has_weight], Segments(sizes)
        )

    def errors(
        self, parameters: Parameters, statistics: SufficientStatistics
    ) -> np.ndarray:
        """Conservatively estimate the relative error that each cell adds to ``statistics``.

        Where one component dominates a cell, the summed functions are quadratic and the quadrature
        is exact. Error comes from competing components, and depends on their maximum responsibility
        in the cell and on how fast their odds against the dominant component change across it.
        Noise in the power sums adds further error where a component is, or is about to become, much
        narrower than the cell.
        """
        expand = self.fits.expand
        with np.errstate(all="ignore"):
            stds = expand(parameters.stds)
            log_peaks = expand(parameters.log_peaks())
            half_range = (self.high - self.low) / 2 / stds
            distance = (
                np.abs((self.high + self.low) / 2 - expand(parameters.means)) / stds
            )
            min_z = np.maximum(distance - half_range, 0)
            max_z = distance + half_range
            min_log_pdf = log_peaks - max_z**2 / 2
            max_resp = np.exp(
                np.minimum(log_peaks - min_z**2 / 2 - min_log_pdf.max(axis=0), 0)
            )

            dominant = min_log_pdf.argmax(axis=0), np.arange(len(self.low))
            slopes = half_range * (max_z + 2)
            quad_error = max_resp * np.minimum(
                _UNIT_ERROR * (slopes + slopes[dominant]) ** NUM_POWER_SUMS, 1
            )
            quad_error[dominant] = 0
            quad_error += max_resp * quad_error.sum(axis=0)

            next_stds = np.fmax(
                np.sqrt(statistics.variances), parameters.stds * _MIN_NARROWING_RATIO
            )
            noise = (
                _NOISE_FLOOR * (self.width / np.minimum(stds, expand(next_stds))) ** 2
            )
            errors = quad_error * (1 + max_z**2) + max_resp * noise
            errors /= expand(np.maximum(statistics.soft_counts, MIN_SOFT_COUNT))
            return np.where(
                self.low < self.high, self.sums[:, 0] * np.nansum(errors, axis=0), 0
            )

    def blurs(self, errors: np.ndarray, fit_index: int, k: int) -> list[Focus]:
        """Return foci that refine the cells at local maxima of a fit's ``errors``, largest first.

        Errors peak where the dominant one of the ``k`` components changes, at fewer than 2k points.
        """
        indices = self.fits.positions(fit_index)
        indices = indices[np.argsort(self.low[indices])]
        fit_errors = errors[indices]
        padded = np.pad(errors[indices], 1)
        is_significant = fit_errors >= min(fit_errors.max(), TOLERANCE / (2 * k))
        peaks = indices[
            is_significant & (fit_errors >= padded[:-2]) & (fit_errors >= padded[2:])
        ]
        top_peaks = peaks[np.argsort(-errors[peaks])[: 2 * k]]
        bounds = zip(self.low[top_peaks].tolist(), self.high[top_peaks].tolist())
        return [Focus((low + high) / 2, high - low) for low, high in bounds]


class Summary:
    """The cells of an entire column, collected for local EM iterations."""

    def __init__(self, cells: Cells) -> None:
        self.cells = cells
        self.points = cells.points()

    @classmethod
    def collect(cls, cells: DataFrame) -> Summary | None:
        """Collect a DataFrame of ``cell`` structs into a summary, or return None if it is empty."""
        return cls.of(cells.toArrow())

    @classmethod
    def of(cls, table: pa.Table) -> Summary | None:
        """Like :meth:`collect`, for an Arrow table. Cells may overlap, as in combined summaries."""
        cells = table["cell"].combine_chunks()
        if not len(cells):
            return None
        return cls(Cells.from_arrow(cells.sort(by="low"), np.array([len(cells)])))

    def statistics(self, model: Mixture) -> tuple[SufficientStatistics, list[Focus]]:
        """Return the statistics under ``model``, plus foci to refine if the error is too large."""
        parameters = Parameters.of(model)
        statistics = e_step(self.points, parameters)
        errors = self.cells.errors(parameters, statistics)
        return statistics, (
            self.cells.blurs(errors, 0, model.k) if errors.sum() > TOLERANCE else []
        )


def compress_points(points: WeightedPoints) -> WeightedPoints:
    """Approximate ``points`` with far fewer, preserving the power sums of each consecutive run."""
    fits = points.fits
    fit_starts = fits.expand(fits.starts)
    order = np.lexsort((points.values, fit_starts))
    values = points.values[order]
    counts = points.counts[order]
    run_starts = np.flatnonzero(
        (np.arange(len(values)) - fit_starts) % _POINTS_PER_RUN == 0
    )
    runs = Segments(np.diff(run_starts, append=len(values)))

    low = values[run_starts]
    high = values[run_starts + runs.sizes - 1]
    centre = low / 2 + high / 2
    width = np.maximum(high - low, math.ulp(0))
    offsets = (values - runs.expand(centre)) / runs.expand(width) * 2
    sums = runs.sum(counts * np.vander(offsets, NUM_POWER_SUMS, increasing=True).T).T
    runs_per_fit = -(-fits.sizes // _POINTS_PER_RUN)
    return Cells(centre, width, low, high, sums, Segments(runs_per_fit)).points()


def _gauss_quadrature(
    moments: np.ndarray, active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the quadrature nodes and weights that reproduce each row of ``moments``.

    Chebyshev's algorithm gives the recurrence coefficients of each cell's orthogonal polynomials,
    and the nodes are the eigenvalues of the resulting Jacobi matrix. The recurrence stops early for
    a cell with few distinct values, and its unused nodes get a weight of 0.
    """
    jacobi = np.zeros((len(moments), POINTS_PER_CELL, POINTS_PER_CELL))
    alpha = moments[:, 1]
    beta = np.zeros(len(moments))
    prev2, prev = np.zeros_like(moments), moments
    jacobi[:, 0, 0] = alpha
    with np.errstate(all="ignore"):
        for degree in range(1, POINTS_PER_CELL):
            curr = (
                np.roll(prev, -1, axis=1)
                - alpha[:, None] * prev
                - beta[:, None] * prev2
            )
            active = active & (curr[:, degree] > _NOISE_FLOOR)
            alpha = (
                curr[:, degree + 1] / curr[:, degree]
                - prev[:, degree] / prev[:, degree - 1]
            )
            beta = curr[:, degree] / prev[:, degree - 1]
            jacobi[active, degree, degree] = alpha[active]
            jacobi[active, degree, degree - 1] = np.sqrt(beta[active])
            prev2, prev = prev, curr
    nodes, eigenvectors = np.linalg.eigh(jacobi)
    return nodes, eigenvectors[:, 0, :] ** 2
