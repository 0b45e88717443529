"""Executor-side EM: each task iterates the fits in its partition in cache-sized chunks.

Each row holds the state of one fit and, in ``_data``, either the raw values of a small group or the
summary cells of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subpop.fitting import status
from subpop.fitting.kernel import (
    Parameters,
    WeightedPoints,
    SufficientStatistics,
    e_step,
    m_step,
    m_step_weights_only,
)
from subpop.fitting.newton import accelerate_with_newton
from subpop.fitting.summary import (
    POINTS_PER_CELL,
    TOLERANCE,
    Cells,
    Focus,
    compress_points,
)

# Target chunk size, measured in points times components.
_TERMS_PER_CHUNK = 65_536

_FIRST_ROUND_ITERATIONS = 12


class FitConfig(NamedTuple):
    """Settings shared by all fits in a run."""

    max_iterations: int
    min_std_ratio: float = 0.0
    weights_only: bool = False
    accelerated: bool = False


def advance_fits(
    batches: Iterator[pa.RecordBatch], rule: FitConfig
) -> Iterator[pa.RecordBatch]:
    """Iterate every ready fit until it finishes or pauses, and pass other rows through unchanged.

    Most fits finish within a few iterations. The rest are rechunked after increasingly long rounds,
    so that they share vectorized NumPy calls instead of each running in a nearly empty chunk.
    """
    for fits in batches:
        round_iterations = _FIRST_ROUND_ITERATIONS
        while True:
            is_ready = pc.equal(fits["status"], status.READY)
            yield fits.drop_columns("_data").filter(pc.invert(is_ready))
            if not is_ready.true_count:
                break
            chunks = cache_sized_chunks(fits.filter(is_ready))
            fits = pa.concat_batches(
                [_advance(chunk, round_iterations, rule) for chunk in chunks]
            )
            round_iterations *= 4


def _is_summarized(fits: pa.RecordBatch) -> bool:
    return pa.types.is_struct(fits["_data"].type.value_type)


def cache_sized_chunks(fits: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group fits by component count and split them into chunks sized for the CPU cache."""
    component_counts = fits["means"].value_lengths().to_numpy()
    point_counts = fits["_data"].value_lengths().to_numpy().astype(np.int64)
    point_counts *= POINTS_PER_CELL if _is_summarized(fits) else 1
    for k in np.unique(component_counts):
        indices = np.flatnonzero(component_counts == k)
        chunk_ids = np.cumsum(point_counts[indices]) * k // _TERMS_PER_CHUNK
        yield from map(
            fits.take, np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1)
        )


def _advance(
    fits: pa.RecordBatch, round_iterations: int, rule: FitConfig
) -> pa.RecordBatch:
    state = _ChunkState(fits, rule)
    for _ in range(round_iterations):
        state.iterate()
        if not len(state.running):
            break
    return state.rows()


class _ChunkState:
    """Array-backed state of a chunk of fits. Finished or paused fits are removed from ``running``."""

    def __init__(self, fits: pa.RecordBatch, rule: FitConfig) -> None:
        self._fits, self._rule = fits, rule
        self.running = np.arange(len(fits))

        data = fits["_data"].flatten()
        sizes = fits["_data"].value_lengths().to_numpy()
        if _is_summarized(fits):
            self._cells = Cells.from_arrow(data, sizes)
            self._points = self._cells.points()
        else:
            self._cells = None
            self._points = WeightedPoints.of_values(data.to_numpy(), sizes)
        use_newton = rule.accelerated and not rule.weights_only
        self._outline = compress_points(self._points) if use_newton else None

        flat_params = np.array(
            [fits[name].flatten().to_numpy() for name in Parameters._fields]
        )
        self._models = flat_params.reshape(len(flat_params), len(fits), -1).transpose(
            0, 2, 1
        )
        self._thresholds = fits["threshold"].to_numpy()
        self._min_stds = fits["std"].to_numpy() * rule.min_std_ratio
        self._iterations = fits["iterations"].to_numpy().copy()
        # Until a fit finishes, this holds the log-likelihood of the previous iteration's model.
        self._totals = fits["log_likelihood"].fill_null(np.nan).to_numpy().copy()
        self._converged = np.zeros(len(fits), bool)
        self._blurs: dict[int, list[Focus]] = {}

    def iterate(self) -> None:
        """Run the E-step for every running fit, then update the models of those that continue."""
        current = Parameters(*self._models[:, :, self.running])
        statistics = e_step(self._points, current)
        is_accurate = self._trusted(current, statistics)

        scored = self.running[is_accurate]
        totals = statistics.log_likelihood[is_accurate]
        self._converged[scored] = (
            np.abs(totals - self._totals[scored]) <= self._thresholds[scored]
        )
        self._totals[scored] = totals
        at_limit = self._iterations >= self._rule.max_iterations
        active = (
            is_accurate
            & ~(self._converged | at_limit | ~np.isfinite(self._totals))[self.running]
        )

        if self._rule.weights_only:
            updated = m_step_weights_only(statistics, current)
        else:
            updated = m_step(statistics, current, self._min_stds[self.running])
        self.running = self.running[active]
        updated = Parameters(*np.array(updated)[:, :, active])
        self._iterations[self.running] += 1
        if not active.all():
            self._points = self._points.of_fits(active)
            self._cells = self._cells and self._cells.of_fits(active)
            self._outline = self._outline and self._outline.of_fits(active)
        if self._outline:
            updated = accelerate_with_newton(
                self._points, self._outline, updated, self._min_stds[self.running]
            )
        self._models[:, :, self.running] = updated

    def rows(self) -> pa.RecordBatch:
        """Return the input rows updated with each fit's current state."""
        statuses = np.full(len(self._fits), status.FITTED, dtype=object)
        statuses[~np.isfinite(self._totals)] = status.NOT_FINITE
        statuses[list(self._blurs)] = status.PAUSED
        statuses[self.running] = status.READY
        refinement_foci = [self._blurs.get(i, []) for i in range(len(self._fits))]
        updates = {
            "status": statuses,
            "iterations": self._iterations,
            "converged": self._converged,
            "log_likelihood": self._totals,
            "_new_blurs": pa.array(refinement_foci, self._fits["_new_blurs"].type),
        }
        offsets = np.arange(len(self._fits) + 1) * self._models.shape[1]
        for name, values in zip(Parameters._fields, self._models):
            updates[name] = pa.ListArray.from_arrays(offsets, values.T.ravel())
        columns = {
            name: updates.get(name, self._fits[name])
            for name in self._fits.schema.names
        }
        return pa.RecordBatch.from_pydict(columns).cast(self._fits.schema)

    def _trusted(
        self, current: Parameters, statistics: SufficientStatistics
    ) -> np.ndarray:
        """Return a mask of running fits within tolerance; record refinement foci for the rest."""
        if self._cells is None:
            return np.ones(len(self.running), bool)
        errors = self._cells.errors(current, statistics)
        is_accurate = self._cells.fits.sum(errors) <= TOLERANCE
        for i in np.flatnonzero(~is_accurate):
            self._blurs[self.running[i]] = self._cells.blurs(
                errors, i, len(current.means)
            )
        return is_accurate
