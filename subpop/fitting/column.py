"""Fit a single mixture to an entire column."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    struct,
    when,
)

from subpop.fitting.iteration import Fittable, validate_values
from subpop.fitting.kernel import WeightedPoints, SufficientStatistics
from subpop.fitting.scan import scan_statistics
from subpop.fitting.summary import (
    RESOLUTION,
    Focus,
    Summary,
    get_model_foci,
    cell_count_upper_bound,
    summarize,
)
from subpop.functions.numbers import is_finite
from subpop.model import Fit, FitOptions, Mixture, validate_component_count
from subpop.operators.profile import as_double, select_finite_values, summary_aggregates
from subpop.operators.sampling import sample_distinct_values
from subpop.sources.workspace import cached

log = logging.getLogger(__name__)

# A cell takes 128 bytes, so a summary stays below 9 MB.
MAX_CELLS = 65_536

# Number of full-scan iterations to run before retrying a failed summary refinement.
_SCANS_PER_ATTEMPT = 10


class ValueColumn(Fittable):
    """The finite values of a numeric column, reusable across multiple fits.

    One scan profiles the column and another summarizes it (see :mod:`subpop.fitting.summary`); all
    iterations of all fits then share the summary. If no summary within ``max_cells`` cells is fine
    enough for a model, that iteration falls back to aggregating over the rows; ``max_cells=0``
    forces this for every iteration. Both paths give the same results up to rounding error.

    ``count_column`` gives each row a frequency weight; rows whose count is not finite and positive
    are dropped. ``total_count`` is the sum of the counts. Pass a precomputed ``profile`` and
    ``summary`` to skip the corresponding scans, as :meth:`of_subsets` does.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        count_column: str | None = None,
        max_cells: int = MAX_CELLS,
        *,
        profile: Row | None = None,
        summary: Summary | None = None,
    ) -> None:
        count = lit(1.0)
        if count_column:
            count = as_double(df, count_column)
            df = df.filter(is_finite(count) & (count > 0))
        self.values = select_finite_values(df, column, [count.alias("count")])
        self._max_cells = max_cells
        self._summary = summary
        self._scans_in_a_row = 0

        self._profile = (
            profile or self.values.agg(_profile_aggregate(col("x"))).first()[0]
        )
        self.n, self.mean, self.std, self.low, self.high, _ = self._profile
        self.total_count = float(self.n)
        if count_column and self.std and math.isfinite(self.std):
            weighted_stats = self.statistics(Mixture([self.mean], [self.std], [1.0]))
            self.total_count = weighted_stats.soft_counts.item()
            self.mean = weighted_stats.means.item()
            self.std = math.sqrt(weighted_stats.variances.item())

    @classmethod
    def of_subsets(
        cls, df: DataFrame, column: str, part_id: Column, subsets: Sequence[list[int]]
    ) -> list[ValueColumn]:
        """Build a ``ValueColumn`` per subset of a few part ids (e.g. folds), using two scans."""
        values_df = select_finite_values(df, column, [part_id.alias("part")])
        x = col("x")
        predicates = [col("part").isin(subset) for subset in subsets]
        overall_profile, *profiles = values_df.agg(
            _profile_aggregate(x),
            *(_profile_aggregate(when(predicate, x)) for predicate in predicates),
        ).first()

        summaries, foci = [None] * len(subsets), [
            Focus(overall_profile.mean, overall_profile.std or 1.0)
        ]
        cells_per_part = MAX_CELLS // len(set().union(*subsets))
        if overall_profile.n and (
            resolution := _finest_resolution(foci, overall_profile, cells_per_part)
        ):
            cells = summarize(
                values_df, ["part"], foci, resolution=resolution
            ).toArrow()
            summaries = [
                Summary.of(cells.filter(pc.field("part").isin(subset)))
                for subset in subsets
            ]
        return [
            cls(values_df.filter(predicate), "x", profile=profile, summary=summary)
            for predicate, profile, summary in zip(predicates, profiles, summaries)
        ]

    def cached(self) -> AbstractContextManager:
        """Return a context manager that caches the values on the executors for repeated reads."""
        return cached(self.values)

    def check(self, k: int) -> None:
        validate_values(self.n, self.std, self.has_distinct, k)

    def has_distinct(self, count: int) -> bool:
        """Return whether the column has at least ``count`` distinct values."""
        if (self._profile.different or 0) >= count:
            return True
        return self.values.select("x").distinct().limit(count).count() == count

    def spread_start(self, k: int) -> Mixture:
        """Initialize ``k`` equal-weight components, evenly spaced from mean - std to mean + std."""
        validate_component_count(k)
        self.check(k)
        means = [self.mean + self.std * (i / max(k - 1, 1)) for i in range(1 - k, k, 2)]
        return Mixture(means, [self.std / k] * k, [1 / k] * k)

    def random_starts(self, k: int, n_starts: int = 1, seed: int = 0) -> list[Mixture]:
        """Initialize models with ``k`` distinct sampled means, the data's std and equal weights."""
        validate_component_count(k)
        self.check(k)
        sampled_means = sample_distinct_values(self.values, k, n_starts, seed)
        return [Mixture(means, [self.std] * k, [1 / k] * k) for means in sampled_means]

    def statistics(self, model: Mixture) -> SufficientStatistics:
        self._summary = self._summary or self._summarize([])
        summary, refinement_foci = self._summary, []
        while summary:
            statistics, new_foci = summary.statistics(model)
            if not new_foci:
                self._summary, self._scans_in_a_row = summary, 0
                return statistics
            if self._scans_in_a_row % _SCANS_PER_ATTEMPT:
                break
            refinement_foci += new_foci
            summary = self._summarize([*get_model_foci(model), *refinement_foci])
        self._scans_in_a_row += 1
        return scan_statistics(self.values, model)

    def points(self) -> WeightedPoints | None:
        return None if self._scans_in_a_row else self._summary and self._summary.points

    def _summarize(self, extra_foci: Sequence[Focus]) -> Summary | None:
        """Build the finest summary guaranteed to fit in ``max_cells``, or return None."""
        foci = [Focus(self._profile.mean, self._profile.std or 1.0), *extra_foci]
        if not (resolution := _finest_resolution(foci, self._profile, self._max_cells)):
            return None
        log.info("summarizing %d values around %d foci", self.n, len(foci))
        return Summary.collect(
            summarize(self.values, [], foci, col("count"), resolution)
        )


def _profile_aggregate(x: Column) -> Column:
    # Counting bits in a hash bitmap gives a lower bound on the distinct count without shuffling values.
    hash_bit = call_function(
        "shiftleft", x.isNotNull().cast("bigint"), F.hash(x).bitwiseAND(63)
    )
    return struct(
        *summary_aggregates(x), bit_count(bit_or(hash_bit)).alias("different")
    )


def _finest_resolution(
    foci: Sequence[Focus], profile: Row, max_cells: int
) -> int | None:
    for resolution in (RESOLUTION, RESOLUTION // 2, RESOLUTION // 4):
        if (
            cell_count_upper_bound(foci, profile.min_x, profile.max_x, resolution)
            <= max_cells
        ):
            return resolution
    return None


def fit(
    df: DataFrame,
    column: str,
    k: int,
    options: FitOptions = FitOptions(),
    seed: int = 0,
) -> Fit:
    """Fit ``k`` Gaussian components to the finite values of ``column``, randomly initialized."""
    validate_component_count(k)
    values = ValueColumn(df, column)
    return values.fit(values.random_starts(k, seed=seed)[0], options)
