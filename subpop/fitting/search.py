"""Strategies for escaping poor local optima, since EM alone only guarantees a local optimum."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import pairwise
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subpop.fitting.column import ValueColumn
from subpop.fitting.iteration import Fittable
from subpop.model import Fit, FitOptions, Mixture
from subpop.sources.models import fits_table

Component = tuple[float, float, float]

_TRIAL_ITERATIONS = 20
_NUM_FINALISTS = 3

# Minimum log-likelihood gain per value to accept a move. Smaller gains are just slow progress
# along the same likelihood ridge.
_MIN_GAIN = 1e-5

_get_log_likelihood = attrgetter("log_likelihood")


def fit_from_random_starts(
    df: DataFrame,
    column: str,
    k: int,
    num_starts: int,
    options: FitOptions,
    seed: int = 0,
) -> DataFrame:
    """Return one fit summary per random start; ``best`` flags the highest log-likelihood."""
    values = ValueColumn(df, column)
    fits = [
        values.fit(start, options)
        for start in values.random_starts(k, num_starts, seed)
    ]
    best_start_no = max(
        range(num_starts), key=lambda start_no: fits[start_no].log_likelihood
    )
    fits_df = fits_table(df.sparkSession, fits).withColumnRenamed("fit_no", "start_no")
    return fits_df.withColumn("best", col("start_no") == best_start_no)


def split_and_merge(
    data: Fittable, fit: Fit, options: FitOptions = FitOptions()
) -> list[Fit]:
    """Improve ``fit`` with split-and-merge EM (Ueda, Nakano, Ghahramani and Hinton, 2000).

    A move merges two adjacent components, splits another and refits. Every candidate move gets a
    short trial run, the top candidates are fitted in full, and the best is accepted if it clearly
    improves the log-likelihood. The search stops only when no move does. Termination is guaranteed
    because the minimum standard deviation bounds the likelihood.

    Returns ``fit`` followed by the fit after each accepted move.
    """
    trial_options = replace(options, max_iterations=_TRIAL_ITERATIONS)

    def count_collapsed(candidate: Fit) -> int:
        return sum(
            std <= data.std * options.min_std_ratio for std in candidate.model.stds
        )

    history = [fit]
    while True:
        current = history[-1]
        trials = [
            data.fit(start, trial_options)
            for start in _split_merge_candidates(current.model)
        ]
        finalists = sorted(trials, key=_get_log_likelihood, reverse=True)[
            :_NUM_FINALISTS
        ]
        refits = [data.fit(trial.start, options) for trial in finalists]
        # Reject degenerate fits: collapsing a component onto one value inflates the likelihood.
        eligible = [
            refit
            for refit in refits
            if count_collapsed(refit) <= count_collapsed(current)
        ]
        best = max(eligible, key=_get_log_likelihood, default=current)
        gain = best.log_likelihood - current.log_likelihood
        if gain <= max(_MIN_GAIN * data.n, 10 * options.threshold):
            return history
        history.append(best)


def starts_with_extra_component(model: Mixture) -> Iterator[Mixture]:
    """Yield initial models with one more component than ``model``.

    The first duplicates a component without changing the density, the next ones split each
    component in turn, and the last adds a wide, low-weight component.
    """
    components = model.normalized().components
    half = (*components[0][:2], components[0][2] / 2)
    yield Mixture(*zip(half, half, *components[1:]))
    for i, component in enumerate(components):
        yield Mixture(
            *zip(*components[:i], *_split_component(component), *components[i + 1 :])
        )
    mean, std, _ = reduce(_merge, components)
    yield Mixture(*zip(*components, (mean, 3 * std, 0.01))).normalized()


def _split_merge_candidates(model: Mixture) -> Iterator[Mixture]:
    """Yield the initial model for each move. With two components, the merged one is split."""
    for left, right in pairwise(sorted(range(model.k), key=model.means.__getitem__)):
        for to_split in [j for j in range(model.k) if j not in (left, right)] or [left]:
            components = model.components
            components[left] = _merge(components[left], components[right])
            components[to_split], components[right] = _split_component(
                components[to_split]
            )
            yield Mixture(*zip(*components))


def _merge(first: Component, second: Component) -> Component:
    """Merge two components, preserving their combined weight, mean and variance."""
    weight = first[2] + second[2]
    frac = second[2] / weight if weight else 0.5
    delta = second[0] - first[0]
    variance = (
        (1 - frac) * first[1] ** 2
        + frac * second[1] ** 2
        + frac * (1 - frac) * delta**2
    )
    return first[0] + frac * delta, math.sqrt(variance), weight


def _split_component(component: Component) -> tuple[Component, Component]:
    """Split a component in two, preserving the overall weight, mean and variance."""
    mean, std, weight = component
    return (mean - 0.8 * std, 0.6 * std, weight / 2), (
        mean + 0.8 * std,
        0.6 * std,
        weight / 2,
    )
