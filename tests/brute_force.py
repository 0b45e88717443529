"""Naive reference implementations of the textbook formulas. They share no code with the library."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

STANDARD_PARAMS = (
    [100.0, 150.0, 200.0, 300.0],
    [10.0, 25.0, 20.0, 40.0],
    [0.1, 0.2, 0.4, 0.3],
)


class FitResult(NamedTuple):
    model: tuple
    n: int
    iterations: int
    converged: bool
    log_likelihood: float

    def rows(self, *key) -> list[tuple]:
        return [
            (*key, j, *component, *self[1:])
            for j, component in enumerate(zip(*self.model))
        ]


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def read_finite_values(data_dir: str, table: str = "observations") -> np.ndarray:
    return np.array(
        [row["x"] for row in read_records(data_dir, table) if is_finite(row["x"])]
    )


def read_values_by_series(data_dir: str) -> dict[int, np.ndarray]:
    series = defaultdict(list)
    for row in read_records(data_dir, "observations"):
        if row["series_id"] is not None and is_finite(row["x"]):
            series[row["series_id"]].append(row["x"])
    return {series_id: np.array(values) for series_id, values in series.items()}


def read_valid_versions(data_dir: str) -> list[dict]:
    """Return valid ``series_models`` rows, oldest first, with ``model = (means, stds, weights)``."""
    versions = []
    for row in read_records(data_dir, "series_models"):
        means, stds, weights = model = row["means"], row["stds"], row["weights"]
        if not (means and stds and weights and len(means) == len(stds) == len(weights)):
            continue
        if all(map(is_finite, means + stds + weights)):
            if min(stds) > 0 and min(weights) >= 0 and sum(weights) > 0:
                versions.append(row | {"model": model})
    return sorted(versions, key=lambda row: (row["valid_from"], row["model_id"]))


def weighted_log_densities(values, model) -> np.ndarray:
    means, stds, weights = map(np.array, model)
    z = (np.asarray(values, float)[:, None] - means) / stds
    with np.errstate(divide="ignore"):
        return np.log(weights / (stds * math.sqrt(2 * math.pi))) - z**2 / 2


def log_likelihoods(values, model) -> np.ndarray:
    return np.logaddexp.reduce(weighted_log_densities(values, model), axis=1)


def cdf(value: float, model, upper: bool = False) -> float:
    sign = 1 if upper else -1
    tails = [
        w * math.erfc(sign * (value - m) / s / math.sqrt(2)) / 2
        for m, s, w in zip(*model)
    ]
    return sum(tails) / sum(model[2])


def spread_start(values, k: int) -> tuple:
    mean, std = np.mean(values), np.std(values)
    return (
        np.linspace(mean - std, mean + std, k) if k > 1 else [mean],
        [std / k] * k,
        [1 / k] * k,
    )


def bic(result: FitResult) -> float:
    return (3 * len(result.model[0]) - 1) * math.log(
        result.n
    ) - 2 * result.log_likelihood


def fit(
    values,
    initial_model,
    max_iterations: int = 1000,
    threshold: float = 0.1,
    min_std_ratio: float = 1e-6,
    weights_only: bool = False,
    labels=None,
    background: bool = False,
) -> FitResult:
    """Fit a Gaussian mixture with EM.

    ``labels`` fixes each value's component (-1 for unlabeled). With ``background``, the last
    component is a uniform background.
    """
    values = np.asarray(values, float)
    means, stds, weights = (np.array(params, float) for params in initial_model)
    prev_log_likelihood = math.nan
    for iteration in itertools.count():
        log_probs = weighted_log_densities(values, (means, stds, weights))
        if background:
            log_probs[:, -1] = (
                math.log(weights[-1] / np.ptp(values)) if weights[-1] else -math.inf
            )
        if labels is not None:
            log_probs[
                (labels[:, None] >= 0) & (labels[:, None] != np.arange(len(means)))
            ] = -math.inf
        log_likelihood = math.fsum(np.logaddexp.reduce(log_probs, axis=1))
        converged = abs(log_likelihood - prev_log_likelihood) <= threshold
        if converged or iteration == max_iterations:
            model = means.tolist(), stds.tolist(), weights.tolist()
            return FitResult(model, len(values), iteration, converged, log_likelihood)
        prev_log_likelihood = log_likelihood

        responsibilities = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        for j, responsibility in enumerate([] if weights_only else responsibilities.T):
            if responsibility.sum() < 1e-9:
                weights[j] = 0
                continue
            means[j] = np.average(values, weights=responsibility)
            std = math.sqrt(
                np.average((values - means[j]) ** 2, weights=responsibility)
            )
            stds[j] = max(std, values.std() * min_std_ratio)


def decision_intervals(model) -> list[tuple[float, float, int]]:
    """Return ``(lower, upper, component)`` intervals with the most likely component in each.

    Solves for all pairwise intersections of the weighted densities at 60-digit precision.
    """
    with localcontext(prec=60):
        quadratics = {}
        for j, (m, s, w) in enumerate(zip(*(map(Decimal, params) for params in model))):
            if w:
                quadratics[j] = (
                    -1 / (2 * s * s),
                    m / (s * s),
                    (w / s).ln() - m * m / (2 * s * s),
                )
        roots = set()
        for first, second in itertools.combinations(quadratics.values(), 2):
            a, b, c = (p - q for p, q in zip(first, second))
            if a and b * b - 4 * a * c > Decimal("1e-50"):
                roots |= {
                    (-b + sign * (b * b - 4 * a * c).sqrt()) / (2 * a)
                    for sign in (-1, 1)
                }
            elif b and not a:
                roots.add(-c / b)
        roots = sorted({round(root, 30) for root in roots})
        bounds = (
            [roots[0] - 1, *roots, roots[-1] + 1] if roots else [Decimal(0), Decimal(1)]
        )
        points = [a + (b - a) / Decimal(math.pi) for a, b in itertools.pairwise(bounds)]
        log_probs = [
            {j: (a * x + b) * x + c for j, (a, b, c) in quadratics.items()}
            for x in points
        ]
    labels = [max(scores, key=scores.get) for scores in log_probs]
    spans = zip(labels, itertools.pairwise([-math.inf, *map(float, roots), math.inf]))
    runs = [
        (label, list(run))
        for label, run in itertools.groupby(spans, lambda span: span[0])
    ]
    return [(run[0][1][0], run[-1][1][1], label) for label, run in runs]
