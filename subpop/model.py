"""Immutable value objects shared by jobs: the mixture model, fit options and fit result."""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

LOG_SQRT_TWO_PI = 0.5 * math.log(2 * math.pi)


class FitError(ValueError):
    """Raised when the requested model cannot be fitted to the data."""


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture model whose components are identified by index.

    Weights are not normalized: they need not sum to 1, and individual weights may be 0.
    """

    means: tuple[float, ...]
    stds: tuple[float, ...]
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        for name in ("means", "stds", "weights"):
            values = tuple(getattr(self, name))
            if not all(value is not None and math.isfinite(value) for value in values):
                raise ValueError(f"{name} must be finite numbers, got {values}")
            object.__setattr__(self, name, tuple(map(float, values)))
        if not len(self.means) == len(self.stds) == len(self.weights):
            raise ValueError("means, stds and weights must be equally long")
        if not self.means:
            raise ValueError("a mixture needs at least one component")
        if min(self.stds) <= 0:
            raise ValueError(f"stds must be positive, got {self.stds}")
        if min(self.weights) < 0 or max(self.weights) == 0:
            raise ValueError(
                f"weights must be non-negative and not all 0, got {self.weights}"
            )

    @property
    def k(self) -> int:
        return len(self.means)

    @property
    def components(self) -> list[tuple[float, float, float]]:
        """The mean, standard deviation and weight of each component."""
        return list(zip(self.means, self.stds, self.weights))

    @property
    def log_peaks(self) -> list[float]:
        """The log of each component's weighted density at its own mean."""
        return [
            _log_weight_std_ratio(weight, std) - LOG_SQRT_TWO_PI
            for _, std, weight in self.components
        ]

    def normalized(self) -> Mixture:
        """Return a copy with the weights normalized to sum to 1."""
        total = math.fsum(self.weights)
        return Mixture(
            self.means, self.stds, tuple(weight / total for weight in self.weights)
        )

    def cdf(self, value: float) -> float:
        """Evaluate the cumulative distribution function at ``value``."""
        terms = (
            weight * NormalDist(mean, std).cdf(value)
            for mean, std, weight in self.components
        )
        return math.fsum(terms) / math.fsum(self.weights)

    def quantile(self, probability: float) -> float:
        """Return the value at which :meth:`cdf` reaches ``probability``, using bisection."""
        quantiles = [
            NormalDist(mean, std).inv_cdf(probability)
            for mean, std, _ in self.components
        ]
        low, high = min(quantiles), max(quantiles)
        while low < (middle := low / 2 + high / 2) < high:
            low, high = (
                (middle, high) if self.cdf(middle) < probability else (low, middle)
            )
        return high


@dataclass(frozen=True)
class FitOptions:
    """Stopping criteria and standard deviation floor for a fit.

    A fit stops after the first iteration that changes the total log-likelihood by at most
    ``threshold``, or after ``max_iterations``. Standard deviations are floored at ``min_std_ratio``
    times that of the data, which keeps the density finite if a component collapses onto one value.

    Plain EM converges slowly where the likelihood is flat and may stop far from the maximum. If
    ``accelerated`` is set, each iteration on a summary or a group ends with a Newton step, which
    can replace thousands of EM iterations.
    """

    threshold: float = 0.1
    max_iterations: int = 1000
    min_std_ratio: float = 1e-6
    accelerated: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.threshold < math.inf:
            raise ValueError(
                f"threshold must be finite and not negative, got {self.threshold}"
            )
        if self.max_iterations < 1:
            raise ValueError(
                f"max_iterations must be at least 1, got {self.max_iterations}"
            )
        if not 0 < self.min_std_ratio <= 1:
            raise ValueError(
                f"min_std_ratio must lie in (0, 1], got {self.min_std_ratio}"
            )

    def ends(self, fit: Fit) -> bool:
        return fit.converged or fit.iterations >= self.max_iterations


@dataclass(frozen=True)
class Fit:
    """The fit result after ``iterations`` iterations, with the ``log_likelihood`` of ``model``."""

    start: Mixture
    model: Mixture
    n: int
    threshold: float
    iterations: int
    converged: bool
    log_likelihood: float


def _log_weight_std_ratio(weight: float, std: float) -> float:
    """Return ``log(weight / std)``.

    Divides first, unless that would overflow or underflow, so that components with equal peak
    densities tie exactly.
    """
    if 1e-300 < weight / std < math.inf:
        return math.log(weight / std)
    return math.log(weight) - math.log(std) if weight else -math.inf


def validate_component_count(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
