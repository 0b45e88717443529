"""The EM loop for a single fit, independent of how its sufficient statistics are computed."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

from subpop.fitting.kernel import (
    Parameters,
    WeightedPoints,
    SufficientStatistics,
    m_step,
)
from subpop.fitting.newton import accelerate_with_newton
from subpop.fitting.summary import compress_points
from subpop.model import Fit, FitError, FitOptions, Mixture


class Fittable(ABC):
    """Base class for data that can be fitted by computing sufficient statistics for any model.

    Subclasses set ``n``, the number of values, and ``std``, their population standard deviation.
    """

    n: int
    std: float

    @abstractmethod
    def check(self, k: int) -> None:
        """Raise :class:`FitError` unless ``k`` components can be fitted."""

    @abstractmethod
    def statistics(self, model: Mixture) -> SufficientStatistics:
        """Run the E-step and return the sufficient statistics under ``model``."""

    def points(self) -> WeightedPoints | None:
        """Return weighted points representing the data, if available. Newton steps require them."""
        return None

    def improve(
        self, model: Mixture, statistics: SufficientStatistics, min_std: float
    ) -> Mixture:
        """Run the M-step and return the updated model."""
        return _to_mixture(m_step(statistics, Parameters.of(model), min_std))

    def fit(self, start: Mixture, options: FitOptions = FitOptions()) -> Fit:
        """Iterate from ``start`` until a stopping criterion in ``options`` is met."""
        return deque(self.trace(start, options), maxlen=1).pop()

    def trace(
        self, start: Mixture, options: FitOptions = FitOptions()
    ) -> Iterator[Fit]:
        """Yield the initial fit as iteration 0, then the fit after each iteration."""
        self.check(start.k)
        statistics = self.statistics(start)
        initial_fit = Fit(
            start,
            start,
            self.n,
            options.threshold,
            0,
            False,
            _finite_log_likelihood(statistics),
        )
        yield initial_fit
        yield from self._iterate(initial_fit, statistics, options)

    def resume(self, fit: Fit, options: FitOptions = FitOptions()) -> Iterator[Fit]:
        """Resume from ``fit``, yielding the remaining iterations of :meth:`trace`."""
        if not options.ends(fit):
            yield from self._iterate(fit, self.statistics(fit.model), options)

    def _iterate(
        self, fit: Fit, statistics: SufficientStatistics, options: FitOptions
    ) -> Iterator[Fit]:
        # Each E-step is used twice: to evaluate the current model and as input to the next M-step.
        update_model = self._leap if options.accelerated else self.improve
        while not options.ends(fit):
            model = update_model(
                fit.model, statistics, self.std * options.min_std_ratio
            )
            statistics = self.statistics(model)
            log_likelihood = _finite_log_likelihood(statistics)
            converged = abs(log_likelihood - fit.log_likelihood) <= options.threshold
            fit = Fit(
                fit.start,
                model,
                self.n,
                options.threshold,
                fit.iterations + 1,
                converged,
                log_likelihood,
            )
            yield fit

    def _leap(
        self, model: Mixture, statistics: SufficientStatistics, min_std: float
    ) -> Mixture:
        em_model = self.improve(model, statistics, min_std)
        if (points := self.points()) is None:
            return em_model
        best_parameters = accelerate_with_newton(
            points,
            compress_points(points),
            Parameters.of(em_model),
            np.array([min_std]),
        )
        return _to_mixture(best_parameters)


def validate_values(
    n: int, std: float, has_distinct: Callable[[int], bool], k: int
) -> None:
    """Raise :class:`FitError` unless data with these statistics supports ``k`` components."""
    if n == 0:
        raise FitError("the data holds no finite value")
    if std == 0:
        raise FitError("the data is constant")
    if not math.isfinite(std):
        raise FitError("the spread of the data is not finite")
    if not has_distinct(k):
        raise FitError(f"the data holds fewer than {k} distinct values")


def _to_mixture(parameters: Parameters) -> Mixture:
    if not np.isfinite(parameters).all():
        raise FitError("the fit reached parameters that are not finite")
    return Mixture(*np.array(parameters)[:, :, 0].tolist())


def _finite_log_likelihood(statistics: SufficientStatistics) -> float:
    log_likelihood = statistics.log_likelihood.item()
    if not math.isfinite(log_likelihood):
        raise FitError("the fit reached a log-likelihood that is not finite")
    return log_likelihood
