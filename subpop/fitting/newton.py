"""Damped Newton steps that speed up convergence on flat likelihood ridges, where EM stalls."""

from __future__ import annotations

import numpy as np

from subpop.fitting.kernel import Parameters, WeightedPoints, e_step, m_step

# Relative to the curvature that EM assumes: 1 is roughly an EM step, and 0 a full Newton step.
_DAMPING_FACTORS = (1e-3, 1e-4, 1e-5, 1e-6, 1e-7, 1e-8)
_FALLBACK_DAMPING_FACTORS = (1e-2, 1e-1)

# Fraction of the log-likelihood gain on the compressed points that the full points must confirm.
_MIN_CONFIRMED_GAIN_RATIO = 0.9


def accelerate_with_newton(
    points: WeightedPoints,
    compressed_points: WeightedPoints,
    em_parameters: Parameters,
    min_stds: np.ndarray,
) -> Parameters:
    """Refine each fit's ``em_parameters`` with Newton steps while the likelihood increases.

    The search runs on the much smaller ``compressed_points``, and falls back to ``points`` only if
    it finds no gain that they confirm.
    """
    fit_indices = np.arange(len(min_stds))
    models = np.array(em_parameters)
    with np.errstate(all="ignore"):
        for i in fit_indices[np.isfinite(models).all(axis=(0, 1))]:
            active_components = np.s_[:, models[2, :, i] > 0, i : i + 1]
            start = Parameters(*models[active_components])
            fine, coarse = points.of_fits(fit_indices == i), compressed_points.of_fits(
                fit_indices == i
            )
            best = _damped_newton_search(coarse, start, min_stds[i])
            if (
                not 0
                < _MIN_CONFIRMED_GAIN_RATIO * _log_likelihood_gain(coarse, start, best)
                < _log_likelihood_gain(fine, start, best)
            ):
                best = _damped_newton_search(fine, start, min_stds[i])
            models[active_components] = best
    return Parameters(*models)


def _log_likelihood_gain(
    points: WeightedPoints, before: Parameters, after: Parameters
) -> float:
    log_likelihoods = [
        e_step(points, model).log_likelihood.item() for model in (before, after)
    ]
    return log_likelihoods[1] - log_likelihoods[0]


def _damped_newton_search(
    points: WeightedPoints, start: Parameters, min_std: float
) -> Parameters:
    """Reduce damping while the likelihood improves, or increase it if the first step overshoots."""
    start_approximation = _QuadraticApproximation(points, start)
    best, best_log_likelihood = start, e_step(points, start).log_likelihood

    def try_step(damping: float) -> bool:
        nonlocal best, best_log_likelihood
        # The ridge is curved, so follow each step with a short corrector step back onto it.
        trial_approximation = _QuadraticApproximation(
            points, start_approximation.step(damping, min_std)
        )
        candidate = trial_approximation.step(max(damping, _DAMPING_FACTORS[0]), min_std)
        statistics = e_step(points, candidate)
        if improved := bool(statistics.log_likelihood > best_log_likelihood):
            best, best_log_likelihood = (
                m_step(statistics, candidate, min_std),
                statistics.log_likelihood,
            )
        return improved

    for damping in _DAMPING_FACTORS:
        if not try_step(damping):
            break
    for damping in _FALLBACK_DAMPING_FACTORS:
        if best is not start or try_step(damping):
            break
    return best


class _QuadraticApproximation:
    """Second-order approximation of the log-likelihood around a model.

    Parameterized by the means (in units of std), log stds and log weights.
    """

    def __init__(self, points: WeightedPoints, model: Parameters) -> None:
        self._model, k = model, len(model.means)
        z = (points.values - model.means) / model.stds
        responsibilities = model.log_peaks() - z * z / 2
        responsibilities = np.exp(responsibilities - responsibilities.max(axis=0))
        responsibilities /= responsibilities.sum(axis=0)
        component_scores = np.array([z, z * z - 1, np.ones_like(z)])
        scores = component_scores * responsibilities
        weighted_scores = scores * points.counts

        # Observed information matrix, following Louis (1982).
        mean_score, log_std_score, soft_counts = weighted_scores.sum(axis=2)
        expected_counts = points.counts.sum() * model.weights.ravel()
        zeros = np.zeros(k)
        complete_information = [
            [soft_counts, 2 * mean_score, zeros],
            [2 * mean_score, 2 * (log_std_score + soft_counts), zeros],
            [zeros, zeros, expected_counts],
        ]
        component_blocks = np.array(complete_information) - np.einsum(
            "ajp,bjp->abj", weighted_scores, component_scores
        )
        information = np.einsum("abj,ij->aibj", component_blocks, np.eye(k)).reshape(
            3 * k, 3 * k
        )
        information += weighted_scores.reshape(3 * k, -1) @ scores.reshape(3 * k, -1).T

        scale = (
            np.concatenate([expected_counts, 2 * expected_counts, expected_counts])
            ** -0.5
        )
        information *= scale * scale[:, None]
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.where(np.isfinite(information), information, 0)
        )
        self._curvatures = np.abs(eigenvalues)
        self._axes = eigenvectors * scale[:, None]
        self._slopes = (
            np.concatenate([mean_score, log_std_score, soft_counts - expected_counts])
            @ self._axes
        )

    def step(self, damping: float, min_std: float) -> Parameters:
        delta = self._axes @ (self._slopes / (self._curvatures + damping))
        mean_deltas, log_std_deltas, log_weight_deltas = delta.reshape(3, -1, 1) / max(
            1, np.abs(delta).max()
        )
        means, stds, weights = self._model
        weights = weights * np.exp(log_weight_deltas)
        new_stds = np.maximum(stds * np.exp(log_std_deltas), min_std)
        return Parameters(means + mean_deltas * stds, new_stds, weights / weights.sum())
