"""Quantiles of stored models, and model initialization from data quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from subpop.functions.models import MODEL_COLUMNS
from subpop.functions.normal import TAIL_POLE, TAIL_TERMS
from subpop.model import validate_component_count
from subpop.operators.profile import select_finite_values, summary_aggregates

_PROBABILITY_TOLERANCE = 1e-12


def compute_model_quantiles(
    models: DataFrame, keys: Sequence[str], percents: Sequence[float]
) -> DataFrame:
    """Compute the ``quantile`` of each valid model at each percentile ``pct``.

    A mixture's quantile has no closed form. An Arrow UDF runs vectorized bisection over a batch of
    models, whereas Spark's array functions would be interpreted one element at a time.
    """
    if not all(0 < percent < 100 for percent in percents):
        raise ValueError(f"percents must lie between 0 and 100, got {percents}")

    @arrow_udf("array<double>")
    def solve(means: pa.Array, stds: pa.Array, weights: pa.Array) -> pa.Array:
        sizes = means.value_lengths().to_numpy()
        flat_params = [array.flatten().to_numpy() for array in (means, stds, weights)]
        quantiles = np.column_stack(
            [
                _bisect_quantiles(*flat_params, sizes, percent / 100)
                for percent in percents
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * len(percents), quantiles.ravel()
        )

    quantile_pairs = arrays_zip(lit(list(percents)), solve(*MODEL_COLUMNS))
    return models.select(*keys, inline(quantile_pairs).alias("pct", "quantile"))


def _bisect_quantiles(
    means: np.ndarray,
    stds: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    probability: float,
) -> np.ndarray:
    """Find each model's quantile by bisection, bracketed by the quantiles of its components.

    ``sizes`` holds the number of components in each model.
    """
    offsets = np.cumsum(sizes) - sizes
    normalized_weights = weights / np.repeat(np.add.reduceat(weights, offsets), sizes)
    quantiles = means + stds * NormalDist().inv_cdf(probability)
    low = np.minimum.reduceat(quantiles, offsets)
    high = np.maximum.reduceat(quantiles, offsets)
    while True:
        mid = low / 2 + high / 2
        weighted_cdfs = normalized_weights * _normal_cdf(
            (np.repeat(mid, sizes) - means) / stds
        )
        residual = np.add.reduceat(weighted_cdfs, offsets) - probability
        unconverged = (
            (np.abs(residual) > _PROBABILITY_TOLERANCE) & (low < mid) & (mid < high)
        )
        if not unconverged.any():
            return mid
        low = np.where(unconverged & (residual < 0), mid, low)
        high = np.where(unconverged & (residual > 0), mid, high)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """NumPy version of :func:`subpop.functions.normal.normal_cdf`, ignoring tails below 1e-18."""
    abs_z = np.minimum(np.abs(z), TAIL_POLE)
    z_squared = abs_z * abs_z
    series = sum(numerator / (z_squared + shift) for numerator, shift in TAIL_TERMS)
    tail = abs_z * np.exp(z_squared / -2) * series + 1 / (np.exp(abs_z * TAIL_POLE) + 1)
    return np.where(z > 0, 1 - tail, tail)


def init_models_from_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, k: int, rank_error: float = 0.004
) -> DataFrame:
    """Initialize a model per group, with means at the medians of ``k`` equal-frequency bins.

    The means are values from the group, found by a mergeable sketch to within ``rank_error``.
    """
    validate_component_count(k)
    probabilities = [(2 * component + 1) / (2 * k) for component in range(k)]
    means = percentile_approx("x", probabilities, math.ceil(1 / rank_error))
    return (
        select_finite_values(df, column, keys)
        .groupBy(*keys)
        .agg(means.alias("means"), *summary_aggregates(col("x")))
        .select(
            *keys,
            posexplode("means").alias("component", "mean"),
            "std",
            lit(1 / k).alias("weight"),
            "n",
        )
    )
