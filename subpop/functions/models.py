"""Column expressions for models stored as the array columns ``means``, ``stds`` and ``weights``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    array_size,
    col,
    concat,
    get,
    greatest,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
)

from subpop.functions.numbers import log_or_minus_infinity
from subpop.functions.vectors import all_finite, constant
from subpop.model import LOG_SQRT_TWO_PI, Mixture

MODEL_COLUMNS = ["means", "stds", "weights"]
VALID = "valid"


def model_status() -> Column:
    """Return ``valid``, or the first validation error for the row's model."""
    means, stds, weights = map(col, MODEL_COLUMNS)
    k = array_size(means)
    return (
        when(means.isNull() | stds.isNull() | weights.isNull(), "missing")
        .when((array_size(stds) != k) | (array_size(weights) != k), "unequal_lengths")
        .when(k == 0, "empty")
        .when(~all_finite(concat(means, stds, weights)), "not_finite")
        .when(array_min(stds) <= 0, "bad_std")
        .when((array_min(weights) < 0) | (array_max(weights) == 0), "bad_weight")
        .otherwise(VALID)
    )


def model_literal(model: Mixture) -> dict[str, Column]:
    """Return ``model`` as literal columns, keyed by column name."""
    return {name: constant(getattr(model, name)) for name in MODEL_COLUMNS}


def spread_start(k: Column, mean: Column, std: Column) -> dict[str, Column]:
    """Initialize ``k`` equally weighted components, evenly spaced from mean - std to mean + std."""
    gaps = greatest(k - 1, lit(1))
    return {
        "means": transform(
            sequence(1 - k, k - 1, lit(2)), lambda i: mean + std * (i / gaps)
        ),
        "stds": array_repeat(std / k, k),
        "weights": array_repeat(1.0 / k, k),
    }


def components() -> Column:
    """Return the row's model as an array of ``(component, mean, std, weight)`` for ``inline``."""
    return transform(
        "means",
        lambda mean, index: struct(
            index.alias("component"),
            mean.alias("mean"),
            get("stds", index).alias("std"),
            get("weights", index).alias("weight"),
        ),
    )


def curves() -> Column:
    """Return the row's model as an array of ``(mean, std, log_peak)`` structs for scoring.

    Compute this before joining to the readings, so the logarithms are evaluated once per model.
    """

    def build_curve(mean: Column, index: Column) -> Column:
        std = get("stds", index)
        weight = get("weights", index)
        # Divide before taking the log, unless that risks overflow or underflow, so that components
        # with equal peak density tie exactly.
        log_ratio = when((weight / std).between(1e-300, 1e300), log(weight / std))
        log_peak = (
            log_ratio.otherwise(log_or_minus_infinity(weight) - log(std))
            - LOG_SQRT_TWO_PI
        )
        return struct(mean.alias("mean"), std.alias("std"), log_peak.alias("log_peak"))

    return transform("means", build_curve)


def bic(k: Column, n: Column, log_likelihood: Column) -> Column:
    """Return the Bayesian information criterion of a fit, which has 3k - 1 free parameters."""
    return (k * 3 - 1) * log(n) - log_likelihood * 2
