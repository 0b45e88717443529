"""Arithmetic on array columns that hold one number per component."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    lit,
    log,
    raise_error,
    split,
    transform,
    try_divide,
    when,
    zip_with,
)

from subpop.functions.numbers import log_or_minus_infinity

# Scaling by a power of two is exact, and this factor keeps sums of finite doubles from overflowing.
_OVERFLOW_SCALE = 2.0**-32


def constant(values: Iterable[float]) -> Column:
    """Build a constant double array, sent to the JVM as one string to avoid per-element calls."""
    return split(lit(",".join(repr(float(n)) for n in values)), ",").cast(
        "array<double>"
    )


def all_finite(vector: Column) -> Column:
    """Check that an array is non-empty with no null, NaN or infinite elements. Never null."""
    # array_contains returns null instead of false when the array contains a null.
    no_missing = ~array_contains(vector, math.nan)
    bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(no_missing & bounded, lit(False))


def all_non_negative(vector: Column) -> Column:
    """Check that an array is non-empty with only finite, non-negative elements. Never null."""
    return all_finite(vector) & (array_min(vector) >= 0)


def total(vector: Column, scale: Column | float = 1.0) -> Column:
    """Sum the elements after multiplying each by ``scale``."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * scale)


def log_total(vector: Column, vector_sum: Column) -> Column:
    """Return the log of ``vector_sum``: -inf at 0, and finite even if the sum overflowed."""
    rescaled_log = log(total(vector, _OVERFLOW_SCALE)) - math.log(_OVERFLOW_SCALE)
    return when(vector_sum == math.inf, rescaled_log).otherwise(
        log_or_minus_infinity(vector_sum)
    )


def normalize(vector: Column, vector_sum: Column) -> Column:
    """Divide each element by the precomputed ``vector_sum``; elements are null if it is 0."""
    rescaled = transform(
        vector, lambda x: x * _OVERFLOW_SCALE / total(vector, _OVERFLOW_SCALE)
    )
    normalized = transform(vector, lambda x: try_divide(x, vector_sum))
    return when(vector_sum == math.inf, rescaled).otherwise(normalized)


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the largest element, breaking ties by lowest index."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def weighted_values(x: Column, memberships: Column) -> Column:
    """Return the membership-weighted contribution of ``x`` to each component's mean."""
    return transform(memberships, lambda weight: weight * x)


def weighted_squared_deviations(
    x: Column, memberships: Column, means: Column
) -> Column:
    """Return the contribution of ``x`` to each component's variance. Fails if lengths differ."""
    return when(
        array_size(memberships) != array_size(means),
        raise_error("memberships and means must be equally long"),
    ).otherwise(
        zip_with(
            memberships, means, lambda weight, mean: weight * (x - mean) * (x - mean)
        )
    )
