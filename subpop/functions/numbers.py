"""Predicates, math and formatting helpers for scalar doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    lit,
    log,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Every double of at least this magnitude is an integer.
_MIN_INTEGRAL_MAGNITUDE = 2.0**52
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def sql_double(number: float) -> str:
    """Return a SQL expression for the exact double value, including infinities."""
    return f"double('{float(number)!r}')"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both support predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def log_or_minus_infinity(value: Column) -> Column:
    """Return the natural log, with -inf at 0, where Spark returns a null that sums would ignore."""
    return when(value == 0, -math.inf).otherwise(log(value))


def hashed_uniform(seed: int, *columns: str | Column) -> Column:
    """Return a deterministic uniform value in (0, 1) by hashing the seed and column values."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) * 2.0**-52


def power_of_two_at_most(value: Column) -> Column:
    """Return the largest power of two <= ``value``, which must be positive and below 1e290.

    This is the "unit in the first place" of Rump, Ogita and Oishi (2008). It is exact, and far
    cheaper per row than a logarithm followed by a power.
    """
    scaled = value * (2.0**52 + 1)
    return scaled - scaled * (1 - 2.0**-53)


def floor_to(value: Column, decimals: int = 3) -> Column:
    """Floor to ``decimals`` places in double arithmetic: 0.9999 -> 0.999 and 1.005 -> 1.004."""
    factor = 10.0**decimals
    scaled = value * factor
    return (
        when(F.abs(scaled) < _MIN_INTEGRAL_MAGNITUDE, floor(scaled) / factor)
        .when(is_finite(scaled), scaled / factor)
        .otherwise(value)
    )


def format_shortest(value: Column) -> Column:
    """Format ``value`` as the shortest string that round-trips, e.g. 100.0, 0.25 or 1.25E7.

    Magnitudes of 1e7 and above use scientific notation. A plain cast is not enough for these,
    because Java 17 sometimes emits extra digits.
    """
    candidates = [format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)]
    scientific = coalesce(
        *[when(text.cast("double") == value, text) for text in candidates]
    )
    return when(
        is_finite(value) & (F.abs(value) >= _SCIENTIFIC_NOTATION_THRESHOLD),
        regexp_replace(scientific, r"(?<=\d)0*E\+0*", "E"),
    ).otherwise(value.cast("string"))
