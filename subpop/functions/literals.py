"""Parse a line of text as a single floating-point number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from subpop.functions.numbers import is_finite

NUMBER = "number"
NON_FINITE = "non_finite"
BLANK = "blank"
MALFORMED = "malformed"

_PADDING_PATTERN = r"[\x00-\x20]*+"


def parse_number(line: Column) -> Column:
    """Parse ``line`` to the nearest double, or return null if it is not a numeric literal.

    Follows Java's grammar and ignores control characters and spaces around the literal.
    ``7``, ``-.5``, ``1e3``, ``1.5d`` and ``0x1.8p3`` are valid, as are the non-finite ``NaN``,
    ``Infinity`` and ``1e999``. ``inf``, ``1_000`` and ``1,5`` are invalid.
    """
    # Spark's cast only extends that grammar with lenient spellings of NaN and Infinity, all of
    # which contain an "n".
    has_no_n = ~line.contains("n") & ~line.contains("N")
    is_special_literal = line.rlike(
        rf"\A{_PADDING_PATTERN}[+-]?(NaN|Infinity){_PADDING_PATTERN}\z"
    )
    return when(has_no_n | is_special_literal, line.try_cast("double"))


def classify_line(line: Column, number: Column) -> Column:
    """Classify a line, given the ``number`` that :func:`parse_number` returned for it."""
    return (
        when(is_finite(number), NUMBER)
        .when(number.isNotNull(), NON_FINITE)
        .when(line.rlike(rf"\A{_PADDING_PATTERN}\z"), BLANK)
        .otherwise(MALFORMED)
    )
