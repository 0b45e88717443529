"""Arithmetic on timezone-naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def wall_clock_seconds(time_column: str) -> Column:
    """Return whole seconds from 1970 to ``time_column``, regardless of the session time zone."""
    # Count from year 1, because the cast truncates toward zero.
    since_year_one = (
        f"bigint(cast(`{time_column}` AS timestamp_ntz) - timestamp_ntz'0001-01-01')"
    )
    return expr(f"{since_year_one} - 62135596800")
