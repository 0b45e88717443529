"""Finite-value filtering and summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_pop, when
from pyspark.sql.types import NumericType

from subpop.functions.numbers import finite_or_null, is_finite


def as_double(df: DataFrame, column: str) -> Column:
    """Cast a numeric column to double. Raise ``TypeError`` for any other type."""
    dtype = df.select(column).schema[0].dataType
    if not isinstance(dtype, NumericType):
        raise TypeError(
            f"column {column} must be numeric, but is {dtype.simpleString()}"
        )
    return col(column).cast("double")


def select_finite_values(
    df: DataFrame, column: str, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Select ``extra_columns`` and ``column``, aliased to ``x``, where ``x`` is finite."""
    return df.select(*extra_columns, as_double(df, column).alias("x")).filter(
        is_finite(col("x"))
    )


def summary_aggregates(x: Column, center: Column | float = 0.0) -> list[Column]:
    """Build aggregates ``n``, ``mean``, population ``std``, ``min_x`` and ``max_x``, ignoring nulls.

    A constant group gets its exact value as the mean and a std of 0, regardless of rounding error.
    A ``center`` near the values avoids losing precision to a very large common offset.
    """
    min_x = F.min(x)
    max_x = F.max(x)
    deviation = x - center
    is_constant = min_x == max_x
    return [
        count(x).alias("n"),
        when(is_constant, min_x).otherwise(avg(x)).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop(deviation)).alias("std"),
        min_x.alias("min_x"),
        max_x.alias("max_x"),
    ]


def profile(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count each group's rows, nulls and non-finite values, and summarize its finite values."""
    x = as_double(df, column)
    center = lit(0.0) if keys else select_finite_values(df, column).limit(1).scalar()
    return (
        df.withColumn("_origin", center)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(x.isNull()).alias("n_null"),
            count_if(~is_finite(x)).alias("n_non_finite"),
            *summary_aggregates(finite_or_null(x), col("_origin")),
        )
    )
