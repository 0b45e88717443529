"""Human-readable text reports for models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    transform,
)

from subpop.functions.models import components, model_literal
from subpop.functions.numbers import floor_to, format_shortest
from subpop.model import Fit
from subpop.sources.models import COMPONENT_COLUMNS, fit_table

# The layout of a report: a header for the fit, then one line for each component.
HEADER_TEMPLATE = "cycle count: %s\ndatasize: %s\nthreshold: %s\nloglikelihood: %s\n"
LINE_TEMPLATE = "subpopulation %s:\t(mean: %s\tstand dev: %s\tweight: %s)"


def format_report_line(
    component: Column, mean: Column, std: Column, weight: Column
) -> Column:
    """Format a component's report line, with its parameters floored to three decimals."""
    fields = [
        component,
        *(format_shortest(floor_to(value)) for value in (mean, std, weight)),
    ]
    *prefixes, suffix = map(lit, LINE_TEMPLATE.split("%s"))
    return concat(*chain.from_iterable(zip(prefixes, fields)), suffix)


def build_report_lines(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per model and component, with the floored parameters and their ``line``."""
    parameters = ["mean", "std", "weight"]
    return models.select(*keys, inline(components())).select(
        *keys,
        "component",
        *[floor_to(col(name)).alias(name) for name in parameters],
        format_report_line(*map(col, ["component", *parameters])).alias("line"),
    )


def fit_table_with_lines(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the summary table of a fit, with each component's report ``line``."""
    return fit_table(spark, fit).withColumn(
        "line", format_report_line(*map(col, COMPONENT_COLUMNS))
    )


def format_report_text(header: Column) -> Column:
    """Concatenate ``header`` and the model's lines into one string so reports cannot interleave."""
    lines = transform(
        components(), lambda c: format_report_line(c.component, c.mean, c.std, c.weight)
    )
    return concat_ws("\n", header, lines).alias("report")


def build_fit_report(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row with the full ``report`` of a fit."""
    header_values = [fit.iterations, fit.n, float(fit.threshold), fit.log_likelihood]
    model_df = spark.range(1, numPartitions=1).withColumns(model_literal(fit.model))
    return model_df.select(
        format_report_text(format_string(HEADER_TEMPLATE, *map(lit, header_values)))
    )
