"""Fit models to text files of numbers, either as one combined dataset or per file."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from subpop.fitting.column import fit
from subpop.fitting.groups import GroupedValues, FitResults
from subpop.functions.literals import parse_number
from subpop.model import Fit, FitOptions, validate_component_count
from subpop.operators.report import build_fit_report
from subpop.sources.models import save_fit
from subpop.sources.tables import write_table
from subpop.sources.text import load_value_files, write_text
from subpop.sources.workspace import new_temp_path

log = logging.getLogger(__name__)


class FileFit(NamedTuple):
    fit: Fit
    n_rejected: int


def fit_files(
    spark: SparkSession,
    path: str,
    output: str,
    k: int = 4,
    options: FitOptions = FitOptions(),
    strict: bool = False,
    seed: int = 0,
) -> FileFit:
    """Fit ``k`` randomly initialized components to all numbers under ``path`` and write a report.

    Writes the text ``report``, the ``model`` table, the parsed ``values`` and a ``quarantine`` of
    rejected lines under ``output``. If ``strict`` is set, a blank or malformed line raises an
    error.
    """
    validate_component_count(k)
    loaded = load_value_files(spark, path, output, strict)
    if loaded.n_rejected:
        log.info("left out %d lines; see %s/quarantine", loaded.n_rejected, output)
    result = fit(loaded.values, "x", k, options, seed)
    save_fit(spark, result, f"{output}/model")
    write_text(build_fit_report(spark, result), f"{output}/report")
    return FileFit(result, loaded.n_rejected)


def fit_files_separately(
    lines_df: DataFrame, file_column: str, k: int, options: FitOptions
) -> FitResults:
    """Parse the ``line`` column and fit one model per file; an invalid line rejects only its file."""
    validate_component_count(k)
    values_df = lines_df.select(file_column, parse_number(col("line")).alias("x"))
    values_df = write_table(values_df, new_temp_path(lines_df.sparkSession, "numbers"))
    groups = GroupedValues(values_df, [file_column], "x")
    rejection_reason = when(col("n_null") > 0, "unreadable_line").when(
        col("n_non_finite") > 0, "non_finite_line"
    )
    files_df = groups.spread_starts(k).withColumn("status", rejection_reason)
    is_valid = col("status").isNull()
    return FitResults.of(
        groups.fit(files_df.filter(is_valid), options),
        files_df.filter(~is_valid),
        file_column,
    )
