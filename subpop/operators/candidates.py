"""Evaluate candidate models, given as rows of ``candidate_id`` and parameter arrays, on data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from subpop.functions.models import bic
from subpop.model import Mixture
from subpop.operators.catalog import filter_valid_models
from subpop.operators.profile import select_finite_values
from subpop.settings import ensure_parallelism
from subpop.sources.workspace import checkpoint

# Totals within this relative tolerance differ only by rounding error and are treated as ties.
TIE_TOLERANCE = 1e-9

CANDIDATES_PER_SCAN = 64

_TOTALS_TYPE = "array<struct<candidate_id: bigint, k: int, log_likelihood: double>>"
_ROWS_PER_CHUNK = 2048


def rank_candidates(df: DataFrame, column: str, candidates_df: DataFrame) -> DataFrame:
    """Return each valid candidate's total ``log_likelihood``, ``bic`` and ``bic_rank``."""
    scored_df = compute_candidate_totals(df, column, candidates_df, []).select(
        "n", inline("totals")
    )
    scored_df = scored_df.withColumn(
        "bic", bic(*map(col, ["k", "n", "log_likelihood"]))
    )

    # To rank with a tolerance, explode each candidate into two rows: one sorted at its BIC, which
    # increments the running count, and one sorted earlier by the tolerance, which reads that count.
    # The unpartitioned window is safe because the input has only one row per candidate.
    bic_value = col("bic")
    is_counted = col("counts")
    sort_key = when(is_counted, bic_value).otherwise(
        bic_value - F.abs(bic_value) * TIE_TOLERANCE
    )
    window = Window.orderBy(sort_key, is_counted).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        scored_df.withColumn("counts", explode(lit([False, True])))
        .withColumn("bic_rank", (count_if(is_counted).over(window) + 1).cast("int"))
        .filter(~is_counted)
        .select("candidate_id", "k", "n", "log_likelihood", "bic", "bic_rank")
    )


def select_best_candidates(
    df: DataFrame, column: str, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the valid candidate with the highest total log-likelihood in each group.

    Ties are broken by the lowest candidate id.
    """
    max_total = col("greatest")
    tied = F.filter(
        "totals",
        lambda t: t.log_likelihood >= max_total - F.abs(max_total) * TIE_TOLERANCE,
    )
    return (
        compute_candidate_totals(df, column, candidates_df, keys)
        .filter(array_size("totals") > 0)
        .withColumn("greatest", array_max("totals.log_likelihood"))
        .withColumn("winner", array_min(tied))
        .select(*keys, "n", "winner.candidate_id", "winner.log_likelihood")
    )


def compute_candidate_totals(
    df: DataFrame, column: str, candidates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each non-empty group's count ``n`` and per-candidate log-likelihood ``totals``.

    Weights are normalized so that candidates are comparable. Candidates are fetched to the driver
    in blocks, and each block is aggregated in a single scan with no row explosion.
    """
    values_df = ensure_parallelism(select_finite_values(df, column, keys))
    blocks = _blocks(filter_valid_models(candidates_df))
    totals_df = _compute_block_totals(values_df, keys, next(blocks, ()))
    for block in blocks:
        block_totals_df = _compute_block_totals(values_df, keys, block)
        grouped = totals_df.union(block_totals_df).groupBy(*keys, "n")
        totals_df = checkpoint(
            grouped.agg(flatten(collect_list("totals")).alias("totals"))
        )
    return totals_df.filter(col("n") > 0)


def _blocks(candidates_df: DataFrame) -> Iterator[Sequence[Row]]:
    return batched(candidates_df.toLocalIterator(), CANDIDATES_PER_SCAN)


def _compute_block_totals(
    values: DataFrame, keys: Sequence[str], block: Sequence[Row]
) -> DataFrame:
    models = [Mixture(row.means, row.stds, row.weights).normalized() for row in block]
    totals = [
        struct(lit(row.candidate_id), lit(model.k), F.sum(f"scores.model{index}"))
        for index, (row, model) in enumerate(zip(block, models))
    ]
    if models:
        values = values.withColumn("scores", _log_likelihoods(col("x"), models))
    return values.groupBy(*keys).agg(
        count("*").alias("n"), array(*totals).cast(_TOTALS_TYPE).alias("totals")
    )


def _log_likelihoods(x: Column, models: Sequence[Mixture]) -> Column:
    """Return a struct column with each model's log density at ``x``.

    Uses an Arrow UDF because a block has far too many components for a single codegen method, and
    NumPy evaluates the exponentials several times faster than Spark's interpreted mode.
    """
    field_names = [f"model{index}" for index in range(len(models))]
    model_params = [
        np.array([m.means, m.stds, m.log_peaks])[:, :, None] for m in models
    ]

    @arrow_udf(", ".join(f"{name} double" for name in field_names))
    def score_batch(batch: pa.Array) -> pa.Array:
        values = batch.to_numpy()
        scores = np.empty((len(model_params), len(values)))
        for start in range(0, len(values), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            for row, (means, stds, log_peaks) in zip(scores, model_params):
                log_terms = log_peaks - np.square(
                    (values[chunk] - means) * (np.sqrt(0.5) / stds)
                )
                max_log = log_terms.max(axis=0)
                # Clamp negligible log-sum-exp terms to avoid exp's slow underflow path.
                row[chunk] = max_log + np.log(
                    np.exp(np.fmax(log_terms - max_log, -50)).sum(axis=0)
                )
        return pa.StructArray.from_arrays(list(scores), field_names)

    return score_batch(x)
