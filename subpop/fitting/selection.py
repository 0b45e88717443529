"""Model selection for the number of components. All fits start from evenly spaced components."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from subpop.fitting import status
from subpop.fitting.column import ValueColumn
from subpop.fitting.groups import GroupedValues
from subpop.functions.models import bic
from subpop.model import FitError, FitOptions
from subpop.sources.tables import create_small_table


def compare_by_bic(
    df: DataFrame, column: str, ks: Sequence[int], options: FitOptions
) -> DataFrame:
    """Return one row per feasible ``k``; ``best`` flags the lowest BIC, smallest ``k`` on ties."""
    values = ValueColumn(df, column)
    values.check(min(ks))
    fits = [
        values.fit(values.spread_start(k), options)
        for k in ks
        if values.has_distinct(k)
    ]
    scores_df = create_small_table(
        df.sparkSession,
        [(fit.model.k, fit.n, fit.iterations, fit.log_likelihood) for fit in fits],
        "k int, n bigint, iterations int, log_likelihood double",
    ).withColumn("bic", bic(*map(col, ["k", "n", "log_likelihood"])))
    return scores_df.withColumn(
        "best", row_number().over(Window.orderBy("bic", "k")) == 1
    )


def cross_validate(
    df: DataFrame,
    column: str,
    id_column: str,
    ks: Sequence[int],
    n_folds: int,
    options: FitOptions,
) -> DataFrame:
    """Cross-validate each ``k``, scoring each fit by the log-likelihood of its held-out fold.

    A row's fold is its id modulo ``n_folds``, so duplicate readings never leak between the training
    and test sets. ``best`` flags the ``k`` with the highest total score among those that could be
    fitted for every fold. Each fold is summarized once, and the summaries are reused for all
    fitting and scoring.
    """
    test_folds = [[fold] for fold in range(n_folds)]
    train_folds = [
        [other for other in range(n_folds) if other != fold] for fold in range(n_folds)
    ]
    subsets = ValueColumn.of_subsets(
        df, column, pmod(id_column, lit(n_folds)), test_folds + train_folds
    )
    rows = []
    for k, fold in product(ks, range(n_folds)):
        test = subsets[fold]
        train = subsets[n_folds + fold]
        with suppress(FitError):
            model = train.fit(train.spread_start(k), options).model
            total = test.statistics(model).log_likelihood.item() if test.n else 0.0
            rows.append((k, fold, train.n, test.n, total))

    scores_df = create_small_table(
        df.sparkSession,
        rows,
        "k int, fold int, n_train bigint, n_test bigint, test_log_likelihood double",
    )
    by_k = Window.partitionBy("k")
    total = when(
        count("*").over(by_k) == n_folds, F.sum("test_log_likelihood").over(by_k)
    )
    rank = F.rank().over(Window.orderBy(desc("total"), "k"))
    return (
        scores_df.coalesce(1)
        .withColumn("total", total)
        .withColumn("best", col("total").isNotNull() & (rank == 1))
        .drop("total")
    )


def best_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_k: int,
    min_distinct: int,
    options: FitOptions,
) -> DataFrame:
    """Return the lowest-BIC ``k`` for each group with at least ``min_distinct`` distinct values.

    Each group's values are shuffled once for all ``k``. ``single_bic`` is the BIC of the
    single-component model.
    """
    groups = GroupedValues(df, keys, column)
    requests = groups.spread_starts(explode(sequence(lit(1), lit(max_k))))
    requests = requests.filter(col("n") >= min_distinct).withColumn(
        "min_distinct", greatest("k", lit(max(min_distinct, 2)))
    )
    return (
        groups.fit(requests, options)
        .filter(col("status") == status.FITTED)
        .withColumn("bic", bic(*map(col, ["k", "n", "log_likelihood"])))
        .groupBy(*keys, "n")
        .agg(
            min_by("k", struct("bic", "k")).alias("best_k"),
            F.min("bic").alias("best_bic"),
            min_by("bic", "k").alias("single_bic"),
        )
    )
