"""Fit a separate mixture model to each group of a table, from two-row groups to very large ones.

The execution strategy depends on each group's row count:

* A small group is shuffled once, and a single task iterates on its raw values.
* A large group is never collected into one task. Each scan task pre-aggregates its rows into
  cells (see :mod:`subpop.fitting.summary`), and only those are shuffled and iterated on. If the
  summary becomes too coarse, the fit pauses and resumes after another scan has built a finer one.

The number of scans is therefore independent of both the group count and the iteration count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from subpop.fitting import status
from subpop.fitting.column import ValueColumn
from subpop.fitting.summary import Focus, summarize
from subpop.fitting.tasks import FitConfig, advance_fits
from subpop.functions import models, vectors
from subpop.functions.numbers import is_finite
from subpop.model import FitOptions, Mixture, validate_component_count
from subpop.operators.lookup import (
    SizedTable,
    lookup_join,
    estimate_size,
    estimate_row_bytes,
)
from subpop.operators.profile import as_double, select_finite_values, profile
from subpop.settings import SMALL_GROUP_ROWS, get_task_count
from subpop.sources.models import FIT_COLUMNS
from subpop.sources.tables import create_small_table, write_table
from subpop.sources.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Unrolling more foci would make the generated loop too long for the JVM to optimize.
_MAX_UNROLLED_FOCI = 12

_NO_FOCI = "cast(array() AS array<struct<centre: double, radius: double>>)"

# Initial state of a fit. The internal columns track the regions where its summary was too coarse
# ("blurs") and the iteration at which it last paused.
_INITIAL_STATE = {
    "status": f"'{status.NO_VALUES}'",
    "iterations": "0",
    "converged": "false",
    "log_likelihood": "double(NULL)",
    "_new_blurs": _NO_FOCI,
    "_blurs": _NO_FOCI,
    "_paused_at": "0",
}

# Non-key column names used by profiles, fit requests and fit results.
_RESERVED_COLUMNS = {
    *(
        "x",
        "n_rows",
        "n_null",
        "n_non_finite",
        "min_x",
        "max_x",
        "k",
        "threshold",
        "min_distinct",
    ),
    *("cell", "reason", *models.MODEL_COLUMNS, *FIT_COLUMNS, *_INITIAL_STATE),
}


class _GridSpecs(NamedTuple):
    """Lookup table of the ``_foci`` that define the summary grid of each selected large group."""

    facts: SizedTable
    groups: int
    most_foci: int


class _GroupSizeStats(NamedTuple):
    """The row limit for a small group, and size metrics for the small and large groups."""

    small_group_rows: int
    small_rows: int | None
    large_groups: int
    large_bytes: int | None


class Groups:
    """Grouped rows of ``keys``, a finite ``x`` and its ``_count``, with a per-group ``profile``."""

    def __init__(
        self,
        values: DataFrame,
        keys: Sequence[str],
        profile: DataFrame,
        sizes: _GroupSizeStats,
    ) -> None:
        self.keys, self.profile = list(keys), profile
        self._spark = values.sparkSession
        self._values = values
        self._sizes = sizes
        self._is_large = col("n") > sizes.small_group_rows

    def spread_starts(self, k: Column | int) -> DataFrame:
        """Build fit requests whose initial components are spread over each group's values.

        Returns one request per group, or several if ``k`` is an exploding expression.
        """
        profile_with_k = self.profile.withColumn("k", lit(k))
        return profile_with_k.withColumns(
            models.spread_start(*map(col, ["k", "mean", "std"]))
        )

    def given_starts(self, *starts: Mixture) -> DataFrame:
        """Build one fit request per group for each initial model in ``starts``."""
        model_structs = [
            struct(*models.model_literal(start).values()) for start in starts
        ]
        return self.profile.select(
            "*", inline(array(*model_structs)).alias(*models.MODEL_COLUMNS)
        )

    def fit(
        self, requests: DataFrame, options: FitOptions, weights_only: bool = False
    ) -> DataFrame:
        """Eagerly run one fit per row of ``requests``; a group may have zero or a few requests.

        A request is a ``profile`` row with an initial model in ``means``, ``stds`` and ``weights``.
        It may set its own ``threshold`` and ``min_distinct``, the required number of distinct
        values (by default the component count, and at least two). With ``weights_only``, the means
        and stds are held fixed.

        Every request is returned with all its columns and a ``status``. If the status is
        ``fitted``, the row holds the final model with its ``iterations``, ``converged`` and
        ``log_likelihood``. A group with too few distinct values keeps its initial model.
        """
        defaults = {
            "threshold": lit(float(options.threshold)),
            "min_distinct": greatest(array_size("means"), lit(2)),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in requests.columns
        }
        config = FitConfig(
            options.max_iterations,
            options.min_std_ratio,
            weights_only,
            options.accelerated,
        )
        return self._run(requests.withColumns(missing), config)

    def _run(self, requests: DataFrame, rule: FitConfig) -> DataFrame:
        fits = requests.withColumns(
            {name: expr(sql) for name, sql in _INITIAL_STATE.items()}
        )
        updated_fits = fits.filter(col("n") == 0)
        if self._sizes.small_rows:
            updated_fits = updated_fits.unionByName(self._advance_on_values(fits, rule))
        if self._sizes.large_groups:
            large_fits = fits.filter(self._is_large)
            updated_fits = updated_fits.unionByName(
                self._advance_on_summaries(large_fits, self._first_grids(), rule)
            )

        finished_dfs = []
        is_paused = col("status") == status.PAUSED
        while True:
            fits, metrics = checkpoint_with_metrics(
                updated_fits, paused=count_if(is_paused)
            )
            finished_dfs.append(fits.filter(~is_paused))
            if not metrics["paused"]:
                return reduce(DataFrame.union, finished_dfs).drop(
                    "_new_blurs", "_blurs", "_paused_at"
                )
            log.info("%d fits need a finer summary", metrics["paused"])
            fits = _update_blur_history(fits.filter(is_paused))
            updated_fits = self._advance_on_summaries(
                fits, self._finer_grids(fits), rule
            )

    def _advance_on_values(self, fits: DataFrame, rule: FitConfig) -> DataFrame:
        values = self._values
        if self._sizes.large_groups:
            values = lookup_join(
                values, self._first_grids().facts, self.keys, "left_anti"
            )
        grouped_values = (
            values.repartition(
                get_task_count(self._spark, self._sizes.small_rows), *self.keys
            )
            .groupBy(*self.keys)
            .agg(collect_list("x").alias("_data"))
        )
        distinct_count = array_size(array_distinct("_data"))
        return self._advance(
            fits,
            grouped_values,
            {"status": _readiness_status(distinct_count, lit(True))},
            rule,
        )

    def _advance_on_summaries(
        self, fits: DataFrame, grids: _GridSpecs, rule: FitConfig
    ) -> DataFrame:
        values = lookup_join(self._values, grids.facts, self.keys, "inner")
        if grids.most_foci <= _MAX_UNROLLED_FOCI:
            foci = [get("_foci", index) for index in range(grids.most_foci)]
        else:
            values, foci = values.withColumn("_nearest", _nearest_focus()), [
                col("_nearest")
            ]
        foci = [Focus(focus.centre, focus.radius) for focus in foci]
        cells = summarize(values, self.keys, foci, col("_count"))
        low, high = col("cell.low"), col("cell.high")
        estimated_points = grids.groups * SMALL_GROUP_ROWS.get(self._spark)
        num_partitions = min(
            get_task_count(self._spark, estimated_points), grids.groups
        )
        summaries = (
            cells.repartition(num_partitions, *self.keys)
            .groupBy(*self.keys)
            .agg(
                collect_list("cell").alias("_data"),
                count_if(low < high).alias("_mixed_cells"),
                max_by(_focus_struct((low + high) / 2, high - low), high - low).alias(
                    "_widest"
                ),
            )
        )
        # A mixed cell holds at least two distinct values, so the distinct count is a lower bound.
        # If that bound is below the required count, the fit pauses until the widest cell is split.
        mixed_cell_count = col("_mixed_cells")
        updates = {
            "status": _readiness_status(
                array_size("_data") + mixed_cell_count, mixed_cell_count == 0
            ),
            "_new_blurs": array("_widest"),
        }
        return self._advance(fits, summaries, updates, rule)

    def _advance(
        self,
        fits: DataFrame,
        group_data: DataFrame,
        updates: dict[str, Column],
        rule: FitConfig,
    ) -> DataFrame:
        """Join ``fits`` to their group's ``_data`` without reshuffling it, then advance them."""
        joined_df = group_data.join(fits.hint("merge"), self.keys).withColumns(updates)
        joined_df = joined_df.select(*fits.columns, "_data")
        return joined_df.mapInArrow(
            partial(advance_fits, rule=rule), fits.schema.toNullable()
        )

    def _first_grids(self) -> _GridSpecs:
        foci = array(_whole_group_focus()).alias("_foci")
        foci_df = self.profile.filter(self._is_large).select(*self.keys, foci)
        return _GridSpecs(
            SizedTable(foci_df, self._sizes.large_bytes), self._sizes.large_groups, 1
        )

    def _finer_grids(self, paused_fits: DataFrame) -> _GridSpecs:
        foci = concat(
            array(_whole_group_focus()),
            zip_with("means", "stds", _focus_struct),
            "_blurs",
        )
        foci_df = paused_fits.groupBy(*self.keys).agg(
            array_distinct(flatten(collect_list(foci))).alias("_foci")
        )
        foci_df, metrics = checkpoint_with_metrics(
            foci_df,
            size=F.sum(estimate_row_bytes(foci_df)),
            groups=count("*"),
            foci=F.max(array_size("_foci")),
        )
        return _GridSpecs(
            SizedTable(foci_df, metrics["size"]), metrics["groups"], metrics["foci"]
        )


class GroupedValues(Groups):
    """The finite values of ``column``, grouped by ``keys``. Rows with a null key are dropped.

    ``profile`` covers every group, including those with no finite values, and has the columns of
    :func:`subpop.operators.profile.profile`. A key is rejected if it starts with an underscore or
    collides with a column added during fitting; :func:`fit_groups` accepts any key name.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], column: str) -> None:
        if reserved_keys := [
            key
            for key in keys
            if key.lower() in _RESERVED_COLUMNS or key.startswith("_")
        ]:
            raise ValueError(
                f"rename the keys {reserved_keys} first; a fit's columns would replace them"
            )
        for key in keys:
            df = df.filter(col(key).isNotNull())
        values = select_finite_values(df, column, [*keys, lit(1.0).alias("_count")])

        small_group_rows = SMALL_GROUP_ROWS.get(df.sparkSession)
        profile_df = profile(df, column, keys)
        is_large = col("n") > small_group_rows
        profile_df, sizes = checkpoint_with_metrics(
            profile_df,
            small_rows=F.sum(when(~is_large, col("n"))),
            large_groups=count_if(is_large),
            large_bytes=F.sum(when(is_large, estimate_row_bytes(profile_df))),
        )
        # Adding 0.0 normalizes -0.0 to 0.0, so the two count as one distinct value.
        values = values.withColumn("x", col("x") + 0.0)
        super().__init__(
            values, keys, profile_df, _GroupSizeStats(small_group_rows, **sizes)
        )


class Replicates(Groups):
    """Replicates of a known dataset, as rows of ``replicate`` (1-based), ``x`` and ``count``.

    Replicates are too expensive to generate twice, so they are not profiled. Each is summarized on
    the grid for ``original`` and reuses its row count, mean, standard deviation and range.
    """

    def __init__(
        self, rows: DataFrame, num_replicates: int, original: ValueColumn
    ) -> None:
        original_stats = (
            original.n,
            original.mean,
            original.std,
            original.low,
            original.high,
        )
        profile_df = create_small_table(
            rows.sparkSession,
            [
                (replicate_id, *original_stats)
                for replicate_id in range(1, num_replicates + 1)
            ],
            "replicate int, n bigint, mean double, std double, min_x double, max_x double",
        )
        values = rows.select(
            "replicate", "x", col("count").cast("double").alias("_count")
        )
        sizes = _GroupSizeStats(0, 0, num_replicates, estimate_size(profile_df).size)
        super().__init__(values, ["replicate"], profile_df, sizes)


def _focus_struct(centre: Column, radius: Column) -> Column:
    return struct(centre.alias("centre"), radius.alias("radius"))


def _whole_group_focus() -> Column:
    return _focus_struct(col("mean"), col("std"))


def _nearest_focus() -> Column:
    closeness = transform("_foci", lambda f: -Focus(f.centre, f.radius).reach(col("x")))
    return get("_foci", vectors.argmax(closeness))


def _update_blur_history(paused_fits: DataFrame) -> DataFrame:
    """Accumulate the too-coarse regions while a fit is stalled; otherwise keep only the latest."""
    is_stalled = col("iterations") == col("_paused_at")
    coarse_regions = when(is_stalled, concat("_blurs", "_new_blurs")).otherwise(
        col("_new_blurs")
    )
    return paused_fits.withColumns(
        {"_blurs": coarse_regions, "_paused_at": col("iterations")}
    )


def _readiness_status(distinct_lower_bound: Column, is_exact: Column) -> Column:
    return (
        when(~is_finite(col("std")), status.NOT_FINITE)
        .when(distinct_lower_bound >= col("min_distinct"), status.READY)
        .when(~is_exact, status.PAUSED)
        .when(col("min_x") == col("max_x"), status.CONSTANT)
        .otherwise(status.TOO_FEW_VALUES)
    )


def fitted_components(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the successful fits returned by :meth:`Groups.fit` into one row per component."""
    fitted_df = fits.filter(col("status") == status.FITTED).drop("mean", "std")
    return fitted_df.select("*", inline(models.components())).select(
        *keys, *FIT_COLUMNS
    )


class FitResults(NamedTuple):
    """The components of the fitted groups, and the ``reason`` each remaining group was skipped."""

    models: DataFrame
    skipped: DataFrame

    @classmethod
    def of(cls, fits: DataFrame, rejected_df: DataFrame, key: str) -> FitResults:
        """Build results, reporting failed ``fits`` and the groups in ``rejected_df`` as skipped."""
        skipped_columns = [key, col("status").alias("reason")]
        failed_df = fits.filter(col("status") != status.FITTED).select(*skipped_columns)
        return cls(
            fitted_components(fits, [key]),
            rejected_df.select(*skipped_columns).union(failed_df),
        )

    def write(self, output: str) -> DataFrame:
        """Write ``output/models`` and ``output/skipped``, and return the stored models table."""
        write_table(self.skipped, f"{output}/skipped")
        return write_table(self.models, f"{output}/models")


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    k: int,
    options: FitOptions = FitOptions(),
) -> DataFrame:
    """Fit ``k`` components per group with enough distinct values; return one row per component."""
    validate_component_count(k)
    # Alias the keys so they cannot collide with the columns added during fitting.
    key_aliases = {f"key{index}": key for index, key in enumerate(keys)}
    aliased_keys = [col(key).alias(alias) for alias, key in key_aliases.items()]
    groups = GroupedValues(
        df.select(*aliased_keys, as_double(df, column).alias("x")), key_aliases, "x"
    )
    fits = groups.fit(groups.spread_starts(k), options)
    return fitted_components(fits, groups.keys).toDF(*keys, *FIT_COLUMNS)


def fit_columns(
    df: DataFrame, columns: Sequence[str], k: int, options: FitOptions = FitOptions()
) -> DataFrame:
    """Run :func:`fit_groups` on each of the numeric ``columns``, keyed by ``column_name``."""
    values = array(*[as_double(df, column) for column in columns])
    fits = fit_groups(
        df.select(posexplode(values).alias("pos", "x")), ["pos"], "x", k, options
    )
    return fits.select(
        get(lit(list(columns)), "pos").alias("column_name"), *FIT_COLUMNS
    )
