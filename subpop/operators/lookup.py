"""Joins from a large table to a lookup table that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from subpop.settings import BROADCAST_BYTES, ROWS_PER_TASK
from subpop.sources.tables import create_small_table
from subpop.sources.workspace import checkpoint_with_metrics

# A key outside the 10,000 most frequent holds under 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


class SizedTable(NamedTuple):
    """A table that is cheap to read again, with an upper bound on its size in bytes."""

    table: DataFrame
    size: int

    def fits_broadcast(self) -> bool:
        return self.size <= BROADCAST_BYTES.get(self.table.sparkSession)


def checkpoint_and_estimate_size(df: DataFrame) -> SizedTable:
    df, metrics = checkpoint_with_metrics(df, size=F.sum(estimate_row_bytes(df)))
    return SizedTable(df, metrics["size"] or 0)


def estimate_size(df: DataFrame) -> SizedTable:
    """Estimate the size of an already stored or cached table, without checkpointing it."""
    return SizedTable(df, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate how many bytes a row of ``df`` takes in a hash join."""
    column_sizes = [
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    ]
    return lit(32 + sum(column_sizes))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        zero = lit(0).cast("bigint")
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(element_bytes, zero) + 24
    if isinstance(dtype, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    return 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has a few rows per key, keeping one copy of the join keys.

    The lookup table is broadcast if its estimated size is small enough. Otherwise both sides are
    shuffled, and each skewed key is salted across as many tasks as it needs. ``how`` is any join
    type driven by the left side: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = (
        lookup
        if isinstance(lookup, SizedTable)
        else checkpoint_and_estimate_size(lookup)
    )
    if lookup.fits_broadcast():
        return _join(df, broadcast(lookup.table), keys, how, nulls_match, condition)
    return shuffle_lookup_join(df, lookup.table, keys, how, condition, nulls_match)


def shuffle_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Like :func:`lookup_join`, for a lookup that grows with ``df`` and is never broadcast."""
    hashed_key = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    if (skewed_keys := _find_skewed_keys(df, hashed_key)) is None:
        return _join(df, lookup.hint("merge"), keys, how, nulls_match, condition)

    def with_salt_count(table: DataFrame) -> DataFrame:
        return table.join(skewed_keys, hashed_key == col("_key"), "left").drop("_key")

    num_salts = coalesce("_salts", lit(1))
    # The salt depends on row content and input partition, not on row order, so a retried task sends
    # each row to the same shuffle partition. The partition ID spreads out exact duplicates.
    hashable_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = with_salt_count(
        df.withColumn("_salt", xxhash64(spark_partition_id(), *hashable_columns))
    )
    salted = salted.withColumn("_salt", pmod("_salt", num_salts)).drop("_salts")
    replicated = with_salt_count(lookup)
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    joined = _join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, nulls_match, condition
    )
    return joined.drop("_salt")


def _find_skewed_keys(df: DataFrame, hashed_key: Column) -> DataFrame | None:
    """Return the key hashes with too many rows for one task and their salt counts, or ``None``."""
    num_salts = ceil(count("*") / ROWS_PER_TASK.get(df.sparkSession)).alias("_salts")
    salt_counts = df.groupBy(hashed_key).agg(num_salts).filter(col("_salts") > 1)
    if not (top_keys := salt_counts.orderBy(desc("_salts")).take(MAX_SALTED_KEYS)):
        return None
    skewed = estimate_size(
        create_small_table(df.sparkSession, top_keys, "_key bigint, _salts bigint")
    )
    return broadcast(skewed.table) if skewed.fits_broadcast() else skewed.table


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    condition: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        expr(f"`{key}` {equality_op} `{alias}`") for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )
