"""Schemas and I/O for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MODEL_SCHEMA = "means array<double>, stds array<double>, weights array<double>"

# Read schemas for the jobs; the stored tables may have additional columns.
SCHEMAS = {
    "observations": "obs_id bigint, series_id bigint, observed_at timestamp_ntz, "
    "received_at timestamp_ntz, x double",
    "value_lines": "file_id bigint, line_no bigint, line string",
    "fit_settings": "series_id bigint, k int, threshold double",
    "series_models": f"model_id bigint, series_id bigint, valid_from timestamp_ntz, {_MODEL_SCHEMA}",
    "candidate_models": f"candidate_id bigint, {_MODEL_SCHEMA}",
    "density_vectors": "vector_id bigint, series_id bigint, x double, densities array<double>",
    "membership_vectors": "membership_id bigint, series_id bigint, x double, gammas array<double>",
    "labelled_values": "sample_id bigint, series_id bigint, x double, subpopulation int",
    "events": "event_id bigint, event_type string, value double",
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that processes each existing or new file once."""
    # The file source rejects a plain path to a single file; a glob matches a file or a directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
