"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and processes all rows of ``docs``. All stages except
the last return the documents table schema and drop any extra columns. Every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from subpop.llm.jobs import build_training_pieces
from subpop.llm.near_duplicates import drop_near_duplicates
from subpop.llm.quality import filter_by_policy
from subpop.llm.repeats import remove_repeats
from subpop.llm.secret_scan import mask_secrets
from subpop.llm.tables import read_documents
from subpop.settings import ensure_parallelism
from subpop.sources.tables import write_table
from subpop.sources.workspace import new_temp_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return filter_by_policy(ensure_parallelism(docs.select(*COLUMNS)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or no id are never clustered. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id.

    Documents whose remaining text is null, empty or only whitespace are dropped.
    """
    deduplicated_df = remove_repeats(docs.select(*COLUMNS))
    return _recompute_n_chars(deduplicated_df.filter(col("text").rlike(r"\S")))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret, preserving all rows and leaving null texts null."""
    return _recompute_n_chars(mask_secrets(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence piece; null text yields only an end id."""
    return build_training_pieces(docs.select("doc_id", "text"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents table, writing each result to a subfolder of ``output``."""
    output_dir = output or new_temp_path(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, arguments.data_dir, arguments.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    main()
