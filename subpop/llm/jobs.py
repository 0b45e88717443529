"""Predefined jobs over the corpus tables in a data directory.

Each job applies one operator to a full table and returns a compact report for auditing and
comparing runs, with digests in place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from subpop.llm import (
    bpe,
    language,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    warc,
)
from subpop.llm.near_duplicates import Similarity, group_near_duplicates
from subpop.llm.tables import read_documents, read_pages
from subpop.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from subpop.llm.tokenizing import tokenize
from subpop.settings import ensure_parallelism
from subpop.sources.workspace import new_temp_path

SHARDS = 24
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER = "byte_bpe_50k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row count and report each assignment."""
    sharded_df = sharding.shuffle_into_shards(read_documents(spark, data_dir), SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split of the documents."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _load_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    predictions_df = language.identify_language(docs, profiles)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 4,096 token ids."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_into_sequences(tokenize(docs, path, word_by_word=True), END_ID)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    pieces_df = build_training_pieces(_load_documents(spark, data_dir), tokenizer_dir)
    return pieces_df.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step", "rank"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the first in each group."""
    return group_near_duplicates(_load_documents(spark, data_dir), Similarity(words=4))


def evaluate_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality ledger to ``output`` and apply the current policy to it."""
    docs = _load_documents(spark, data_dir)
    ledger = quality.write_ledger(
        docs, output or new_temp_path(spark, "quality-ledger")
    )
    return quality.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        quality.fails_any(col("failures"), quality.BASE_RULES).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, plus all spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind == kind)
        return size(spans).cast("bigint").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda span: span.kind != secret_scan.ENTROPY)
    return secret_scan.find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def archive_and_list_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output``, then read the files back and list their records."""
    path = output or new_temp_path(spark, "web-archive")
    warc.archive_pages(read_pages(spark, data_dir), path)
    return warc.archived_pages(spark, path).drop("url", "payload")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and a digest of the remainder."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    repeats_df = repeats.find_repeats(_load_documents(spark, data_dir))
    return repeats_df.withColumn(
        "kept", repeats.without_spans(text_bytes, col("repeats"))
    ).select(
        "doc_id",
        length(text_bytes).cast("bigint").alias("n_bytes"),
        (length(text_bytes) - length("kept")).cast("bigint").alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and round-tripped text."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    encoded_df = bpe.encode(_load_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_documents(spark, data_dir))
