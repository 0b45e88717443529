"""Write web pages to a WARC archive with payload deduplication, and read them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    make_valid_utf8,
    replace,
    sha2,
    unhex,
    when,
)

from subpop.llm.warc.source import read_warc, write_warc
from subpop.operators.lookup import lookup_join

RESPONSE, REVISIT = "response", "revisit"

# Custom headers; the WARC standard allows readers to ignore them.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE = "Refers-To-Page-ID"
_PAYLOAD_LENGTH = "Payload-Length"

_DIGEST_LABEL = "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(pages_df: DataFrame, path: str, min_revisit_bytes: int = 100) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, ignoring other columns.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and its duplicates as revisit records. Smaller payloads are always stored.
    Null html is treated as empty, null ids sort last, and rows tied for the smallest id are all
    responses. The header for a null url or id is omitted. Empty input produces an empty directory.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    columns = {
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "record_id": when(~is_revisit, _response_id("page_id")),
        "target_uri": col("url"),
        "content_type": lit("application/http; msgtype=response"),
        "payload_digest": concat(lit(_DIGEST_LABEL), lower(F.hex("digest"))),
        "refers_to": when(is_revisit, _response_id("original")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        _PAGE_ID: col("page_id"),
        _REFERS_TO_PAGE: when(is_revisit, col("original")),
        _PAYLOAD_LENGTH: when(is_revisit, length("payload")),
        "http_headers": concat(lit(_HTTP_HEADERS), length("payload")),
        "payload": when(~is_revisit, col("payload")),
    }
    records_df = lookup_join(hashed_df, originals_df, ["digest"])
    write_warc(
        records_df.select(*(expr.alias(name) for name, expr in columns.items())), path
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per page written by :func:`archive_pages`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-256),
    ``record_type``, ``refers_to`` (a page id), ``url`` and ``payload``. For responses, the size and
    digest are computed from the bytes read. Revisits have a null payload and report the size and
    digest of the response they refer to.
    """
    records_df = read_warc(
        spark, path, headers=[_PAGE_ID, _REFERS_TO_PAGE, _PAYLOAD_LENGTH]
    )
    payload = when(col("record_type") == RESPONSE, col("payload"))
    header_digest = replace("payload_digest", lit(_DIGEST_LABEL))
    return records_df.filter(col("record_type").isin(RESPONSE, REVISIT)).select(
        col(_PAGE_ID).cast("bigint").alias("page_id"),
        coalesce(length(payload), col(_PAYLOAD_LENGTH).cast("bigint")).alias(
            "payload_bytes"
        ),
        coalesce(sha2(payload, 256), header_digest).alias("payload_digest"),
        "record_type",
        col(_REFERS_TO_PAGE).cast("bigint").alias("refers_to"),
        col("target_uri").alias("url"),
        payload.alias("payload"),
    )


def _response_id(id_column: str) -> Column:
    """Build a deterministic record id that a revisit can derive without a lookup.

    Returns null if the page id is null, in which case the writer generates a random id.
    """
    digest = lower(F.hex("digest"))
    return concat(lit("<urn:sha256:"), digest, lit(":"), id_column, lit(">"))
