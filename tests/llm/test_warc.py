"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_set

from subpop.llm import jobs
from subpop.llm.warc import archive_pages, archived_pages, read_warc, write_warc
from subpop.llm.warc.records import CorruptArchiveError, RecordReader, gzip_record
from subpop.llm.warc.source import WarcWriter
from tests.compare import assert_same_rows

RANDOM_BYTES = random.Random(0).randbytes(70_000)
BLOCKS = [b"", b"\r\n\r\nWARC/1.1\r\n", RANDOM_BYTES, b"a" * 3_000_000, b"end"]
GZIP_MEMBERS = [
    gzip_record([("WARC-Type", f"kind{n}")], block, 1) for n, block in enumerate(BLOCKS)
]
UNCOMPRESSED_ARCHIVE = gzip.decompress(b"".join(GZIP_MEMBERS))
LAYOUTS = {
    "with_lengths": b"".join(GZIP_MEMBERS),
    "member_by_member": b"".join(
        gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS
    ),
    "one_member": gzip.compress(UNCOMPRESSED_ARCHIVE),
    "plain": UNCOMPRESSED_ARCHIVE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), range(5)])
def test_blocks_can_be_read_or_skipped(layout, wanted):
    reader = RecordReader(io.BytesIO(LAYOUTS[layout]))
    actual = [
        (headers["warc-type"], n in wanted and reader.block())
        for n, headers in enumerate(reader)
    ]
    assert actual == [
        (f"kind{n}", n in wanted and block) for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("content", [*LAYOUTS.values(), b"no\r\n\r\narchive"], ids=len)
def test_corrupt_archive_raises(content):
    with pytest.raises(CorruptArchiveError):
        list(RecordReader(io.BytesIO(content[:50_000])))


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    corrupt_member = GZIP_MEMBERS[2][:20_000] + bytes(len(GZIP_MEMBERS[2]) - 20_000)
    (tmp_path / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[1] + corrupt_member + GZIP_MEMBERS[4]
    )
    records_df = read_warc(spark, str(tmp_path))
    valid_rows = records_df.filter("record_type != 'kind2'").collect()
    assert [row.payload for row in valid_rows] == BLOCKS[1::3]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 3
    with pytest.raises(Exception, match="a.warc.gz"):
        records_df.collect()


def test_filter_pushdown_matches_spark_semantics(spark, table, tmp_path):
    labels = [None, "a", "b", "é"]
    rows = [
        (f"type{n % 3}", f"http://{n}.example", labels[n % 4], bytes(n))
        for n in range(60)
    ]
    input_df = table(
        rows, "record_type string, target_uri string, Label string, payload binary"
    )
    write_warc(input_df.coalesce(2), str(tmp_path), file_bytes=1000)
    records_df = read_warc(spark, tmp_path.as_uri(), ["Label"], partition_bytes=6000)
    assert 1 < records_df.rdd.getNumPartitions() < len(list(tmp_path.iterdir()))
    for condition in [
        "record_type IN ('type0', 'type2') AND Label != 'a' AND target_uri LIKE 'http://1%'",
        "Label > 'b' AND target_uri NOT LIKE '%5.%' AND length(payload) > 9",
        "Label IS NULL",
        "Label <=> 'a'",
        "true",
    ]:
        assert_same_rows(
            records_df.filter(condition).select(*input_df.columns),
            input_df.filter(condition),
        )
    plan = (
        records_df.filter("Label <=> 'a'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BatchScan warc" in plan and ") Filter" not in plan


def test_uncommitted_task_output_is_not_visible(spark, tmp_path):
    writer = WarcWriter(str(tmp_path), 1000, 1)
    batch = pa.record_batch({"record_type": ["metadata"]})
    _ = writer.write([batch])
    second_attempt = writer.write([batch])
    writer.commit([second_attempt])
    assert read_warc(spark, str(tmp_path)).count() == 1


def test_deduplicates_identical_payloads(spark, table, tmp_path, as_if_huge):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = "<p>\r\n\r\n" * 500_000
    pages = [
        (5, at_threshold),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (7, below_threshold),
        (8, below_threshold),
        (9, None),
        (10, ""),
    ]
    pages += [
        (11, large_html),
        *((page_id, at_threshold) for page_id in range(100, 700)),
    ]
    rows = [
        (page_id, None if page_id == 9 else "http://a\r\nb: c", html, "x")
        for page_id, html in pages
    ]
    input_df = table(rows, "page_id bigint, url string, html string, digest string")
    archive_pages(input_df, str(tmp_path))

    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if html == at_threshold and page_id != 3
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)).drop("url"), expected)
    ids_df = read_warc(spark, str(tmp_path)).agg(
        *map(collect_set, ["refers_to", "record_id"])
    )
    referenced_ids, record_ids = map(set, ids_df.first())
    assert len(referenced_ids) == 1 and referenced_ids < record_ids


def test_empty_input(spark, table, tmp_path):
    archive_pages(
        table([], "page_id bigint, url string, html string"), str(tmp_path / "new")
    )
    assert archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_job_on_sample_data(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = page["html"].encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert_same_rows(jobs.archive_and_list_pages(spark, sample_dir), expected)
