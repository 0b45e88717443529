"""The ``warc`` Spark data source, with one row per WARC record.

Files are opened through PyArrow, so paths can point to any filesystem it supports: HDFS, S3, GCS
or a shared directory mounted on every node.
"""

from __future__ import annotations

import io
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subpop.llm.arrays import split_by_weight
from subpop.llm.warc.records import (
    BLANK_LINE,
    CorruptArchiveError,
    RecordReader,
    gzip_record,
)

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_FILTER_PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1024
_BUFFER_BYTES = 1 << 18

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}

Test = Callable[[dict], bool | None]


def read_warc(
    spark: SparkSession, path: str, headers: Sequence[str] = (), **options: object
) -> DataFrame:
    """Read records from a file or directory; see :class:`WarcDataSource` for columns and options.

    Spark caches one reader per load, so a query that applies two different filters to the same
    files must call this function once per filter.
    """
    spark.conf.set(_FILTER_PUSHDOWN_KEY, "true")
    spark.dataSource.register(WarcDataSource)
    df = (
        spark.read.format("warc")
        .options(headers=",".join(headers), **options)
        .load(path)
    )
    # Always push down a filter, or Spark would reuse the previous query's reader and its filters.
    return df.where(col("content_length") >= 0)


def write_warc(df: DataFrame, path: str, **options: object) -> None:
    """Append records to a directory as new files; see :class:`WarcDataSource`."""
    df.sparkSession.dataSource.register(WarcDataSource)
    df.write.format("warc").options(**options).mode("append").save(path)


class WarcDataSource(ds.DataSource):
    """Reads uncompressed or gzipped WARC files and writes gzipped ones.

    The schema is ``HEADER_COLUMNS`` plus ``content_length``, ``file``, ``http_headers`` and
    ``payload``; missing headers are null. HTTP blocks are split at the first blank line without
    decoding any transfer encoding, and other blocks are returned whole as the payload. A corrupt
    file raises an error, and an empty directory yields no rows. Header filters are pushed down and
    evaluated before the block is read.

    Read options are ``headers`` (comma-separated names of extra header columns), ``payloads``
    (false omits the last two columns and skips all blocks) and ``partition_bytes``.

    Write options are ``file_bytes`` and the gzip ``level``. Only ``record_type`` is required: a
    missing id or date is generated, a null payload is written as empty, and each extra column
    becomes a header of the same name. Files stay hidden until all tasks have succeeded, so task
    retries do not create duplicates.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        extra_headers = filter(None, self.options.get("headers", "").split(","))
        columns = [f"`{name}` string" for name in (*HEADER_COLUMNS, *extra_headers)]
        columns += ["content_length bigint", "file string"]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_headers string", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 16 << 20))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use the append mode")
        file_bytes = int(self.options.get("file_bytes", 128 << 20))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 1))
        )


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by one task, used as both input partition and commit message."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self._path = path
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._headers = {
            name: HEADER_COLUMNS.get(name, name).lower() for name in schema.names
        }
        self._block_columns = {"http_headers", "payload"}.intersection(schema.names)
        self._tests: list[Test] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        predicates = [self._test_for(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[FileGroup]:
        """Pack small files into partitions. Gzip is not splittable, so large files get one each."""
        filesystem, path = _resolve_filesystem(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            visible = (
                file for file in entries if not _is_hidden(file.path.removeprefix(path))
            )
            files = sorted(
                (file for file in visible if file.is_file), key=lambda file: file.path
            )
        ranges = split_by_weight(
            np.array([file.size for file in files], int), self._partition_bytes
        )
        paths = [file.path for file in files]
        return [FileGroup(paths[start:end]) for start, end in ranges] or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_filesystem(self._path)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.paths
        ):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            reader = RecordReader(file)
            try:
                for headers in reader:
                    row = {
                        name: headers.get(header)
                        for name, header in self._headers.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "file": path,
                    }
                    if not all(predicate(row) for predicate in self._tests):
                        continue
                    if self._block_columns:
                        row |= _split_http_block(
                            reader.block(), headers.get("content-type", "")
                        )
                    yield row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _test_for(self, condition: ds.Filter) -> Test | None:
        """Convert a header filter to a row predicate, or return None if it cannot be pushed down.

        The predicate follows SQL three-valued logic, returning None for null.
        """
        if isinstance(condition, ds.Not):
            predicate = self._test_for(condition.child)
            return predicate and (
                lambda row: None if (result := predicate(row)) is None else not result
            )
        name = condition.attribute[0]
        if name in self._block_columns:
            return None
        if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
            return lambda row: (row[name] is None) == isinstance(condition, ds.IsNull)
        if isinstance(condition, ds.EqualNullSafe):
            return lambda row: row[name] == condition.value
        if compare := _COMPARISONS.get(type(condition)):
            return lambda row: (
                None if row[name] is None else compare(row[name], condition.value)
            )
        return None


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self._path = path
        self._file_bytes = file_bytes
        self._level = level
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        members = map(self._member, chain.from_iterable(map(_iter_rows, iterator)))
        staged_paths = []
        for first_member in members:
            staged_paths.append(f"{output_dir}/.part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                staged_paths[-1], None, _BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
        return FileGroup(staged_paths)

    def commit(self, messages: list[FileGroup | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for staged in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(
                staged, f"{output_dir}/{posixpath.basename(staged).removeprefix('.')}"
            )

    def _member(self, row: dict) -> bytes:
        block = row.pop("payload", None) or b""
        if (http_headers := row.pop("http_headers", None)) is not None:
            block = http_headers.encode("latin-1") + BLANK_LINE + block
        if row.get("record_type") is None:
            raise ValueError("every record needs a record_type")
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["date"] = row.get("date") or self._date
        headers = [
            (HEADER_COLUMNS.get(name, name), value)
            for name, value in row.items()
            if value is not None and name not in ("content_length", "file")
        ]
        return gzip_record(headers, block, self._level)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    filesystem, fs_path = fs.FileSystem.from_uri(
        path if ":/" in path else posixpath.abspath(path)
    )
    return filesystem, fs_path.rstrip("/")


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith((".", "_")) for part in relative_path.split("/"))


def _split_http_block(block: bytes, content_type: str) -> dict:
    if not content_type.lower().startswith("application/http"):
        return {"http_headers": None, "payload": block}
    raw_headers, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": raw_headers.decode("latin-1"), "payload": payload}


def _iter_rows(batch: pa.RecordBatch, at_once: int = 256) -> Iterator[dict]:
    for start, end in pairwise(range(0, len(batch) + at_once, at_once)):
        yield from batch[start:end].to_pylist()
