"""Serialize and parse WARC records, reading content blocks lazily.

Each record is written as a gzip member whose header stores the member's length in an ``sl`` field,
following GNU Wget. This lets a reader seek past a record without decompressing it. In other gzip
files, skipped records are decompressed and discarded; in uncompressed files, skipping always seeks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_MEMBER_HEADER_BYTES = len(_GZIP_HEADER) + len(_SKIP_FIELD) + _PAIR_BYTES

BLANK_LINE = b"\r\n\r\n"
_HEADER_STEP = 512
_BLOCK_STEP = 1 << 20
_INPUT_STEP = 1 << 13
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated mid-record."""


def gzip_record(headers: Iterable[tuple[str, str]], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, percent-encoding line breaks in header values."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = raw_headers + BLANK_LINE + block + BLANK_LINE
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_bytes = _MEMBER_HEADER_BYTES + len(deflated) + _PAIR_BYTES
    gzip_header = (
        _GZIP_HEADER + _SKIP_FIELD + struct.pack(_PAIR, member_bytes, len(record))
    )
    return gzip_header + deflated + struct.pack(_PAIR, zlib.crc32(record), len(record))


class RecordReader:
    """Iterates over a WARC file, yielding each record's headers keyed by lowercase name.

    Call ``block`` to read the current record's content block.
    """

    def __init__(self, file: BinaryIO) -> None:
        size = file.seek(0, 2)
        file.seek(0)
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        self._stream = (_GzipStream if is_gzip else _PlainStream)(file, size)
        self._ahead = bytearray()
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_headers := self._next_head():
            headers = _parse_headers(raw_headers)
            self._unread = int(headers["content-length"])
            yield headers
            if self._unread > len(self._ahead):
                record_bytes = len(raw_headers) + self._unread + 2 * len(BLANK_LINE)
                self._stream.skip(self._unread - len(self._ahead), record_bytes)
            del self._ahead[: self._unread]

    def block(self) -> bytes:
        while (remaining := self._unread - len(self._ahead)) > 0:
            self._ahead += self._stream.read(remaining) or _raise_truncated()
        block = bytes(self._ahead[: self._unread])
        del self._ahead[: self._unread]
        self._unread = 0
        return block

    def _next_head(self) -> bytes:
        search_offset = 0
        while True:
            while self._ahead.startswith((b"\r", b"\n")):
                del self._ahead[0]
            if (end := self._ahead.find(BLANK_LINE, search_offset)) >= 0:
                raw_headers = bytes(self._ahead[:end])
                del self._ahead[: end + len(BLANK_LINE)]
                return raw_headers
            search_offset = max(0, len(self._ahead) - len(BLANK_LINE))
            if search_offset > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers do not end")
            if not (chunk := self._stream.read(_HEADER_STEP)):
                return _raise_truncated() if self._ahead else b""
            self._ahead += chunk


def _raise_truncated() -> bytes:
    raise CorruptArchiveError("the file ends within a record")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError("a record lacks its version line or its length")
    return headers


class _PlainStream:
    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def read(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes; the result is empty only at EOF."""
        return self._file.read(min(max_bytes, _BLOCK_STEP))

    def skip(self, num_bytes: int, record_bytes: int) -> None:
        """Skip the last ``num_bytes`` of a block; ``record_bytes`` is the whole record's size."""
        self._seek(self._file.tell() + num_bytes)

    def _seek(self, position: int) -> None:
        if position > self._size:
            _raise_truncated()
        self._file.seek(position)


class _GzipStream(_PlainStream):
    def __init__(self, file: BinaryIO, size: int) -> None:
        super().__init__(file, size)
        self._inflater, self._input = None, b""
        self._member_end = self._member_content_bytes = None

    def read(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._input or self._file.read(_INPUT_STEP)
            try:
                content = self._inflater.decompress(
                    compressed, min(max_bytes, _BLOCK_STEP)
                )
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._input = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._close_member(self._file.tell() - len(self._inflater.unused_data))
            elif not (compressed or content):
                _raise_truncated()
            if content:
                return content
        return b""

    def skip(self, num_bytes: int, record_bytes: int) -> None:
        if self._member_content_bytes == record_bytes:
            self._close_member(self._member_end)
            return
        while num_bytes:
            num_bytes -= len(self.read(num_bytes) or _raise_truncated())

    def _open_member(self) -> bool:
        start = self._file.tell()
        self._input = header = self._file.read(_MEMBER_HEADER_BYTES)
        extra_field = header[len(_GZIP_HEADER) : -_PAIR_BYTES]
        lengths = header[-_PAIR_BYTES:]
        if header[:4] == _GZIP_HEADER[:4] and extra_field == _SKIP_FIELD:
            member_bytes, content_bytes = struct.unpack(_PAIR, lengths)
            if member_bytes > _MEMBER_HEADER_BYTES:
                self._member_end, self._member_content_bytes = (
                    start + member_bytes,
                    content_bytes,
                )
        self._inflater = (
            zlib.decompressobj(wbits=16 + zlib.MAX_WBITS) if header else None
        )
        return bool(header)

    def _close_member(self, end: int) -> None:
        self._seek(end)
        self._inflater = self._member_end = self._member_content_bytes = None
