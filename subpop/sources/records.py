"""An append-only log of small, numbered JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CORRUPTION_EXCEPTIONS = {
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
}


class CorruptRecordError(OSError):
    """Raised when a record exists but is truncated or corrupt."""


class RecordLog:
    """A log that appends each record atomically by writing a temporary file and renaming it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._folder.getFileSystem(hadoop_conf)
        self.length = 0

    def latest(self, skip_damaged: bool = False) -> Any | None:
        """Refresh the log length and return the latest record, or ``None`` if there is none."""
        # Sequence numbers are contiguous, so exponential search finds the end of the log without
        # listing a large directory.
        stride = 1
        while stride:
            if self._files.exists(self._record(self.length + stride - 1)):
                self.length += stride
                stride *= 2
            else:
                stride //= 2
        for seq_no in reversed(range(self.length)):
            try:
                return self._read(seq_no)
            except CorruptRecordError:
                if not skip_damaged:
                    raise
        return None

    def append(self, record: Any) -> None:
        """Append a record after the last one seen; fail if a concurrent writer appended first."""
        temp_path = self._path(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
            stream.hsync()
        finally:
            stream.close()
        target_path = self._record(self.length)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has added {target_path.toString()}")
        self.length += 1

    def _read(self, seq_no: int) -> Any:
        path = self._record(seq_no)
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError as error:
            raise CorruptRecordError(path.toString()) from error
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in _CORRUPTION_EXCEPTIONS:
                raise CorruptRecordError(path.toString()) from error
            raise
        finally:
            stream.close()

    def _record(self, seq_no: int):
        return self._path(self._folder, f"{seq_no:010d}.json")
