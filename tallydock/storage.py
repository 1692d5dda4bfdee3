"""File-level operations on shared storage that Spark's readers and writers don't support.

These cover byte-for-byte copies, checksums, listings that include empty and hidden files,
and the small JSON metadata files that track job progress. This code also runs on executors,
so the module has no dependencies on the rest of the package and is pickled by value.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import cached_property
from itertools import chain, starmap
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_BYTES = 8 << 20

# A task flushes its buffered rows to Spark when either limit is reached.
BATCH_ROWS = 4096
BATCH_BYTES = 1 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A file or directory, with its path relative to the :class:`Folder` that listed it."""

    path: str
    is_file: bool
    size: int | None
    modified_at: datetime | None


class Folder:
    """A directory identified by its fully qualified Spark URI, such as ``hdfs://host/drop``."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        scheme, authority, self.path = re.fullmatch(
            r"([^:/]+):(?://([^/]*))?(.*)", self.uri, re.DOTALL
        ).groups("")
        self._arrow_uri = (
            f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(self.path)}"
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve ``path`` as Spark would, using the default file system if it has no scheme."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system.makeQualified(hadoop_path).toString())

    def __reduce__(self):
        return Folder, (self.uri,)

    def __truediv__(self, relative_path: str) -> Folder:
        return Folder(f"{self.uri}/{_validate_relative_path(relative_path)}")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so Spark readers don't expand ``[``, ``{`` or ``*``."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._arrow_uri)

    def _resolve(self, relative_path: str) -> tuple[fs.FileSystem, str]:
        file_system, root = self._location
        return file_system, (
            f"{root}/{_validate_relative_path(relative_path)}"
            if relative_path
            else root
        )

    def create(self) -> Folder:
        file_system, path = self._resolve("")
        file_system.create_dir(path)
        return self

    def exists(self, relative_path: str = "") -> bool:
        file_system, path = self._resolve(relative_path)
        return file_system.get_file_info(path).type != fs.FileType.NotFound

    def entries(
        self, relative_path: str = "", recursive: bool = False
    ) -> Iterator[Entry]:
        """Yield the files and directories under ``relative_path``."""
        file_system, path = self._resolve(relative_path)
        prefix_length = len(self._location[1]) + 1
        for info in file_system.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            if info.type in (fs.FileType.File, fs.FileType.Directory):
                yield Entry(
                    info.path[prefix_length:], info.is_file, info.size, info.mtime
                )

    def read(self, relative_path: str, size: int | None = None) -> Iterator[bytes]:
        """Yield a file's bytes in chunks to keep memory use bounded.

        If the listed ``size`` is given, raise ``OSError`` on a mismatch, as the file may still be being written.
        """
        file_system, path = self._resolve(relative_path)
        with file_system.open_input_file(path) as stream:
            if size not in (None, stream.size()):
                raise OSError(f"{relative_path} has changed since it was listed")
            for offset in range(0, stream.size(), READ_BYTES):
                yield stream.read(min(READ_BYTES, stream.size() - offset))

    def write(self, relative_path: str, content: Iterable[bytes]) -> int:
        """Write a file and return its size. A temp file and rename keep failed tasks from publishing partial output."""
        file_system, path = self._resolve(relative_path)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, content))
        file_system.move(temp_path, path)
        return size

    def measure(self, relative_path: str) -> tuple[int, str]:
        """Return a file's size in bytes and its SHA-256 hex digest."""
        size, digest = 0, hashlib.sha256()
        for chunk in self.read(relative_path):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()

    def read_note(self, name: str) -> dict | None:
        return json.loads(b"".join(self.read(name))) if self.exists(name) else None

    def write_note(self, name: str, metadata: dict) -> None:
        self.write(name, [json.dumps(metadata, indent=1).encode()])


def _validate_relative_path(relative_path: str) -> str:
    """Guard against path traversal, since paths come from input data."""
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a path inside the folder")
    return relative_path


def for_each_file(
    files: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` on the executors with each row's values, and return the rows it yields as a DataFrame.

    Tasks may be retried, so any writes in ``func`` must be idempotent.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        arguments = (file.values() for batch in batches for file in batch.to_pylist())
        for row in chain.from_iterable(starmap(func, arguments)):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return files.mapInArrow(process_partition, spark_schema)
