"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The path as a URI, in the format used by ``_metadata.file_path``."""
        return self._hadoop_path(str(self)).toUri().toString()

    @property
    def mounted_path(self) -> str | None:
        """The local path for use with ``open``, or None if the file system is not local."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes, decompressing with the codec inferred from the file extension."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def write_new(self, content: bytes) -> None:
        """Atomically create the file with ``content``. Raise ``FileExistsError`` if it already exists."""
        self.write_parts([content])

    def write_parts(self, chunks: Iterable[bytes]) -> None:
        """Like :meth:`write_new`, but hold only one chunk in memory at a time."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self._path, pattern)) or []


class TemporaryFolder(Location):
    """A randomly named temporary directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately instead of at application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
