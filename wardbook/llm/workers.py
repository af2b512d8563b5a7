"""Setup utilities for Spark's Python workers."""

from __future__ import annotations

import io
import mmap
import uuid
import weakref
import zipfile
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

import wardbook
from wardbook.scratch import create_scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class MappedFile:
    """A read-only memory-mapped file shared by an executor's Python workers, written incrementally from ``chunks``.

    Each worker would unpickle its own copy of a broadcast variable, whereas a mapped file is loaded once
    and the OS can reclaim its pages. The file is mapped in place if the shared folder is mounted;
    on any other filesystem, each executor fetches a copy.
    """

    def __init__(self, spark: SparkSession, chunks: Iterable[bytes]) -> None:
        self._name = f"wardbook-{uuid.uuid4().hex}.bin"
        target = create_scratch_folder(spark, "mapped") / self._name
        target.write_parts(chunks)
        self._mounted_path = target.mounted_path
        if self._mounted_path is None:
            spark.sparkContext.addFile(target.uri)

    @cached_property
    def content(self) -> memoryview:
        """The memory-mapped file contents, for use inside a task."""
        with open(self._mounted_path or SparkFiles.get(self._name), "rb") as file:
            return memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, unless it came from a ``--py-files`` zip."""
    package_dir = Path(wardbook.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = create_scratch_folder(spark, "code") / f"wardbook-{uuid.uuid4().hex}.zip"
    target.write_new(buffer.getvalue())
    spark.sparkContext.addPyFile(str(target))
    _contexts_with_package.add(spark.sparkContext)


def set_default_arrow_batch_bytes(spark: SparkSession, batch_bytes: int) -> None:
    """Limit the size of Arrow batches sent to workers, unless the session already sets a limit.

    The JVM and the worker each hold several copies of a batch. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)
