"""The ``warc`` data source.

Planning packs whole files into partitions. Predicates on header columns are pushed down to the scan, which
parses a record's headers first and reads its content block only if they match.
"""

from __future__ import annotations

import io
import operator
import os
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from wardbook.llm.warc.records import read_records
from wardbook.llm.workers import ship_package

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_COLUMN_TYPES = {"content_length": LongType(), "payload": BinaryType()}
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_BATCH_BYTES = 4 << 20
# Estimated overhead in bytes per record and per file, used when sizing batches and partitions.
_RECORD_COST, _FILE_COST = 1 << 10, 256 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
    headers: Mapping[str, str] | None = None,
    partition_bytes: int = 16 << 20,
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a folder, as one row per record.

    The result has the ``HEADER_COLUMNS``, one extra column per entry in ``headers``, and ``file``, plus
    ``http_head`` and ``payload`` if ``payloads`` is set. Missing headers are null, and a folder without
    archives yields no rows. A corrupt archive fails the scan with an error naming the file.

    Only ``where`` is pushed down to the scan. Spark 4.1 keeps a single reader per loaded Python source, so
    pushing down later filters would also drop rows from other queries that reuse the DataFrame.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    extra_headers = ",".join(
        f"{column}={header}" for column, header in (headers or {}).items()
    )
    reader = spark.read.format(WarcDataSource.name())
    records = reader.load(
        str(path),
        payloads=payloads,
        headers=extra_headers,
        partition_bytes=partition_bytes,
    )
    # Pushdown barrier: the predicate is always true, but Spark won't push filters past a nondeterministic one.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file:").removeprefix("//")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class WarcDataSource(datasource.DataSource):
    """WARC data source with the options described in :func:`read_warc`. Pass ``headers`` as ``column=Header,...``.

    ``spark.read.format("warc")`` has no pushdown barrier, so reload the source for each query when using it directly.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        content_columns = (
            ["http_head", "payload"]
            if self.options.get("payloads", "true").lower() == "true"
            else []
        )
        names = [*self._header_columns(), "file", *content_columns]
        return StructType(
            [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in names]
        )

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 16 << 20))
        return WarcReader(
            self.options["path"], schema, self._header_columns(), partition_bytes
        )

    def _header_columns(self) -> dict[str, str]:
        return HEADER_COLUMNS | dict(
            pair.split("=")
            for pair in self.options.get("headers", "").split(",")
            if pair
        )


@dataclass
class WarcPartition(datasource.InputPartition):
    files: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        header_columns: Mapping[str, str],
        partition_bytes: int,
    ) -> None:
        self._path = path
        self._partition_bytes = partition_bytes
        self._schema = pa.schema(
            {field.name: _ARROW_TYPES[field.dataType.typeName()] for field in schema}
        )
        self._headers = {
            column: header.lower() for column, header in header_columns.items()
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if self._is_on_a_header(condition)
        ]
        return [
            condition for condition in filters if not self._is_on_a_header(condition)
        ]

    def partitions(self) -> list[WarcPartition]:
        """Pack whole files into partitions, largest first.

        Files are not splittable because bytes inside a payload can look like the start of a record.
        """
        partitions, current_bytes = [WarcPartition([])], 0
        for file in sorted(
            self._list_files(), key=lambda file: (-file.size, file.path)
        ):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].files.append(file.path)
            current_bytes += file.size + _FILE_COST
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in partition.files:
            for row in self._matching_rows(file):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + _RECORD_COST
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _is_on_a_header(self, condition: datasource.Filter) -> bool:
        if isinstance(condition, datasource.Not):
            return self._is_on_a_header(condition.child)
        supported = isinstance(
            condition, (datasource.IsNull, datasource.IsNotNull, *_COMPARISONS)
        )
        return supported and condition.attribute[0] in self._headers

    def _list_files(self) -> list[fs.FileInfo]:
        filesystem, root = resolve_filesystem(self._path)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _matching_rows(self, file: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._path)
        needs_content = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(file), 1 << 20) as stream:
            try:
                for record in read_records(stream):
                    row = {
                        column: record.headers.get(header)
                        for column, header in self._headers.items()
                    }
                    row |= {"content_length": record.unread, "file": file}
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_content:
                            row["http_head"], row["payload"] = record.read_content()
                        yield row
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{file} is damaged: {error}") from error


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
