"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten while it is being read, and a failed append leaves partial output. Each
write therefore goes to a new directory, and becomes visible only once a numbered version file lists it::

    <table>/batch=<random>/<date column>=2022-12-02/part-*.parquet
    <table>/_versions/0000000007.json

Files are never deleted. :meth:`Table.unused_folders` lists the directories a retention job may remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.series import date_in
from wardbook.sources.files import Location


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table after this job opened it. The write is safe to retry."""


@dataclass(frozen=True)
class Step:
    """Idempotency key for a write that may be retried, such as a streaming micro-batch."""

    job: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest for one version of a table.

    ``base`` is an external Parquet dataset that is read in place, excluding ``replaced_dates``.
    ``folders`` lists the table's own data directories. ``notes`` is custom metadata committed with the data.
    ``steps`` maps each job to the step number and batch directory of its latest append.
    """

    number: int = 0
    schema: dict | None = None
    date_column: str | None = None
    base: str | None = None
    replaced_dates: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    steps: dict = field(default_factory=dict)


class Table:
    """A snapshot of a table at the time it was opened, plus any changes made through this instance.

    ``date_column`` partitions a new table by date, which enables partition pruning.
    ``before_commit`` is called after the data files are written. If it raises, the write is not committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        before_commit: Callable[[], object] = lambda: None,
    ) -> None:
        self.spark = spark
        self._before_commit = before_commit
        self._root = Location(spark, path)
        self._versions = self._root / "_versions"
        self._last_write: tuple[list[str], StructType] | None = None
        self.path = str(self._root)
        latest_manifest = self._versions.last_name("*.json")
        self.version = (
            Version(**json.loads((self._versions / latest_manifest).read_text()))
            if latest_manifest
            else Version(date_column=date_column)
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return StructType.fromJson(self.version.schema)

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, other partitions are pruned before file listing."""
        version = self.version
        iso_dates = None if dates is None else {date.isoformat() for date in dates}
        folders = [
            name
            for name in version.folders
            if iso_dates is None or _parse_partition_date(name) in iso_dates
        ]
        df = self._scan(folders, self.schema)
        if version.base is None:
            return df
        base_df = self.spark.read.schema(self.schema).parquet(version.base)
        if iso_dates is not None:
            base_df = base_df.filter(date_in(version.date_column, iso_dates))
        if version.replaced_dates:
            base_df = base_df.filter(
                ~date_in(version.date_column, version.replaced_dates)
            )
        return df.unionByName(base_df)

    def last_written(self) -> DataFrame:
        """Return the rows from this instance's latest write, including any extra columns."""
        return self._scan(*self._last_write)

    def link(self, source_path: str, schema: StructType, **notes) -> None:
        """Reset the table to reference an existing Parquet dataset, which is never copied or modified."""
        base_path = str(Location(self.spark, source_path))
        self._commit(
            schema=schema.jsonValue(),
            base=base_path,
            replaced_dates=[],
            folders=[],
            notes=notes,
        )

    def overwrite(self, df: DataFrame, **notes) -> None:
        """Replace all rows. ``df`` may safely be derived from this table."""
        folders = self._write(df)
        self._commit(
            schema=df.schema.jsonValue(),
            base=None,
            replaced_dates=[],
            folders=folders,
            notes=notes,
        )

    def append(self, df: DataFrame, step: Step | None = None, **notes) -> None:
        """Append rows, creating the table if needed. Retrying a job's last committed ``step`` reuses its output."""
        version = self.version
        last_step_number, batch_dir = version.steps.get(step and step.job, (None, None))
        if step and step.number == last_step_number:
            self._last_write = (
                self._folders_of(batch_dir) if batch_dir else [],
                self.schema,
            )
            return
        new_folders = self._write(self._checked(df) if self.exists else df)
        step_entry = (
            {
                step.job: (
                    step.number,
                    _parse_batch_dir(new_folders[0]) if new_folders else None,
                )
            }
            if step
            else {}
        )
        if new_folders or notes or step or not self.exists:
            self._commit(
                schema=version.schema or df.schema.jsonValue(),
                folders=version.folders + new_folders,
                notes=version.notes | notes,
                steps=version.steps | step_entry,
            )

    def replace_dates(
        self,
        df: DataFrame,
        dates_to_clear: Collection[dt.date] = (),
        *,
        rebalance: bool = True,
        **notes,
    ) -> None:
        """Overwrite the date partitions present in ``df`` or listed in ``dates_to_clear``, leaving the rest unchanged.

        If ``rebalance`` is False, each Spark partition of ``df`` writes one file per date it contains.
        """
        if self.version.date_column is None:
            raise ValueError(f"The table at {self.path} is not laid out by date.")
        if not self.exists:
            return self.overwrite(df, **notes)
        new_folders = self._write(self._checked(df), rebalance)
        dates = {*map(_parse_partition_date, new_folders), *map(str, dates_to_clear)}
        self._commit(
            folders=[
                name
                for name in self.version.folders
                if _parse_partition_date(name) not in dates
            ]
            + new_folders,
            replaced_dates=(
                sorted(dates.union(self.version.replaced_dates))
                if self.version.base
                else []
            ),
            notes=self.version.notes | notes,
        )

    def writes_per_date(self) -> Counter[dt.date]:
        """Count the data directories for each date of a date-partitioned table."""
        return Counter(
            dt.date.fromisoformat(_parse_partition_date(name))
            for name in self.version.folders
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes. Delete them only when no job is using the table."""
        active_batches = {_parse_batch_dir(name) for name in self.version.folders}
        return [
            f"{self.path}/{name}"
            for name in self._root.names("batch=*")
            if name not in active_batches
        ]

    def _checked(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        mismatched = [
            column.name
            for column in self.schema
            if dtypes.get(column.name) != column.dataType.simpleString()
        ]
        if mismatched:
            raise ValueError(
                f"Rows for {self.path} lack these columns or differ in their type: {mismatched}"
            )
        return df

    def _write(self, df: DataFrame, rebalance: bool = True) -> list[str]:
        batch_dir = f"batch=b{uuid.uuid4().hex}"
        date_column = self.version.date_column
        if date_column and rebalance:
            # Rebalancing coalesces small date partitions into one task and splits skewed ones across tasks.
            df = df.hint("rebalance", date_column)
        df.write.parquet(f"{self.path}/{batch_dir}", partitionBy=date_column)
        folders = self._folders_of(batch_dir)
        self._last_write = (folders, df.schema)
        self._before_commit()
        return folders

    def _folders_of(self, batch_dir: str) -> list[str]:
        date_column = self.version.date_column
        if date_column is None:
            return [batch_dir]
        return [
            f"{batch_dir}/{name}"
            for name in (self._root / batch_dir).names(f"{date_column}=*")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *schema.fieldNames()
        )

    def _commit(self, **changes) -> None:
        version = replace(self.version, number=self.version.number + 1, **changes)
        try:
            (self._versions / f"{version.number:010d}.json").write_new(
                json.dumps(asdict(version)).encode()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} first."
            ) from error
        self.version = version


def publish(df: DataFrame, path: str, date_column: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written rows."""
    table = Table(df.sparkSession, path, date_column)
    table.overwrite(df)
    return table.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
        .filter(F.lit(False))
    )


def _parse_batch_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]
