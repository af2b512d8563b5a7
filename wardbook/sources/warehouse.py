"""Warehouse storage: the hospital dimension, two date-partitioned fact tables and a load log."""

from __future__ import annotations

import contextlib
import copy
import datetime as dt
from collections.abc import Callable, Collection, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardbook.functions.ids import fact_id, find_free_id_offset
from wardbook.functions.logic import is_true
from wardbook.operators.merge import filter_new_rows, upsert
from wardbook.operators.reshape import explode_structs, build_struct, union_by_name
from wardbook.operators.series import distinct_dates, date_in
from wardbook.schemas import HOSPITALS, STORED_TABLES, TableSpec
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.session import run_concurrently
from wardbook.sources.folder import Tables
from wardbook.sources.generations import Generation
from wardbook.sources.rules import with_constraint_violations
from wardbook.sources.table import ConcurrentWriteError, Step, Table, empty_dataframe

Result = TypeVar("Result")
MAX_WRITE_ATTEMPTS = 5


class ConstraintError(Exception):
    """Raised when constraint violations cause an entire write to be rejected.

    ``offenders`` maps each table name to its invalid rows and their ``broken_rules``.
    """

    def __init__(self, violations: Mapping[str, DataFrame], folder: str) -> None:
        super().__init__(
            f"The write breaks constraints. The rows at fault are in {folder}/<table>_refused."
        )
        self.offenders = violations


class Warehouse:
    """The stored tables under one root directory. Every change to a table is atomic.

    Each call sees the latest generation, so jobs that use multiple tables should use a :meth:`pinned` warehouse.
    In addition to its declared columns, each fact row stores its source ``file_id`` for lineage.

    If ``enforce`` is set, :meth:`fill`, :meth:`adopt` and :meth:`append` reject writes that violate a constraint.
    Feed loads don't need this check because their rows are validated upstream.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, enforce: bool = False
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.enforce = enforce
        self._pinned: Generation | None = None

    @property
    def generation(self) -> Generation:
        return self._pinned or Generation.current(self.spark, self.path)

    def pinned(self, generation: Generation | None = None) -> Warehouse:
        """Return a copy pinned to ``generation`` (the current one by default), ignoring later generations."""
        pinned_warehouse = copy.copy(self)
        pinned_warehouse._pinned = generation or self.generation
        return pinned_warehouse

    def table(
        self, spec: TableSpec, before_commit: Callable[[], object] = lambda: None
    ) -> Table:
        return Table(
            self.spark,
            f"{self.generation.folder}/{spec.name}",
            spec.date_column,
            before_commit,
        )

    def derived(self, name: str) -> Table:
        """Open a derived table. It belongs to the generation, so replacing the stored tables resets it."""
        return Table(self.spark, f"{self.generation.folder}/{name}")

    @property
    def load_log(self) -> Table:
        """The audit log, with one row per file per load, including rejected files."""
        return self.derived("load_log")

    def read(
        self, spec: TableSpec, dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        return self.table(spec).read(dates).select(*spec.columns)

    def require(self, *specs: TableSpec) -> Warehouse:
        """Return a pinned warehouse, failing fast before any expensive scan if a required table is missing."""
        pinned_warehouse = self.pinned()
        missing = [
            spec.name for spec in specs if not pinned_warehouse.table(spec).exists
        ]
        if missing:
            raise FileNotFoundError(
                f"The warehouse at {self.path} has no table {missing[0]}; create it first."
            )
        return pinned_warehouse

    def create(self, replace: bool = False) -> None:
        """Create any missing tables as empty tables. If ``replace`` is set, recreate all three."""
        if replace:
            return self.fill(
                {
                    spec.name: empty_dataframe(self.spark, spec.schema)
                    for spec in STORED_TABLES
                }
            )
        for spec in STORED_TABLES:
            if not (table := self.table(spec)).exists:
                table.overwrite(empty_dataframe(self.spark, _schema_with_lineage(spec)))

    def adopt(self, spec: TableSpec, parquet_path: str) -> None:
        """Register existing Parquet files as a new table. The files are never copied or modified."""
        table = self.table(spec)
        if table.exists:
            raise FileExistsError(f"There is a table at {table.path} already.")
        if self.enforce:
            self._admit(
                {spec.name: self.spark.read.schema(spec.schema).parquet(parquet_path)},
                adding=False,
            )
        table.link(parquet_path, _schema_with_lineage(spec))

    def fill(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Atomically replace all three tables with copies of the given rows, preserving their ids.

        The load log and other derived tables are reset. On failure, the existing warehouse is unchanged.
        """
        if self.enforce:
            table_dfs = {
                spec.name: materialize(table_dfs[spec.name]) for spec in STORED_TABLES
            }
            self._admit(table_dfs, adding=False)
        staging = self.pinned(self.generation.successor())

        def write(spec: TableSpec) -> None:
            staging.table(spec).overwrite(
                _with_default_lineage(spec, table_dfs[spec.name].select(*spec.columns))
            )

        run_concurrently(self.spark, write, STORED_TABLES)
        staging.generation.commit()

    def append(self, table_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to the named tables, hospitals first, and return the written rows, including any extra columns.

        Facts arrive without ids. They are assigned negative ids below all existing ones, a range loads never use.
        """
        specs = [spec for spec in STORED_TABLES if spec.name in table_dfs]
        target = self.require(HOSPITALS, *specs)

        def append_to_table(spec: TableSpec, df: DataFrame) -> DataFrame:
            table = target.table(spec)
            if spec.date_column:
                min_id = table.read().agg(F.least(F.min("id"), F.lit(0))).first()[0]
                df = df.withColumn("id", min_id - 1 - F.monotonically_increasing_id())
            table.append(_with_default_lineage(spec, df))
            return table.last_written()

        with create_scratch_folder(self.spark, "offers") as folder:
            incoming = {
                spec.name: materialize(table_dfs[spec.name], folder) for spec in specs
            }
            if self.enforce:
                target._admit(incoming, adding=True)
            return {
                spec.name: append_to_table(spec, incoming[spec.name]) for spec in specs
            }

    def upsert_hospitals(self, *updates: DataFrame) -> None:
        """Upsert all ``updates`` in a single write. Each has one row per ``id`` and the columns to set."""

        def write() -> None:
            table = self.table(HOSPITALS)
            hospitals = table.read()
            for update_df in updates:
                hospitals = upsert(hospitals, update_df, HOSPITALS.key)
            table.overwrite(hospitals, **table.version.notes)

        _retry_on_conflict(write)

    def log(self, report: DataFrame, step: Step | None = None) -> DataFrame:
        """Append a load report to the log and return the written rows. Idempotent when ``step`` is given."""

        def write() -> DataFrame:
            log_table = self.load_log
            log_table.append(
                report.withColumn("loaded_at", F.current_timestamp()), step
            )
            return log_table.last_written().drop("loaded_at")

        return _retry_on_conflict(write)

    def insert_facts(
        self,
        spec: TableSpec,
        facts: DataFrame,
        dates: Collection[dt.date],
        before_commit: Callable[[], object] = lambda: None,
        step: Step | None = None,
    ) -> DataFrame:
        """Insert the facts whose (hospital, date) key is new and return the inserted rows.

        ``facts`` must have one row per key, all within ``dates``. Only those partitions are checked for
        existing keys. A retried ``step`` returns the rows it originally inserted.
        """
        table = self.table(spec, before_commit)
        new_id, notes = _allocate_ids(spec, table)
        new_facts = filter_new_rows(facts, table.read(dates), spec.key).withColumn(
            "id", new_id
        )
        table.append(new_facts.select(*table.schema.fieldNames()), step, **notes)
        return table.last_written().withColumn("outcome", F.lit("inserted"))

    def merge_facts(
        self,
        spec: TableSpec,
        facts: DataFrame,
        dates: Collection[dt.date],
        before_commit: Callable[[], object],
    ) -> DataFrame:
        """Upsert facts. Like :meth:`insert_facts`, but matching rows are updated and keep their ids.

        Only the partitions for ``dates`` are rewritten. All of their rows are returned with an ``outcome`` column.
        """
        table = self.table(spec, before_commit)
        new_id, notes = _allocate_ids(spec, table)
        updates = facts.select(*spec.key, *spec.values, "file_id")
        merged = upsert(table.read(dates), updates, spec.key, compare=spec.values)
        table.replace_dates(merged.withColumn("id", F.coalesce("id", new_id)), **notes)
        return table.last_written()

    def withdraw_facts(
        self, spec: TableSpec, should_delete: Column, replacements: DataFrame
    ) -> list[dt.date]:
        """Delete the facts matching ``should_delete`` and return the dates of the rewritten partitions.

        A row in ``replacements`` with the same key as a deleted fact replaces it and inherits its id.
        """
        table = self.table(spec)
        if dates := distinct_dates(
            table.read().filter(should_delete), spec.date_column
        ):
            existing = table.read(dates)
            candidates = replacements.filter(date_in(spec.date_column, dates))
            matched = (
                existing.filter(should_delete)
                .select("id", *spec.key)
                .join(candidates, spec.key)
            )
            table.replace_dates(
                existing.filter(~is_true(should_delete)).union(
                    matched.select(*existing.columns)
                ),
                dates,
            )
        return dates

    def describe(self) -> DataFrame:
        """Return one row per column of each stored table, with its actual data type and the table's row count."""

        def describe_table(spec: TableSpec) -> DataFrame:
            df = self.read(spec)
            columns = [
                build_struct(
                    table_name=spec.name,
                    column_name=name,
                    ordinal=ordinal,
                    data_type=data_type,
                    required=name in spec.required,
                    table_rows=F.col("count"),
                )
                for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
            ]
            return explode_structs(df.groupBy().count(), [], columns)

        return union_by_name(map(describe_table, STORED_TABLES))

    def _admit(self, incoming: Mapping[str, DataFrame], adding: bool) -> None:
        """Raise :class:`ConstraintError` if the append (when ``adding``) or overwrite would violate a constraint."""
        hospitals = [incoming[HOSPITALS.name]] if HOSPITALS.name in incoming else []
        if adding or not hospitals:
            hospitals.append(self.read(HOSPITALS))

        def find_violations(spec: TableSpec) -> DataFrame:
            checked = with_constraint_violations(
                spec,
                incoming[spec.name],
                union_by_name(hospitals),
                self.read(spec) if adding else None,
            )
            return materialize(checked.filter(F.size("broken_rules") > 0), folder)

        specs = [spec for spec in STORED_TABLES if spec.name in incoming]
        with create_scratch_folder(self.spark, "offenders") as folder:
            violations = run_concurrently(self.spark, find_violations, specs)
            if all(df.isEmpty() for df in violations):
                return
            quarantine_tables = {
                spec.name: self.derived(f"{spec.name}_refused") for spec in specs
            }
            for table, df in zip(quarantine_tables.values(), violations):
                table.overwrite(df)
        raise ConstraintError(
            {name: table.read() for name, table in quarantine_tables.items()},
            self.generation.folder,
        )


def create_working_copy(tables: Tables, *specs: TableSpec) -> Warehouse:
    """Create a temporary warehouse from the given tables without modifying them.

    Plain Parquet tables are referenced in place, so only the data a job changes is written.
    """
    warehouse = Warehouse(
        tables.spark, create_scratch_folder(tables.spark, "warehouse")
    )
    for spec in specs:
        path = tables.parquet_path(spec)
        if path:
            warehouse.adopt(spec, path)
        else:
            warehouse.table(spec).overwrite(
                _with_default_lineage(spec, tables.read(spec))
            )
    return warehouse


def _retry_on_conflict(write: Callable[[], Result]) -> Result:
    """Call ``write``, retrying on commit conflicts. Used for tables that both feed loads write to."""
    for _ in range(MAX_WRITE_ATTEMPTS - 1):
        with contextlib.suppress(ConcurrentWriteError):
            return write()
    return write()


def _schema_with_lineage(spec: TableSpec) -> StructType:
    lineage = [StructField("file_id", LongType())] if spec.date_column else []
    return StructType([*spec.schema, *lineage])


def _with_default_lineage(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Add a null ``file_id`` column to facts that don't have one."""
    needs_file_id = spec.date_column and "file_id" not in df.columns
    return df.withColumn("file_id", F.lit(None).cast("long")) if needs_file_id else df


def _allocate_ids(spec: TableSpec, table: Table) -> tuple[Column, dict]:
    """Return the id expression for new rows, and commit metadata that caches the id offset to avoid rescanning."""
    offset = table.version.notes.get("id_offset")
    notes = {}
    if offset is None:
        offset = notes["id_offset"] = find_free_id_offset(
            table.read(), spec.date_column
        )
    return fact_id(F.col("hospital_id"), F.col(spec.date_column)) + offset, notes
