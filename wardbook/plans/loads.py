"""Load the feeds into a warehouse.

The hospital table is upserted: the latest file overwrites earlier values, even with nulls, and each feed
updates only its own columns. The fact tables keep the first file's row per key, unless corrections are enabled.

Hospitals are committed before facts and each write is atomic, so no fact is ever visible
without its hospital, and an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.reshape import union_by_name
from wardbook.plans.cleaning import reading
from wardbook.plans.screening import ValidatedBatch, screen
from wardbook.schemas import CAPACITY, HOSPITALS, RATING, Feed
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.session import meanwhile, run_concurrently
from wardbook.sources import csv
from wardbook.sources.folder import Tables
from wardbook.sources.table import Step
from wardbook.sources.warehouse import Warehouse


class LoadStopped(Exception):
    """Raised when a load is asked to stop between two table writes. Rerun the load to complete it."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: a per-file ``report``, the ``facts`` written and the ``dates`` covered."""

    report: DataFrame
    facts: DataFrame
    dates: list[dt.date]

    @property
    def rejected_files(self) -> DataFrame:
        return self.report.filter(~F.col("accepted")).select(
            "file_id", "file_name", "rejection"
        )


def load_capacity_files(
    warehouse: Warehouse,
    *paths: str,
    every_week: bool = False,
    corrections: bool = False,
) -> LoadResult:
    """Load capacity CSV files in the order given. See :func:`load_feed` for the options."""
    sources = [csv.CsvFile(path) for path in paths]
    return load_files(
        warehouse, CAPACITY, sources, every_week=every_week, corrections=corrections
    )


def load_rating_file(
    warehouse: Warehouse, snapshot_date: dt.date | str, path: str
) -> LoadResult:
    """Load a rating CSV file as the snapshot for ``snapshot_date``."""
    if not snapshot_date or not path:
        raise ValueError("A rating load needs both a snapshot date and a CSV path.")
    return load_files(warehouse, RATING, [csv.CsvFile(path, str(snapshot_date))])


def load_files(
    warehouse: Warehouse, feed: Feed, sources: Sequence[csv.CsvFile], **options: bool
) -> LoadResult:
    """Load one feed's CSV files. File ids continue the sequence in the warehouse's load log."""
    warehouse = warehouse.require(HOSPITALS, feed.facts)
    with create_scratch_folder(warehouse.spark, "csv") as folder:
        files, records = csv.read_csv(
            warehouse.spark, feed, sources, csv.next_file_id(warehouse.load_log), folder
        )
        return load_csv_text(warehouse, feed, files, records, **options)


def load_csv_text(
    warehouse: Warehouse,
    feed: Feed,
    files: DataFrame,
    records: DataFrame,
    **options: bool,
) -> LoadResult:
    """Parse and load the raw CSV ``records`` of the ``files`` that belong to the feed."""
    with create_scratch_folder(warehouse.spark, "layouts") as folder:
        layouts = materialize(csv.parse_headers(feed, files), folder)
        return load_feed(
            warehouse,
            feed,
            csv.extract_feed_rows(feed, records, layouts),
            layouts,
            **options,
        )


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    deliveries: DataFrame | None = None,
    *,
    every_week: bool = False,
    corrections: bool = False,
    step: Step | None = None,
) -> LoadResult:
    """Load rows from one or more files, with the same result as loading them sequentially by ``file_id``.

    ``every_week`` keeps all of a hospital's weeks in a file instead of only its first row.
    ``corrections`` lets a later file overwrite existing facts. Passing a job ``step`` makes logging
    idempotent: the load is logged once, with the facts it inserted, regardless of retries.
    """
    warehouse = warehouse.require(HOSPITALS, feed.facts)
    with screen(feed, rows, deliveries, every_week=every_week) as batch:
        with meanwhile(
            warehouse.spark, lambda: warehouse.upsert_hospitals(batch.hospital_changes)
        ) as hospitals_done:
            if corrections:
                facts = warehouse.merge_facts(
                    feed.facts, batch.last_offers, batch.dates, hospitals_done
                )
            else:
                facts = warehouse.insert_facts(
                    feed.facts, batch.first_offers, batch.dates, hospitals_done, step
                )
        return LoadResult(
            warehouse.log(file_report(batch, facts), step), facts, batch.dates
        )


def load_feeds(
    warehouse: Warehouse,
    rows: Mapping[Feed, DataFrame],
    deliveries: DataFrame | None = None,
    should_stop: Callable[[], bool] = lambda: False,
    *,
    screening: Sequence[ValidatedBatch] | None = None,
) -> DataFrame:
    """Load a backlog of several feeds concurrently, with one write per table, and return the report.

    ``should_stop`` is called after the hospital upsert and before the long-running fact writes. If it
    returns true, for example because a maintenance window is closing, :class:`LoadStopped` is raised.

    Pass ``screening`` to reuse batches from :func:`screened` for the same rows and deliveries. The caller
    remains responsible for closing them.
    """

    def insert_facts(batch: ValidatedBatch) -> DataFrame:
        return warehouse.insert_facts(batch.feed.facts, batch.first_offers, batch.dates)

    warehouse = warehouse.require(HOSPITALS, *[feed.facts for feed in rows])
    with (
        nullcontext(screening) if screening else screened(warehouse, rows, deliveries)
    ) as batches:
        warehouse.upsert_hospitals(*[batch.hospital_changes for batch in batches])
        if should_stop():
            raise LoadStopped(
                f"The hospitals of {warehouse.path} are written, but not yet the facts."
            )
        inserted_facts = run_concurrently(warehouse.spark, insert_facts, batches)
        return warehouse.log(union_by_name(map(file_report, batches, inserted_facts)))


def load_hospitals(
    warehouse: Warehouse,
    rows: Mapping[Feed, DataFrame] | DataFrame,
    deliveries: DataFrame | None = None,
    step: Step | None = None,
) -> DataFrame:
    """Validate the feeds' files, upsert only their hospital columns and return the report.

    ``rows`` is either a mapping of feed to DataFrame, or a single DataFrame of both feeds with a ``feed`` column.
    """
    warehouse = warehouse.require(HOSPITALS)
    validate_feeds = _validate_mixed_feeds if isinstance(rows, DataFrame) else screened
    with validate_feeds(warehouse, rows, deliveries, carry=()) as batches:
        warehouse.upsert_hospitals(*[batch.hospital_changes for batch in batches])
        return warehouse.log(union_by_name(map(file_report, batches)), step)


def backfill(warehouse: Warehouse, landing_tables: Tables) -> DataFrame:
    """Create the warehouse if it doesn't exist, load every landed file and return the report."""
    warehouse.create()
    return load_feeds(warehouse, landing_tables.feeds, landing_tables.feed_files)


def file_report(batch: ValidatedBatch, facts: DataFrame | None = None) -> DataFrame:
    """Report whether each file is accepted and how many rows it affects in each table.

    ``facts`` are the rows that the batch writes, if any, each with its ``outcome``.
    """
    if facts is None:
        facts = batch.files.select("file_id", F.lit("").alias("outcome")).filter(
            F.lit(False)
        )
    fact_counts = facts.groupBy("file_id").agg(
        F.count_if(F.col("outcome") == "inserted").alias("facts_inserted"),
        F.count_if(F.col("outcome") == "updated").alias("facts_updated"),
    )
    files = batch.files.withColumnRenamed("rows_kept", "hospitals")
    if batch.every_week:
        hospital_counts = batch.kept.groupBy("file_id").agg(
            F.count_distinct("hospital_id").alias("hospitals")
        )
        files = batch.files.join(hospital_counts, "file_id", "left")
    is_accepted = F.col("rejection").isNull()
    return files.join(fact_counts, "file_id", "left").select(
        "file_id",
        "feed",
        "file_name",
        is_accepted.alias("accepted"),
        "rejection",
        "rows_read",
        F.coalesce(F.when(is_accepted, F.col("hospitals")), F.lit(0)).alias(
            "hospitals_affected"
        ),
        F.coalesce("facts_inserted", F.lit(0)).alias("facts_inserted"),
        F.coalesce("facts_updated", F.lit(0)).alias("facts_updated"),
    )


@contextmanager
def screened(
    warehouse: Warehouse,
    rows: Mapping[Feed, DataFrame],
    deliveries: DataFrame | None,
    **options,
) -> Iterator[list[ValidatedBatch]]:
    """Validate several feeds concurrently, yield their batches and clean up their scratch space on exit."""
    batches = run_concurrently(
        warehouse.spark,
        lambda feed: screen(feed, rows[feed], deliveries, **options),
        rows,
    )
    with ExitStack() as stack:
        yield [stack.enter_context(batch) for batch in batches]


@contextmanager
def _validate_mixed_feeds(
    warehouse: Warehouse, rows: DataFrame, deliveries: DataFrame | None, **options
) -> Iterator[list[ValidatedBatch]]:
    """Validate a DataFrame of both feeds like :func:`screened`, in two scans total rather than two per feed.

    Spark reads a micro-batch in full regardless of what is selected. The scan that fetches the capacity feed's
    names and locations therefore also materializes the rating rows, which are narrow and far less frequent.
    """

    def select_feed(df: DataFrame, feed: Feed) -> DataFrame:
        return df.filter(F.col("feed") == feed.name).select(*feed.used_columns)

    with screened(
        warehouse, {CAPACITY: select_feed(rows, CAPACITY)}, deliveries, **options
    ) as (capacity,):
        is_winning_row = F.struct("file_id", "row_id").isin(capacity.winners)
        staged_df = materialize(
            rows.filter((F.col("feed") == RATING.name) | is_winning_row),
            capacity.folder,
        )
        with screened(
            warehouse, {RATING: select_feed(staged_df, RATING)}, deliveries, **options
        ) as (ratings,):
            yield [
                replace(
                    capacity,
                    winning_rows=reading(CAPACITY).apply(
                        select_feed(staged_df, CAPACITY)
                    ),
                ),
                ratings,
            ]
