"""Load jobs that run against a working copy of the stored tables."""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.operators.lookup import join_lookup
from wardbook.operators.merge import filter_new_rows
from wardbook.operators.reshape import union_by_name
from wardbook.operators.series import date_in
from wardbook.plans import cleaning, loads, reports, upkeep, withdrawal
from wardbook.plans.facts import with_hospital
from wardbook.queries.defaults import ROLLBACK_DELIVERY_DATES, POST_LOAD_WEEK
from wardbook.schemas import (
    CAPACITY,
    FACT_TABLES,
    HOSPITALS,
    MEASURES,
    QUALITY_RATINGS,
    RATING,
    STORED_TABLES,
    WEEKLY_BEDS,
    Feed,
)
from wardbook.scratch import create_scratch_folder
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import ConstraintError, Warehouse, create_working_copy


def create_warehouse(
    spark: SparkSession, folder: str, replace: bool = True
) -> DataFrame:
    """Create the warehouse over a copy of the stored tables and return its column metadata."""
    tables = Tables(spark, folder)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.fill({spec.name: tables.read(spec) for spec in STORED_TABLES})
    warehouse.create(replace)
    return warehouse.describe()


def partition_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Copy the stored tables into a date-partitioned warehouse, deriving ids from the natural keys."""
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    upkeep.copy_with_derived_ids(Tables(spark, folder), warehouse)
    return upkeep.id_ranges(warehouse)


def load_capacity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw capacity CSV files and return the inserted rows with their hospital's location."""
    return _load_csv(Tables(spark, folder), CAPACITY)


def load_rating_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw rating CSV files and return the inserted ratings with their hospital's profile."""
    return _load_csv(Tables(spark, folder), RATING)


def load_capacity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog of capacity files and return the weekly table."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, WEEKLY_BEDS)
    loads.load_feed(warehouse, CAPACITY, tables.capacity_feed)
    return warehouse.read(WEEKLY_BEDS)


def load_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the backlog of rating files and return the rating table."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, QUALITY_RATINGS)
    loads.load_feed(warehouse, RATING, tables.rating_feed, tables.feed_files)
    return warehouse.read(QUALITY_RATINGS)


def upsert_hospital_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert names and locations from the capacity files and return the hospital table."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS)
    loads.load_hospitals(warehouse, {CAPACITY: tables.capacity_feed})
    return warehouse.read(HOSPITALS)


def upsert_hospital_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert type, ownership and emergency flag from the rating files and return the hospital table."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS)
    loads.load_hospitals(warehouse, {RATING: tables.rating_feed}, tables.feed_files)
    return warehouse.read(HOSPITALS)


def load_multi_week_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the capacity files, keeping all weeks for each hospital, and return the inserted rows."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, WEEKLY_BEDS)
    load_result = loads.load_feed(
        warehouse, CAPACITY, tables.capacity_feed, every_week=True
    )
    return load_result.facts.select(*WEEKLY_BEDS.key, "file_id", *MEASURES)


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the capacity files, giving the latest file precedence, and return each weekly row's merge outcome."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, WEEKLY_BEDS)
    existing_df = warehouse.read(WEEKLY_BEDS)
    load_result = loads.load_feed(
        warehouse, CAPACITY, tables.capacity_feed, corrections=True
    )
    unaffected_df = existing_df.filter(
        ~date_in(WEEKLY_BEDS.date_column, load_result.dates)
    ).withColumn("outcome", F.lit("unchanged"))
    return union_by_name([load_result.facts, unaffected_df]).select(
        *WEEKLY_BEDS.key, *MEASURES, "file_id", "outcome"
    )


def backfill_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill an empty warehouse from both feeds and return an overview of each hospital."""
    tables = Tables(spark, folder)
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    loads.backfill(warehouse, tables)
    return upkeep.hospital_overview(warehouse)


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load of both feeds after the hospital write, rerun it, and return the control totals."""
    tables = Tables(spark, folder)
    interrupted_warehouse = create_working_copy(tables, *STORED_TABLES)
    with contextlib.suppress(loads.LoadStopped):
        loads.load_feeds(
            interrupted_warehouse,
            tables.feeds,
            tables.feed_files,
            should_stop=lambda: True,
        )
    reopened_warehouse = Warehouse(spark, interrupted_warehouse.path)
    loads.load_feeds(reopened_warehouse, tables.feeds, tables.feed_files)
    return upkeep.control_totals(reopened_warehouse)


def feeds_to_occupancy_report(
    spark: SparkSession, folder: str, week: dt.date = POST_LOAD_WEEK
) -> DataFrame:
    """Load both backlogs, then report occupancy by rating from the loaded tables."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, *STORED_TABLES)
    loads.load_feeds(warehouse, tables.feeds, tables.feed_files)
    return reports.occupancy_by_rating(
        warehouse.read(WEEKLY_BEDS, [week]), warehouse.read(QUALITY_RATINGS), week
    )


def refresh_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly totals, load the capacity files, and incrementally refresh the affected weeks."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, WEEKLY_BEDS)
    upkeep.refresh_weekly_totals(warehouse)
    load_result = loads.load_feed(warehouse, CAPACITY, tables.capacity_feed)
    return upkeep.refresh_weekly_totals(warehouse, load_result.dates)


def enforce_write_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Append all uncleaned feed rows to a warehouse that enforces constraints, and return each row's outcome.

    If the write is rejected, retry with only the rows that satisfy every constraint.
    """
    tables = Tables(spark, folder)
    warehouse = Warehouse(
        spark, create_working_copy(tables, *STORED_TABLES).path, enforce=True
    )
    raw_facts = _build_raw_facts(tables)

    def build_outcomes(
        facts_by_table: dict[str, DataFrame], attempt: int | None
    ) -> DataFrame:
        return union_by_name(
            facts_by_table[spec.name].select(
                F.lit(spec.name).alias("table_name"),
                "row_id",
                "hospital_id",
                F.col(spec.date_column).alias("fact_date"),
                (
                    F.array().cast("array<string>")
                    if attempt
                    else F.col("broken_rules")
                ).alias("broken_rules"),
                F.lit(attempt).cast("int").alias("written_by"),
            )
            for spec in FACT_TABLES
        )

    try:
        return build_outcomes(warehouse.append(raw_facts), attempt=1)
    except ConstraintError as error:
        valid_facts = {
            name: filter_new_rows(df, error.offenders[name], ["row_id"])
            for name, df in raw_facts.items()
        }
        return union_by_name(
            [
                build_outcomes(error.offenders, attempt=None),
                build_outcomes(warehouse.append(valid_facts), attempt=2),
            ]
        )


def withdraw_loaded_files(
    spark: SparkSession,
    folder: str,
    received_on: Collection[dt.date] = ROLLBACK_DELIVERY_DATES,
) -> DataFrame:
    """Load both feeds, roll back the files received on the given dates, and return the deleted or updated rows."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, *STORED_TABLES)
    with loads.screened(warehouse, tables.feeds, tables.feed_files) as validation:
        loads.load_feeds(
            warehouse, tables.feeds, tables.feed_files, screening=validation
        )
        rollback_file_ids = [
            row.file_id
            for row in tables.feed_files.filter(
                date_in("received_on", received_on)
            ).collect()
        ]
        before_dfs = [warehouse.read(spec) for spec in STORED_TABLES]
        rewritten_dates = withdrawal.roll_back_files(
            warehouse, tables, rollback_file_ids, screening=validation
        )

    def diff_table(spec: TableSpec, before_df: DataFrame) -> DataFrame:
        dates = (
            rewritten_dates[spec.name]
            + withdrawal.find_dates_with_invalid_keys(spec, tables.read(spec))
            if spec.date_column
            else None
        )
        return withdrawal.lost_or_changed(
            spec, before_df, warehouse.read(spec, dates), dates
        )

    return union_by_name(map(diff_table, STORED_TABLES, before_dfs))


def _build_raw_facts(tables: Tables) -> dict[str, DataFrame]:
    """Parse every feed row into a fact row with its ``row_id``, without cleaning or filtering."""
    snapshot_dates_df = tables.feed_files.select(
        "file_id", cells.snapshot_date(F.col("snapshot_date")).alias("rating_date")
    )
    dated_ratings_df = join_lookup(
        tables.rating_feed, snapshot_dates_df, ["file_id"], "left"
    )
    return {
        feed.facts.name: feed_df.withColumns(
            cleaning.reading(feed).columns
            | {"hospital_id": cells.text(F.col(id_column))}
        ).select("row_id", "file_id", *feed.facts.key, *feed.facts.values)
        for feed, feed_df, id_column in [
            (CAPACITY, tables.capacity_feed, "hospital_pk"),
            (RATING, dated_ratings_df, "facility_id"),
        ]
    }


def _load_csv(tables: Tables, feed: Feed) -> DataFrame:
    warehouse = create_working_copy(tables, HOSPITALS, feed.facts)
    load_result = loads.load_csv_text(
        warehouse, feed, tables.csv_files, tables.csv_records
    )
    inserted_df = load_result.facts.select(
        *feed.facts.key, "file_id", *feed.facts.values
    )
    return with_hospital(inserted_df, warehouse.read(HOSPITALS), *feed.hospital_columns)
