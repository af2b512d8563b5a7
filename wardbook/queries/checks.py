"""Data quality checks on the landed files and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.reshape import union_by_name
from wardbook.plans import checks, cleaning, feed_history
from wardbook.schemas import CAPACITY, FEEDS, MEASURES, RATING, Feed
from wardbook.scratch import create_scratch_folder
from wardbook.session import run_concurrently
from wardbook.sources import csv
from wardbook.sources.folder import Tables
from wardbook.sources.table import publish


def read_capacity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the capacity CSV records into the feed's columns as strings, using each file's header."""
    tables = Tables(spark, folder)
    return csv.extract_feed_rows(
        CAPACITY, tables.csv_records, csv.parse_headers(CAPACITY, tables.csv_files)
    )


def read_rating_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rating CSV records into the feed's columns as strings, using each file's header."""
    tables = Tables(spark, folder)
    return csv.extract_feed_rows(
        RATING, tables.csv_records, csv.parse_headers(RATING, tables.csv_files)
    )


def clean_capacity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed and repaired rows to load from the accepted capacity files."""
    return feed_history.clean_feed_rows(CAPACITY, Tables(spark, folder).capacity_feed)


def clean_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed rows to load from the accepted rating files, with their snapshot dates."""
    tables = Tables(spark, folder)
    return feed_history.clean_feed_rows(RATING, tables.rating_feed, tables.feed_files)


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files that fail validation, with the rejection reason and number of rows dropped."""
    tables = Tables(spark, folder)

    def find_rejections(feed: Feed) -> DataFrame:
        return feed_history.rejected_files(
            feed, tables.read(feed.landed), tables.feed_files
        )

    return union_by_name(run_concurrently(spark, find_rejections, FEEDS))


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check each CSV file for header drift and malformed records."""
    tables = Tables(spark, folder)
    return checks.check_csv_health(tables.csv_files, tables.csv_records)


def check_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the feed rows with a missing or invalid hospital id, week or score."""
    tables = Tables(spark, folder)
    return checks.find_missing_keys(tables.capacity_feed, tables.rating_feed)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (hospital, date) keys within the feeds or between the feeds and the stored facts."""
    tables = Tables(spark, folder)
    return checks.find_duplicate_keys(
        tables.capacity_feed,
        tables.rating_feed,
        tables.feed_files,
        tables.weekly_beds,
        tables.quality_ratings,
    )


def check_unknown_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Find hospitals that are referenced in the feeds but missing from the hospital table."""
    tables = Tables(spark, folder)
    return checks.find_unknown_hospitals(
        tables.capacity_feed, tables.rating_feed, tables.hospitals
    )


def check_bed_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw measures that would violate the weekly table's range constraints."""
    return checks.find_bound_violations(Tables(spark, folder).capacity_feed)


def check_cell_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the feed cells that can't be parsed as their type, flagging those that cause a file rejection."""
    tables = Tables(spark, folder)
    return checks.find_unparseable_cells(tables.capacity_feed, tables.rating_feed)


def audit_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every key, foreign key and range constraint of the stored tables."""
    tables = Tables(spark, folder)
    return checks.audit_tables(
        tables.hospitals, tables.weekly_beds, tables.quality_ratings
    )


def repair_bed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the measures of every capacity row and list the repairs applied to it."""
    measures = cleaning.with_measures(Tables(spark, folder).capacity_feed)
    return cleaning.repair_measures(measures.select("row_id", *MEASURES))


def extract_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each geocoded point string reported by a hospital into coordinates."""
    return checks.parse_geocoded_points(Tables(spark, folder).capacity_feed)


def profile_capacity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each measure in each capacity file."""
    return checks.profile_measures(Tables(spark, folder).capacity_feed)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a load, reporting whether each delivered file is accepted and how many rows it would affect."""
    tables = Tables(spark, folder)

    def preview(feed: Feed) -> DataFrame:
        return feed_history.preview_load(
            feed, tables.read(feed.landed), tables.feed_files, tables.read(feed.facts)
        )

    report = union_by_name(run_concurrently(spark, preview, FEEDS))
    return report.select(
        "file_id",
        "feed",
        "accepted",
        "rows_read",
        "hospitals_affected",
        "facts_inserted",
    )


def quarantine_capacity_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the full capacity rows skipped by a load to quarantine, and return their keys and skip reasons."""
    tables = Tables(spark, folder)
    skipped_rows = feed_history.find_skipped_rows(
        tables.capacity_feed, tables.weekly_beds
    )
    quarantined = publish(
        skipped_rows, output or create_scratch_folder(spark, "quarantine")
    )
    return quarantined.select(
        "row_id", "file_id", "hospital_pk", "collection_week", "reason"
    )


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrected values that an insert-only load ignores, alongside the values it retains."""
    tables = Tables(spark, folder)
    return feed_history.find_ignored_corrections(
        tables.capacity_feed, tables.weekly_beds
    )


def hospital_location_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the change history of each hospital's name and location, which the hospital table overwrites."""
    history = feed_history.location_history(Tables(spark, folder).capacity_feed)
    return publish(history, output or create_scratch_folder(spark, "history"))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long each week's reports take to arrive."""
    tables = Tables(spark, folder)
    return feed_history.reporting_delays(tables.capacity_feed, tables.feed_files)
