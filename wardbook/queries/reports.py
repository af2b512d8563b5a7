"""Queries for the weekly dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans import dashboard, reports
from wardbook.queries.defaults import SELECTED_RATINGS, SELECTED_WEEK
from wardbook.scratch import create_scratch_folder
from wardbook.sources.folder import Tables


def weekly_report(
    spark: SparkSession,
    folder: str,
    week: dt.date = SELECTED_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Publish all dashboard sections and return their metrics in long format."""
    sections = dashboard.publish_weekly_report(
        spark, folder, week, output or create_scratch_folder(spark, "report")
    )
    return dashboard.unpivot_sections(sections, week)


def records_per_week(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Count records per week and compare each count with the previous loaded week."""
    return reports.records_per_week(Tables(spark, folder).weekly_beds, week)


def week_summary(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Compare the selected week's record count with the previous loaded week."""
    return reports.week_summary(Tables(spark, folder).weekly_beds, week)


def bed_summary(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Summarize available, occupied and COVID beds for the latest five weeks."""
    return reports.bed_summary(Tables(spark, folder).weekly_beds, week)


def occupancy_by_rating(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Compare the adult bed occupancy rate across quality ratings."""
    tables = Tables(spark, folder)
    return reports.occupancy_by_rating(
        tables.weekly_beds, tables.quality_ratings, week
    ).drop("hospital_count")


def beds_trend(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Return weekly adult capacity and COVID beds up to the selected week."""
    return reports.beds_trend(Tables(spark, folder).weekly_beds, week)


def covid_by_rating(
    spark: SparkSession,
    folder: str,
    week: dt.date = SELECTED_WEEK,
    ratings: Collection[int] | None = None,
) -> DataFrame:
    """Return weekly COVID beds, COVID ICU beds and their ratio for each quality rating."""
    tables = Tables(spark, folder)
    return reports.covid_by_rating(
        tables.weekly_beds, tables.quality_ratings, week, ratings
    )


def covid_totals(
    spark: SparkSession,
    folder: str,
    week: dt.date = SELECTED_WEEK,
    ratings: Collection[int] | None = SELECTED_RATINGS,
) -> DataFrame:
    """Sum weekly COVID and COVID ICU beds over the selected ratings, or all ratings if None."""
    return reports.covid_totals(covid_by_rating(spark, folder, week, ratings))


def covid_by_state(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Sum COVID beds by state for the selected week."""
    tables = Tables(spark, folder)
    return reports.covid_by_state(tables.weekly_beds, tables.hospitals, week)


def ratings_in_force(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Return each hospital's latest rating as of, and strictly before, the selected week."""
    return reports.effective_ratings(Tables(spark, folder).quality_ratings, week)


def report_menus(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """List the options for the week, rating, state and ZIP filters."""
    tables = Tables(spark, folder)
    return reports.filter_options(
        tables.hospitals, tables.weekly_beds, tables.quality_ratings, week
    )


def report_coverage(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Count the hospitals per state that have the data required by each report."""
    tables = Tables(spark, folder)
    return reports.coverage(
        tables.hospitals, tables.weekly_beds, tables.quality_ratings, week
    )
