"""Publish all datasets for the weekly dashboard in one run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.reshape import explode_structs, build_struct, union_by_name
from wardbook.plans import reports
from wardbook.session import run_concurrently
from wardbook.sources.folder import Tables
from wardbook.sources.table import Table, publish

# Section name -> its metric columns.
SECTION_METRICS = {
    "records_per_week": (
        "hospital_records",
        "prev_week_records",
        "diff",
        "percent_change",
    ),
    "bed_summary": ("adult_beds", "pediatric_beds", "beds_used", "beds_covid"),
    "occupancy_by_rating": ("bed_fraction",),
    "beds_trend": ("total_beds", "covid_beds"),
    "covid_by_rating": ("beds_covid", "icu_covid", "icu_fraction"),
    "covid_totals": ("total_beds_covid", "total_icu_covid"),
    "covid_by_state": ("covid_beds",),
}


def publish_weekly_report(
    spark: SparkSession, warehouse: str, week: dt.date, output_dir: str
) -> dict[str, DataFrame]:
    """Write each section as a table at ``<output_dir>/<week>/<section>`` and return the published DataFrames.

    Republishing a week overwrites only that week's sections.
    """
    tables = Tables(spark, warehouse)
    hospitals = tables.hospitals
    weekly = tables.weekly_beds
    ratings = tables.quality_ratings
    section_dfs = {
        "records_per_week": reports.records_per_week(weekly, week),
        "bed_summary": reports.bed_summary(weekly, week),
        "occupancy_by_rating": reports.occupancy_by_rating(weekly, ratings, week),
        "beds_trend": reports.beds_trend(weekly, week),
        "covid_by_rating": reports.covid_by_rating(weekly, ratings, week),
        "covid_by_state": reports.covid_by_state(weekly, hospitals, week),
    }

    def publish_section(section: str) -> DataFrame:
        return publish(section_dfs[section], section_path(output_dir, week, section))

    published = dict(
        zip(section_dfs, run_concurrently(spark, publish_section, section_dfs))
    )
    section_dfs["covid_totals"] = reports.covid_totals(published["covid_by_rating"])
    return published | {"covid_totals": publish_section("covid_totals")}


def read_weekly_report(
    spark: SparkSession, output_dir: str, week: dt.date
) -> dict[str, DataFrame]:
    """Read the sections published for a week."""
    return {
        section: Table(spark, section_path(output_dir, week, section)).read()
        for section in SECTION_METRICS
    }


def unpivot_sections(sections: Mapping[str, DataFrame], week: dt.date) -> DataFrame:
    """Unpivot all sections into a single long-format DataFrame with one row per metric value."""
    defaults = {
        "collection_week": F.lit(week),
        "quality_score": F.lit(None).cast("int"),
        "state": F.lit(None).cast("string"),
    }

    def unpivot_section(section: str) -> DataFrame:
        df = sections[section]
        keys = [
            F.col(key) if key in df.columns else default.alias(key)
            for key, default in defaults.items()
        ]
        metrics = [
            build_struct(metric=name, metric_value=F.col(name).cast("double"))
            for name in SECTION_METRICS[section]
        ]
        return explode_structs(df, [F.lit(section).alias("section"), *keys], metrics)

    return union_by_name(map(unpivot_section, sections))


def section_path(output_dir: str, week: dt.date, section: str) -> str:
    return f"{output_dir}/{week.isoformat()}/{section}"
