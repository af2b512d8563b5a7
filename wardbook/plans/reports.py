"""Datasets for the weekly dashboard.

``week`` is the selected collection week. Filters on it are pushed down to the scan, so a warehouse reads only
the date partitions that a report needs. Unpartitioned windows run over just one row per week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import (
    safe_divide,
    percent_change,
    ratio_of_sums,
    sum_of_sums,
    total,
)
from wardbook.functions.display import format_date, percent_text
from wardbook.functions.logic import all_not_null
from wardbook.operators.reshape import explode_structs, build_struct, union_by_name
from wardbook.operators.series import date_window
from wardbook.plans.facts import (
    filter_to_week,
    filter_through_week,
    with_hospital,
    with_rating_as_of,
)
from wardbook.schemas import WEEK

SUMMARY_WEEKS = 5
# (lower, upper) axis padding for each series of the beds chart.
AXIS_MARGINS = {"total": (5000, 5000), "covid": (1000, 500)}


def bed_totals() -> list[Column]:
    """Return the bed summary's aggregate expressions. The COVID total adds COVID ICU patients to all COVID patients."""
    return [
        total("adult_beds").alias("adult_beds"),
        total("pediatric_beds").alias("pediatric_beds"),
        sum_of_sums("adult_bed_occupied", "pediatric_bed_occupied").alias("beds_used"),
        sum_of_sums("beds_covid", "icu_covid").alias("beds_covid"),
    ]


def records_per_week(weekly: DataFrame, week: dt.date) -> DataFrame:
    """Count records per loaded week and compare with the previous loaded week, regardless of gaps."""
    count = F.col("hospital_records")
    previous_count = F.col("prev_week_records")
    return (
        filter_through_week(weekly, week)
        .groupBy(WEEK)
        .agg(F.count("*").alias("hospital_records"))
        .withColumn("prev_week_records", F.lag(count).over(date_window(WEEK)))
        .withColumns(
            {
                "diff": count - previous_count,
                "percent_change": percent_change(count, previous_count),
            }
        )
        .orderBy(WEEK)
    )


def week_summary(weekly: DataFrame, week: dt.date) -> DataFrame:
    """Return the selected week's row of :func:`records_per_week`, if that week was loaded."""
    previous_week = weekly.filter(F.col(WEEK) < F.lit(week)).agg(F.max(WEEK)).scalar()
    recent_rows = weekly.filter(F.col(WEEK) >= F.coalesce(previous_week, F.lit(week)))
    summary = filter_to_week(records_per_week(recent_rows, week), week)
    return summary.withColumn(
        "percent_change_text", percent_text(F.col("percent_change"))
    )


def bed_summary(
    weekly: DataFrame, week: dt.date, num_weeks: int = SUMMARY_WEEKS
) -> DataFrame:
    """Sum bed capacity, occupied beds and COVID beds for the latest loaded weeks, newest first."""
    history = filter_through_week(weekly, week)
    # Finding the start week reads no measure columns and avoids aggregating all earlier weeks.
    first_week = (
        history.select(WEEK)
        .distinct()
        .orderBy(F.desc(WEEK))
        .limit(num_weeks)
        .agg(F.min(WEEK))
        .scalar()
    )
    week_rank = F.row_number().over(Window.orderBy(F.desc(WEEK)))
    return (
        history.filter(F.col(WEEK) >= first_week)
        .groupBy(WEEK)
        .agg(*bed_totals())
        .withColumns(
            {
                "week_label": F.concat(F.lit("Week "), week_rank.cast("string")),
                "is_current": week_rank == 1,
            }
        )
        .orderBy(F.desc(WEEK))
    )


def occupancy_by_rating(
    weekly: DataFrame, ratings: DataFrame, week: dt.date
) -> DataFrame:
    """Compute adult bed occupancy for ``week``, grouped by the latest rating strictly before it."""
    complete_rows = filter_to_week(weekly, week).filter(
        all_not_null("adult_beds", "adult_bed_occupied")
    )
    return (
        with_rating_as_of(complete_rows, ratings, week, inclusive=False)
        .groupBy("quality_score")
        .agg(
            F.count("*").alias("hospital_count"),
            ratio_of_sums("adult_bed_occupied", "adult_beds").alias("bed_fraction"),
        )
    )


def beds_trend(weekly: DataFrame, week: dt.date) -> DataFrame:
    """Sum adult capacity and COVID beds per week over rows that have both, and add the chart's axis ranges."""
    trend = (
        filter_through_week(weekly, week)
        .filter(all_not_null("adult_beds", "beds_covid"))
        .groupBy(WEEK)
        .agg(
            total("adult_beds").alias("total_beds"),
            total("beds_covid").alias("covid_beds"),
        )
    )
    global_window = Window.partitionBy()
    axis_bounds = {}
    for series, (lower_margin, upper_margin) in AXIS_MARGINS.items():
        axis_bounds[f"{series}_axis_low"] = (
            F.min(f"{series}_beds").over(global_window) - lower_margin
        )
        axis_bounds[f"{series}_axis_high"] = (
            F.max(f"{series}_beds").over(global_window) + upper_margin
        )
    return trend.withColumns(axis_bounds).orderBy(WEEK)


def covid_by_rating(
    weekly: DataFrame,
    ratings: DataFrame,
    week: dt.date,
    scores: Collection[int] | None = None,
) -> DataFrame:
    """Compute COVID beds, COVID ICU beds and their ratio per week and rating.

    The rating as of the selected week also applies to all earlier weeks, so each series tracks a
    fixed cohort of hospitals. Groups with a null ratio are dropped. ``scores`` filters the ratings; None
    includes all of them.
    """
    rated = with_rating_as_of(
        filter_through_week(weekly, week), ratings, week, inclusive=True
    )
    if scores is not None:
        rated = rated.filter(F.col("quality_score").isin(*scores))
    return (
        rated.groupBy(WEEK, "quality_score")
        .agg(
            total("beds_covid").alias("beds_covid"),
            total("icu_covid").alias("icu_covid"),
        )
        .withColumn(
            "icu_fraction", safe_divide(F.col("icu_covid"), F.col("beds_covid"))
        )
        .filter(all_not_null("icu_fraction"))
        .orderBy(WEEK, "quality_score")
    )


def covid_totals(by_rating: DataFrame) -> DataFrame:
    """Sum the output of :func:`covid_by_rating` per week."""
    return (
        by_rating.groupBy(WEEK)
        .agg(
            *[
                total(F.col(name).cast("decimal(38,6)")).alias(f"total_{name}")
                for name in ("beds_covid", "icu_covid")
            ]
        )
        .orderBy(WEEK)
    )


def covid_by_state(weekly: DataFrame, hospitals: DataFrame, week: dt.date) -> DataFrame:
    """Sum COVID beds per state for ``week``. Hospitals with a null state form a separate group."""
    beds_with_state = with_hospital(filter_to_week(weekly, week), hospitals, "state")
    return beds_with_state.groupBy("state").agg(total("beds_covid").alias("covid_beds"))


def effective_ratings(ratings: DataFrame, week: dt.date) -> DataFrame:
    """Return each hospital's effective rating for the COVID trends and for the occupancy report.

    The former includes ratings dated on ``week`` itself; the latter (the ``prior`` columns) excludes them.
    """
    rating_date = F.col("rating_date")
    prior_date = F.when(rating_date < F.lit(week), rating_date)
    return (
        ratings.filter(rating_date <= F.lit(week))
        .groupBy("hospital_id")
        .agg(
            F.max(rating_date).alias("rating_date"),
            F.max_by("quality_score", rating_date).alias("quality_score"),
            F.max(prior_date).alias("prior_rating_date"),
            F.max_by("quality_score", prior_date).alias("prior_score"),
        )
    )


def filter_options(
    hospitals: DataFrame, weekly: DataFrame, ratings: DataFrame, week: dt.date
) -> DataFrame:
    """List the options for the week, rating, state and ZIP menus. Only weeks have an ``ordinal``."""
    week_options = (
        weekly.select(WEEK)
        .distinct()
        .select(
            F.lit("week").alias("menu"),
            format_date(F.col(WEEK)).alias("choice"),
            F.row_number().over(date_window(WEEK)).alias("ordinal"),
        )
    )
    rating_options = covid_by_rating(weekly, ratings, week).select(
        F.lit("rating").alias("menu"),
        F.col("quality_score").cast("string").alias("choice"),
    )
    geocoded = hospitals.filter(all_not_null("latitude", "longitude"))
    location_options = explode_structs(
        geocoded,
        [],
        [build_struct(menu=name, choice=F.col(name)) for name in ("state", "zip")],
    )
    return union_by_name(
        [week_options, union_by_name([rating_options, location_options]).distinct()]
    )


def coverage(
    hospitals: DataFrame, weekly: DataFrame, ratings: DataFrame, week: dt.date
) -> DataFrame:
    """Count the hospitals per state that have the data each report requires. Reports silently exclude the rest."""
    is_selected_week = F.col(WEEK) == F.lit(week)
    reporting_flags = weekly.groupBy(F.col("hospital_id").alias("id")).agg(
        F.bool_or(is_selected_week).alias("reporting"),
        F.bool_or(is_selected_week & all_not_null("beds_covid")).alias(
            "with_covid_beds"
        ),
        F.bool_or(
            is_selected_week & all_not_null("adult_beds", "adult_bed_occupied")
        ).alias("with_occupancy"),
    )
    prior_ratings = ratings.filter(F.col("rating_date") < F.lit(week))
    rated = prior_ratings.groupBy(F.col("hospital_id").alias("id")).agg(
        F.lit(True).alias("rated")
    )
    conditions = {
        "never_reported": F.col("reporting").isNull(),
        "reporting": F.col("reporting"),
        "with_covid_beds": F.col("with_covid_beds"),
        "rated": F.col("rated"),
        "in_occupancy_report": F.col("rated") & F.col("with_occupancy"),
        "on_map": all_not_null("latitude", "longitude"),
    }
    return (
        hospitals.join(reporting_flags, "id", "left")
        .join(rated, "id", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("hospital_count"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        )
    )
