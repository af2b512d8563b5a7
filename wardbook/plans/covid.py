"""State-level COVID trends, wave peaks and hospital rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import safe_divide, total
from wardbook.functions.logic import all_not_null
from wardbook.operators.series import DAYS_PER_WEEK, date_window
from wardbook.plans.facts import with_hospital
from wardbook.schemas import WEEK

PEAK_WINDOW_DAYS = 56
TOP_N_HOSPITALS = 10


def state_trend(weekly: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return weekly COVID beds per state, with a four-week moving average and the week-over-week change.

    The change covers only hospitals that reported in both weeks, so a missing report doesn't look like a decline.
    """
    beds, prev_beds = F.col("beds"), F.col("earlier")
    prev_week_window = date_window(WEEK, "hospital_id").rangeBetween(
        -DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    hospital_weeks = (
        weekly.filter(all_not_null("beds_covid"))
        .groupBy("hospital_id", WEEK)
        .agg(F.sum("beds_covid").alias("beds"))
        .withColumn("earlier", F.max(beds).over(prev_week_window))
    )
    rolling_window = date_window(WEEK, "state").rangeBetween(1 - 4 * DAYS_PER_WEEK, 0)
    return (
        with_hospital(hospital_weeks, hospitals, "state")
        .groupBy("state", WEEK)
        .agg(
            F.sum(beds).alias("beds"),
            F.count(prev_beds).alias("matched_hospitals"),
            total(beds - prev_beds).alias("matched_change"),
        )
        .select(
            "state",
            WEEK,
            beds.cast("double").alias("covid_beds"),
            safe_divide(
                F.sum(beds).over(rolling_window), F.count(beds).over(rolling_window)
            ).alias("four_week_avg"),
            "matched_hospitals",
            "matched_change",
        )
    )


def wave_peaks(
    weekly: DataFrame, hospitals: DataFrame, window_days: int = PEAK_WINDOW_DAYS
) -> DataFrame:
    """Return the weeks when a state's COVID beds peak within ``window_days`` either side. Ties go to the earliest."""
    beds = F.col("beds")
    state_window = date_window(WEEK, "state")
    lookback_max = F.max(beds).over(state_window.rangeBetween(-window_days, -1))
    lookahead_max = F.max(beds).over(state_window.rangeBetween(0, window_days))
    return (
        with_hospital(weekly.filter(all_not_null("beds_covid")), hospitals, "state")
        .groupBy("state", WEEK)
        .agg(F.sum("beds_covid").alias("beds"))
        .withColumn(
            "is_peak",
            (beds > F.greatest(lookback_max, F.lit(0))) & (beds == lookahead_max),
        )
        .filter("is_peak")
        .select(
            "state",
            F.col(WEEK).alias("peak_week"),
            F.row_number().over(state_window).alias("wave"),
            beds.cast("double").alias("covid_beds"),
        )
    )


def top_hospitals(
    weekly: DataFrame, hospitals: DataFrame, top_n: int = TOP_N_HOSPITALS
) -> DataFrame:
    """Return the ``top_n`` hospitals by COVID beds per state and week, with their share of the state total."""
    covid_rows = with_hospital(
        weekly.filter(F.col("beds_covid") > 0), hospitals, "state"
    )
    # Spark also applies the rank limit within each task, so a large state shuffles at most
    # top_n rows per week and task.
    rank_window = Window.partitionBy(WEEK, "state").orderBy(
        F.desc("beds_covid"), "hospital_id"
    )
    top_ranked = covid_rows.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    totals = (
        covid_rows.groupBy(WEEK, "state")
        .agg(F.sum("beds_covid"))
        .toDF("total_week", "total_state", "state_beds")
    )
    join_condition = (F.col(WEEK) == F.col("total_week")) & F.col("state").eqNullSafe(
        F.col("total_state")
    )
    return with_hospital(
        top_ranked.join(totals, join_condition), hospitals, "name"
    ).select(
        WEEK,
        "state",
        "place",
        "hospital_id",
        "name",
        "beds_covid",
        safe_divide(F.col("beds_covid"), F.col("state_beds")).alias("state_share"),
    )
