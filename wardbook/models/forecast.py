"""Forecasting models for COVID beds two weeks ahead and ICU strain one week ahead.

Both models train on rows dated before ``cutoff`` and predict for rows on or after it. To prevent
leakage, training labels must also precede the cutoff, and no feature uses data after its row's week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import safe_divide
from wardbook.functions.logic import all_not_null
from wardbook.models.linear import fit_logistic_regression, fit_linear_regression
from wardbook.operators.lookup import join_lookup
from wardbook.operators.series import DAYS_PER_WEEK, date_window
from wardbook.plans.facts import with_hospital
from wardbook.plans.hospital_series import is_strained, one_row_per_week
from wardbook.schemas import WEEK
from wardbook.scratch import materialize

FORECAST_DAYS = 14
LOOKBACK_WEEKS = (1, 2, 3)
# Added to the numerator and denominator of a state's growth ratio to stabilize it at low patient counts.
GROWTH_DAMPING_BEDS = 5.0


def forecast_covid_beds(
    weekly: DataFrame, hospitals: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Forecast each hospital's COVID beds 14 days ahead, alongside the actual reported value.

    Waves grow and decline multiplicatively and are correlated within a state. The model therefore
    predicts the change in log beds from the hospital's recent growth, its deviation from its
    historical mean and the recent growth in its state.
    """
    beds = F.greatest("current_beds", F.lit(0.0))
    log_beds = F.col("level")
    history = (
        one_row_per_week(weekly.filter(all_not_null("beds_covid")), "beds_covid")
        .select(
            "hospital_id",
            WEEK,
            F.col("beds_covid").cast("double").alias("current_beds"),
        )
        .withColumn("level", F.log1p(beds))
        .withColumns(
            {
                "actual_beds": _value_at_day_offset(
                    F.col("current_beds"), FORECAST_DAYS
                ),
                "above_usual": log_beds
                - F.avg(log_beds).over(date_window(WEEK, "hospital_id")),
                **{
                    f"beds_{lag}": _value_at_day_offset(beds, -lag * DAYS_PER_WEEK)
                    for lag in LOOKBACK_WEEKS
                },
            }
        )
    )
    history = materialize(with_hospital(history, hospitals, "state", how="left"))

    def compute_state_growth(lagged_beds: Column) -> Column:
        current_total = F.sum(F.when(lagged_beds.isNotNull(), beds))
        lagged_total = F.sum(lagged_beds)
        return F.log(
            (current_total + GROWTH_DAMPING_BEDS) / (lagged_total + GROWTH_DAMPING_BEDS)
        )

    state_features = {
        f"state_growth_{lag}": compute_state_growth(F.col(f"beds_{lag}"))
        for lag in LOOKBACK_WEEKS
    }
    hospital_features = {
        f"growth_{lag}": log_beds - F.log1p(f"beds_{lag}") for lag in LOOKBACK_WEEKS
    }
    state_df = history.groupBy("state", WEEK).agg(
        *[growth.alias(name) for name, growth in state_features.items()]
    )
    feature_cols = ["above_usual", *hospital_features, *state_features]
    features_df = (
        join_lookup(history, state_df, ["state", WEEK], match_nulls=True)
        .withColumns(hospital_features)
        .fillna(0.0, feature_cols)
    )

    train_df = features_df.filter(
        all_not_null("actual_beds") & _is_label_known_before(cutoff, FORECAST_DAYS)
    )
    log_change = fit_linear_regression(
        train_df,
        feature_cols,
        F.log1p(F.greatest("actual_beds", F.lit(0.0))) - log_beds,
        F.lit(0.0),
    )
    # Cap growth at roughly two orders of magnitude to guard against extreme inputs.
    forecast = F.greatest(
        F.expm1(log_beds + F.least(log_change, F.lit(5.0))), F.lit(0.0)
    )
    return features_df.filter(F.col(WEEK) >= F.lit(cutoff)).select(
        "hospital_id",
        WEEK,
        "current_beds",
        forecast.alias("forecast_beds"),
        "actual_beds",
    )


def predict_icu_strain(weekly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the probability that each ICU is at least 90 percent full next week, alongside the actual outcome.

    Features are current occupancy, mean occupancy over the last month and to date, and the historical strain rate.
    """
    history_window = date_window(WEEK, "hospital_id")
    occupancy = F.col("fullness")
    strained = F.col("strained")
    history_features = {
        "recent_fullness": F.avg(occupancy).over(
            history_window.rangeBetween(-4 * DAYS_PER_WEEK, 0)
        ),
        "usual_fullness": F.avg(occupancy).over(history_window),
        "strained_share": F.avg(strained.cast("double")).over(history_window),
    }
    features_df = materialize(
        one_row_per_week(
            weekly.filter(is_strained().isNotNull()), "icu_beds", "icu_bed_occupied"
        )
        .select(
            "hospital_id",
            WEEK,
            F.least(
                safe_divide(F.col("icu_bed_occupied"), F.col("icu_beds")), F.lit(1.0)
            ).alias("fullness"),
            is_strained().alias("strained"),
        )
        .withColumns(
            {
                "strained_next_week": _value_at_day_offset(strained, DAYS_PER_WEEK),
                **history_features,
            }
        )
    )
    train_df = features_df.filter(
        all_not_null("strained_next_week")
        & _is_label_known_before(cutoff, DAYS_PER_WEEK)
    )
    probability = fit_logistic_regression(
        train_df,
        ["fullness", *history_features],
        F.col("strained_next_week"),
        F.col("strained_share"),
    )
    return features_df.filter(F.col(WEEK) >= F.lit(cutoff)).select(
        "hospital_id", WEEK, probability.alias("probability"), "strained_next_week"
    )


def _value_at_day_offset(value: Column, offset_days: int) -> Column:
    """Return the hospital's value exactly ``offset_days`` days later, or earlier if negative."""
    return F.max(value).over(
        date_window(WEEK, "hospital_id").rangeBetween(offset_days, offset_days)
    )


def _is_label_known_before(cutoff: dt.date, horizon_days: int) -> Column:
    return F.col(WEEK) < F.lit(cutoff - dt.timedelta(days=horizon_days))
