"""Forecasting, imputation and comparison models trained on the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import comparison, forecast, imputation
from wardbook.queries.defaults import TRAINING_CUTOFF
from wardbook.sources.folder import Tables


def forecast_covid_beds(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each hospital's COVID beds two weeks ahead."""
    tables = Tables(spark, folder)
    return forecast.forecast_covid_beds(tables.weekly_beds, tables.hospitals, cutoff)


def predict_icu_strain(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that ICU occupancy is at least 90 percent next week."""
    return forecast.predict_icu_strain(Tables(spark, folder).weekly_beds, cutoff)


def estimate_missing_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each hospital's quality rating from its bed utilization and profile."""
    tables = Tables(spark, folder)
    return imputation.estimate_ratings(
        tables.hospitals, tables.weekly_beds, tables.quality_ratings
    )


def impute_occupied_beds(spark: SparkSession, folder: str) -> DataFrame:
    """Impute occupied adult beds where a hospital reported capacity but occupancy is missing."""
    return imputation.impute_occupied_beds(Tables(spark, folder).weekly_beds)


def rating_effect_on_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Regress occupancy on rating for each week, controlling for hospital size."""
    tables = Tables(spark, folder)
    return comparison.rating_effect(tables.weekly_beds, tables.quality_ratings)


def hospital_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster hospitals into five peer groups by size, occupancy and COVID load."""
    return comparison.peer_groups(Tables(spark, folder).weekly_beds)
