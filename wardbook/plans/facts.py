"""Filter weekly facts and join them to hospital attributes and ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.as_of import join_as_of, latest_as_of
from wardbook.operators.lookup import join_lookup
from wardbook.schemas import WEEK


def filter_to_week(weekly: DataFrame, week: dt.date) -> DataFrame:
    return weekly.filter(F.col(WEEK) == F.lit(week))


def filter_through_week(weekly: DataFrame, week: dt.date) -> DataFrame:
    return weekly.filter(F.col(WEEK) <= F.lit(week))


def with_hospital(
    facts: DataFrame, hospitals: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from the hospital table. It keeps no history, so past weeks also get the current values."""
    return join_lookup(
        facts,
        hospitals.select(F.col("id").alias("hospital_id"), *columns),
        ["hospital_id"],
        how,
    )


def with_rating_as_of(
    facts: DataFrame, ratings: DataFrame, as_of_date: dt.date, *, inclusive: bool
) -> DataFrame:
    """Add the ``quality_score`` in effect on ``as_of_date``, dropping hospitals that have none."""
    scores = latest_as_of(
        ratings, "hospital_id", "rating_date", as_of_date, inclusive=inclusive
    )
    return join_lookup(
        facts, scores.select("hospital_id", "quality_score"), ["hospital_id"]
    )


def with_rating_as_of_row_week(
    weekly: DataFrame, ratings: DataFrame, *, inclusive: bool, **options
) -> DataFrame:
    """Add the ``rating_date`` and ``quality_score`` as of each row's week. See :func:`join_as_of`."""
    history = ratings.select("hospital_id", "rating_date", "quality_score")
    return join_as_of(
        weekly,
        history,
        "hospital_id",
        WEEK,
        "rating_date",
        inclusive=inclusive,
        **options,
    )
