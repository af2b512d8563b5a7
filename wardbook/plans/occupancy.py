"""Bed occupancy across all weeks, aggregated by rating, area and hospital profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import safe_divide, ratio_of_sums, total
from wardbook.functions.display import emergency_label
from wardbook.functions.logic import all_not_null
from wardbook.operators.reshape import explode_structs, build_struct
from wardbook.operators.series import date_window
from wardbook.plans.facts import with_hospital, with_rating_as_of_row_week
from wardbook.schemas import PROFILE_COLUMNS, WEEK


def enrich_weekly_beds(
    weekly: DataFrame, hospitals: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Enrich each weekly row with hospital location and profile, the rating as of that week, and occupancy rates."""
    attributes = ["state", "fips", *PROFILE_COLUMNS]
    hospital_dim = hospitals.select(F.col("id").alias("hospital_id"), *attributes)
    return with_rating_as_of_row_week(
        weekly, ratings, inclusive=True, how="left", constants=hospital_dim
    ).select(
        "hospital_id",
        WEEK,
        *attributes,
        "quality_score",
        "rating_date",
        "adult_beds",
        "beds_covid",
        safe_divide(F.col("adult_bed_occupied"), F.col("adult_beds")).alias(
            "adult_fraction"
        ),
        safe_divide(F.col("pediatric_bed_occupied"), F.col("pediatric_beds")).alias(
            "pediatric_fraction"
        ),
        safe_divide(F.col("icu_bed_occupied"), F.col("icu_beds")).alias(
            "icu_bed_fraction"
        ),
    )


def aggregate_by_rating_and_week(weekly: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the occupancy-by-rating report for all weeks."""
    complete_rows = weekly.filter(all_not_null("adult_beds", "adult_bed_occupied"))
    return (
        with_rating_as_of_row_week(complete_rows, ratings, inclusive=False)
        .groupBy(WEEK, "quality_score")
        .agg(
            F.count("*").alias("hospital_count"),
            ratio_of_sums("adult_bed_occupied", "adult_beds").alias("bed_fraction"),
        )
    )


def aggregate_by_area(weekly: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Aggregate weekly bed counts and occupancy at county, state and national level.

    State and national totals are rolled up from the counties, so the weekly rows are aggregated only once.
    """
    measures = ["adult_beds", "icu_beds", "beds_covid"]
    is_complete = all_not_null("adult_beds", "adult_bed_occupied")
    counties = (
        with_hospital(weekly, hospitals, "state", "fips")
        .groupBy(WEEK, "state", "fips")
        .agg(
            F.count("*").alias("hospital_count"),
            *[F.sum(name).alias(name) for name in measures],
            F.sum(F.when(is_complete, F.col("adult_bed_occupied"))).alias("occupied"),
            F.sum(F.when(is_complete, F.col("adult_beds"))).alias("available"),
        )
    )
    level = (
        F.when(F.grouping("state") == 1, "nation")
        .when(F.grouping("fips") == 1, "state")
        .otherwise("county")
    )
    areas = counties.groupingSets(
        [[WEEK, "state", "fips"], [WEEK, "state"], [WEEK]], WEEK, "state", "fips"
    ).agg(
        level.alias("area_level"),
        F.sum("hospital_count").alias("hospital_count"),
        *[total(name).alias(name) for name in measures],
        ratio_of_sums("occupied", "available").alias("bed_fraction"),
    )
    return areas.select(
        WEEK, "area_level", "state", "fips", "hospital_count", *measures, "bed_fraction"
    )


def aggregate_by_profile(weekly: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute yearly adult occupancy by hospital type, by ownership and by emergency service."""
    hospital_years = (
        weekly.filter(all_not_null("adult_beds", "adult_bed_occupied"))
        .groupBy("hospital_id", F.year(WEEK).alias("report_year"))
        .agg(
            F.count("*").alias("weeks"),
            F.sum("adult_bed_occupied").alias("occupied"),
            F.sum("adult_beds").alias("available"),
        )
    )
    categories = {name: F.col(name) for name in PROFILE_COLUMNS}
    categories["emergency_service"] = emergency_label(F.col("emergency_service"))
    return (
        explode_structs(
            with_hospital(hospital_years, hospitals, *PROFILE_COLUMNS),
            hospital_years.columns,
            [
                build_struct(attribute=name, category=category)
                for name, category in categories.items()
            ],
        )
        .groupBy("report_year", "attribute", "category")
        .agg(
            F.count("*").alias("hospital_count"),
            F.sum("weeks").alias("hospital_weeks"),
            ratio_of_sums("occupied", "available").alias("bed_fraction"),
        )
    )


def rating_transitions(ratings: DataFrame) -> DataFrame:
    """Count hospitals per score transition and rating date. ``from_score`` is null for a hospital's first rating."""
    from_score_window = Window.partitionBy("rating_date", "from_score")
    prior_ratings_window = date_window("rating_date", "hospital_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ratings.groupBy(
            "hospital_id", "rating_date", F.col("quality_score").alias("to_score")
        )
        .count()
        .withColumn("from_score", F.last("to_score").over(prior_ratings_window))
        .groupBy("rating_date", "from_score", "to_score")
        .agg(F.sum("count").alias("hospital_count"))
        .withColumn(
            "share",
            safe_divide(
                F.col("hospital_count"), F.sum("hospital_count").over(from_score_window)
            ),
        )
    )
