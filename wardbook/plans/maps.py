"""Datasets for the hospital map: points, center coordinates and spatial aggregates.

A hospital is included if both coordinates are non-null. Coordinates are not checked for plausibility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import exact_mean, safe_divide, total
from wardbook.functions.display import emergency_color, emergency_label
from wardbook.functions.logic import all_not_null
from wardbook.operators.geometric_median import geometric_median

COORDINATES = ("latitude", "longitude")
CELLS_PER_DEGREE = (1, 4, 16)
CENTER_TOLERANCE = 0.0009


def filter_map_hospitals(
    hospitals: DataFrame,
    state: str | None = None,
    zip_code: str | None = None,
    emergency_only: bool = False,
) -> DataFrame:
    """Return the hospitals that have coordinates and match all given filters."""
    filtered = hospitals.filter(all_not_null(*COORDINATES))
    for column, value in {
        "state": state,
        "zip": zip_code,
        "emergency_service": emergency_only or None,
    }.items():
        if value is not None:
            filtered = filtered.filter(F.col(column) == value)
    return filtered


def emergency_map(
    hospitals: DataFrame,
    state: str | None = None,
    zip_code: str | None = None,
    emergency_only: bool = False,
) -> DataFrame:
    """Return each map point with its label, its color and the centroid of the filtered points."""
    filtered = filter_map_hospitals(hospitals, state, zip_code, emergency_only)
    has_service = F.col("emergency_service")
    return filtered.withColumn(
        "center", filtered.agg(F.struct(*_centroid_aggregates())).scalar()
    ).select(
        "id",
        "name",
        "state",
        "zip",
        *[F.col(name).cast("double") for name in COORDINATES],
        emergency_label(has_service).alias("emergency_service_text"),
        emergency_color(has_service).alias("color"),
        "center.*",
    )


def centers_by_filter(hospitals: DataFrame) -> DataFrame:
    """Return the hospital count and centroid for every filter combination with matches. Null means unfiltered."""

    def explode_with_wildcard(value: Column, wildcard: Column) -> Column:
        return F.explode(
            F.when(value.isNull(), F.array(wildcard)).otherwise(
                F.array(value, wildcard)
            )
        )

    null_string = F.lit(None).cast("string")
    pre_aggregated = (
        filter_map_hospitals(hospitals)
        .groupBy(
            "state",
            "zip",
            F.when(F.col("emergency_service"), True).alias("emergency_only"),
        )
        .agg(
            F.count("*").alias("hospitals"),
            *[F.sum(name).alias(name) for name in COORDINATES],
        )
    )
    return (
        pre_aggregated.withColumn(
            "state", explode_with_wildcard(F.col("state"), null_string)
        )
        .withColumn("zip", explode_with_wildcard(F.col("zip"), null_string))
        .withColumn(
            "emergency_only",
            explode_with_wildcard(F.col("emergency_only"), F.lit(False)),
        )
        .groupBy("state", "zip", "emergency_only")
        .agg(
            F.sum("hospitals").alias("hospital_count"),
            *[
                safe_divide(F.sum(name), F.sum("hospitals")).alias(f"{name}_avg")
                for name in COORDINATES
            ],
        )
    )


def aggregate_by_grid_cell(
    hospitals: DataFrame,
    week_beds: DataFrame,
    resolutions: Sequence[int] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate hospitals, emergency services and a single week's COVID beds by grid cell at each resolution."""
    covid_beds = week_beds.groupBy(F.col("hospital_id").alias("id")).agg(
        F.sum("beds_covid").alias("beds_covid")
    )
    resolution = F.col("cells_per_degree")
    return (
        filter_map_hospitals(hospitals)
        .join(covid_beds, "id", "left")
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy(
            resolution,
            F.floor(F.col("latitude") * resolution).cast("int").alias("cell_row"),
            F.floor(F.col("longitude") * resolution).cast("int").alias("cell_column"),
        )
        .agg(
            F.count("*").alias("hospital_count"),
            F.count_if("emergency_service").alias("emergency_count"),
            *_centroid_aggregates(),
            total("beds_covid").alias("covid_beds"),
        )
    )


def robust_centers(
    hospitals: DataFrame, tolerance: float = CENTER_TOLERANCE
) -> DataFrame:
    """Each state's geometric median, in degrees, which a few wrong geocodes can't drag away."""
    points = filter_map_hospitals(hospitals).select(
        "state", *[F.col(name).cast("double") for name in COORDINATES]
    )
    medians = geometric_median(points.toDF("group", "x", "y"), tolerance)
    return medians.toDF(
        "state",
        "hospital_count",
        "center_latitude",
        "center_longitude",
        "total_distance",
    )


def _centroid_aggregates() -> list[Column]:
    return [exact_mean(name).alias(f"{name}_avg") for name in COORDINATES]
