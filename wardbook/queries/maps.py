"""Hospital map and proximity queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans import maps, proximity
from wardbook.plans.facts import filter_to_week
from wardbook.queries.defaults import SELECTED_STATE, SELECTED_WEEK
from wardbook.sources.folder import Tables


def emergency_map(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    zip_code: str | None = None,
    emergency_only: bool = False,
) -> DataFrame:
    """List the hospitals on the map with their emergency label and color, and the map's center."""
    return maps.emergency_map(
        Tables(spark, folder).hospitals, state, zip_code, emergency_only
    )


def emergency_map_filtered(
    spark: SparkSession,
    folder: str,
    state: str | None = SELECTED_STATE,
    zip_code: str | None = None,
    emergency_only: bool = True,
) -> DataFrame:
    """Return the map filtered to one state's emergency hospitals and centered on them."""
    return emergency_map(spark, folder, state, zip_code, emergency_only)


def map_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the hospital count and map center for every combination of filters."""
    return maps.centers_by_filter(Tables(spark, folder).hospitals)


def map_grid_cells(
    spark: SparkSession, folder: str, week: dt.date = SELECTED_WEEK
) -> DataFrame:
    """Aggregate hospitals and COVID beds by grid cell at three resolutions."""
    tables = Tables(spark, folder)
    return maps.aggregate_by_grid_cell(
        tables.hospitals, filter_to_week(tables.weekly_beds, week)
    )


def robust_map_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Find a center for each state that wrong geocodes can't drag away."""
    return maps.robust_centers(Tables(spark, folder).hospitals)


def nearest_emergency_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest emergency hospital for each hospital without emergency services."""
    return proximity.nearest_emergency(Tables(spark, folder).hospitals)


def spare_icu_beds_nearby(
    spark: SparkSession,
    folder: str,
    week: dt.date = SELECTED_WEEK,
    km: float = proximity.NEIGHBOR_RADIUS_KM,
) -> DataFrame:
    """Count the available ICU beds within the given radius of each hospital."""
    tables = Tables(spark, folder)
    return proximity.available_icu_beds(
        tables.hospitals, filter_to_week(tables.weekly_beds, week), km
    )


def emergency_coverage_clusters(
    spark: SparkSession, folder: str, km: float = proximity.NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Cluster emergency hospitals into connected coverage areas."""
    return proximity.coverage_clusters(Tables(spark, folder).hospitals, km)


def link_duplicate_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Group the hospital ids that belong to the same campus."""
    return proximity.cluster_campuses(Tables(spark, folder).hospitals)
