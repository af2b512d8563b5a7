"""Hospital proximity analysis: nearest emergency services, nearby available ICU beds and campus clustering."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import geo
from wardbook.functions.logic import all_not_null, is_true
from wardbook.operators import spatial
from wardbook.operators.components import label_components
from wardbook.operators.lookup import join_lookup

# The map draws a circle of 10 km around each hospital; two circles meet at this distance.
NEIGHBOR_RADIUS_KM = 20.0
TIE_TOLERANCE_KM = 0.000001


def nearest_emergency(hospitals: DataFrame) -> DataFrame:
    """Find the nearest emergency service, at any distance, for each geocoded hospital not known to have one."""
    geocoded = spatial.with_point_code(hospitals)
    has_service = is_true(F.col("emergency_service"))
    without_service = geocoded.filter(~has_service)
    service_points = spatial.aggregate_by_point(
        geocoded.filter(has_service), nearest_id=F.min("id")
    )
    nearest = spatial.find_nearest(
        spatial.aggregate_by_point(without_service),
        service_points,
        "nearest_id",
        TIE_TOLERANCE_KM,
    )
    return join_lookup(without_service, nearest, ["spot"], "left").select(
        F.col("id").alias("hospital_id"), "nearest_id", "distance_km"
    )


def available_icu_beds(
    hospitals: DataFrame, week_beds: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Compute a single week's free ICU beds at each geocoded hospital and at its neighbors within ``radius_km``."""
    free_beds = (
        week_beds.filter(all_not_null("icu_beds", "icu_bed_occupied"))
        .groupBy("hospital_id")
        .agg(
            F.min_by(
                F.greatest(F.col("icu_beds") - F.col("icu_bed_occupied"), F.lit(0)),
                "id",
            ).alias("own_free_beds")
        )
    )
    locations = hospitals.select(
        F.col("id").alias("hospital_id"), "latitude", "longitude"
    )
    geocoded = spatial.with_point_code(locations).join(free_beds, "hospital_id", "left")
    own_free_beds = F.coalesce("own_free_beds", F.lit(0))
    # Summing whole beds and millionths as integers is exact, and many times faster than summing wide decimals.
    contributions = {
        "neighbors": F.lit(1),
        "neighbors_with_room": (own_free_beds >= 1).cast("int"),
        "whole_beds": own_free_beds.cast("long"),
        "millionths": (own_free_beds % 1 * 10**6).cast("long"),
    }
    point_totals = spatial.aggregate_by_point(
        geocoded, **{name: F.sum(value) for name, value in contributions.items()}
    )
    totals_excluding_self = {
        name: F.col(name) - value for name, value in contributions.items()
    }
    return (
        join_lookup(
            geocoded,
            spatial.sum_within_radius(point_totals, radius_km, list(contributions)),
            ["spot"],
        )
        .withColumns(totals_excluding_self)
        .select(
            "hospital_id",
            F.col("own_free_beds").cast("double"),
            "neighbors",
            "neighbors_with_room",
            (F.col("whole_beds") + F.col("millionths") / 10**6).alias(
                "nearby_free_beds"
            ),
        )
    )


def coverage_clusters(
    hospitals: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Cluster geocoded emergency hospitals into connected components, linking those at most ``radius_km`` apart."""
    emergency_hospitals = spatial.with_point_code(hospitals.filter("emergency_service"))
    edges = spatial.build_cell_edges(
        spatial.aggregate_by_point(emergency_hospitals), radius_km
    )
    clusters = label_components(
        emergency_hospitals, "id", geo.morton_cell_code(F.col("spot"), radius_km), edges
    )
    return clusters.toDF("hospital_id", "cluster_id", "cluster_size")


def cluster_campuses(hospitals: DataFrame) -> DataFrame:
    """Cluster hospital ids that are transitively connected by shared addresses or coordinates.

    The graph's nodes are addresses and points, and each hospital is one edge between its address and its point.
    This avoids generating hospital pairs when many hospitals share an address.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    zip_code = F.col("zip")
    street = normalize_address(F.col("address"))
    is_valid_point = all_not_null("latitude", "longitude") & (
        (latitude != 0) | (longitude != 0)
    )
    node_keys = hospitals.select(
        "id",
        F.when(
            (zip_code != "") & (street != ""),
            _build_node_key("address", F.length(zip_code), zip_code, street),
        ).alias("a"),
        F.when(is_valid_point, _build_node_key("point", latitude, longitude)).alias(
            "b"
        ),
    )
    node = F.coalesce("a", "b", _build_node_key("alone", F.col("id")))
    campuses = label_components(
        node_keys, "id", node, node_keys.filter(all_not_null("a", "b")).select("a", "b")
    )
    return campuses.toDF("hospital_id", "campus_id", "campus_size")


def normalize_address(address: Column) -> Column:
    """Lowercase the ASCII letters in an address, then collapse and trim whitespace."""
    lowered = F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, r"[ \t\r\n]+", " "))


def _build_node_key(node_type: str, *parts: Column) -> Column:
    return F.concat_ws(" ", F.lit(node_type), *[part.cast("string") for part in parts])
