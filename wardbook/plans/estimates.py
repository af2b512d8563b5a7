"""Approximate aggregations using mergeable sketches. Each takes one scan, with shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.arithmetic import safe_divide
from wardbook.functions.logic import all_not_null
from wardbook.operators.reshape import union_by_name
from wardbook.plans.cleaning import filter_valid_hospital_weeks
from wardbook.schemas import WEEK

# Keeping the 2**14 smallest hashes gives a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_THRESHOLD = 0.015
# The error of a count is at most about 4 / MAX_TRACKED_IDS of the total row count.
MAX_TRACKED_IDS = 10_000


def approx_hospital_counts(capacity: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting hospitals by state and quarter, by state, by quarter and overall.

    A theta sketch depends only on the set of ids. A HyperLogLog estimate would also vary with
    row order and partitioning, so resubmitted duplicates could change it.
    """
    base_sketches = (
        filter_valid_hospital_weeks(capacity)
        .groupBy(
            cells.text(F.col("state")).alias("state"),
            F.trunc(WEEK, "quarter").alias("quarter_start"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("hospital_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    grains = {
        "state_quarter": ["state", "quarter_start"],
        "state": ["state"],
        "quarter": ["quarter_start"],
        "all": [],
    }
    return union_by_name(
        base_sketches.groupBy(*keys)
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("feed_rows"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
            ).alias("hospital_estimate"),
        )
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )


def occupancy_percentiles(weekly: DataFrame) -> DataFrame:
    """Estimate weekly percentiles of per-hospital adult occupancy, showing the spread that the weighted mean hides."""
    occupancy = safe_divide(F.col("adult_bed_occupied"), F.col("adult_beds"))
    return (
        weekly.filter((F.col("adult_beds") > 0) & all_not_null("adult_bed_occupied"))
        .groupBy(WEEK)
        .agg(
            F.count("*").alias("hospital_count"),
            F.percentile_approx(
                occupancy, list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .select(
            WEEK,
            "hospital_count",
            *[
                F.col("found")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ],
        )
    )


def frequent_submitters(
    capacity: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the ids, valid or not, estimated to account for at least ``min_share`` of the capacity rows."""
    if not 10 / MAX_TRACKED_IDS <= min_share <= 1:
        raise ValueError(f"The share must lie between {10 / MAX_TRACKED_IDS} and 1.")
    # At most 1 / min_share ids can reach the threshold; request twice as many to allow for estimation error.
    top_k = F.call_function(
        "approx_top_k",
        F.col("hospital_pk"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_IDS),
    )
    return (
        capacity.filter(~cells.is_missing(F.col("hospital_pk")))
        .agg(top_k.alias("heaviest"), F.count("*").alias("total_rows"))
        .select(F.inline("heaviest").alias("hospital_pk", "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= F.col("total_rows") * min_share)
    )
