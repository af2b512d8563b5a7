"""Test sketch estimates against exact results, using inputs large enough to force approximation."""

import math

import numpy as np
from pyspark.sql import functions as F

from tests.support import collect_tuples
from wardbook.plans import estimates
from wardbook.plans.cleaning import filter_valid_hospital_weeks


def test_distinct_hospital_counts_are_within_five_percent_and_ignore_duplicates(spark):
    df = spark.range(400_000).selectExpr(
        "lpad(pmod(hash(id), 300000), 6, '0') AS hospital_pk",
        "CASE WHEN id < 40 THEN 'NA' WHEN id < 900 THEN 'VT' ELSE 'TX' END AS state",
        "if(id % 3 = 0, '3/31/2023', '2023-04-01') AS collection_week",
    )
    group_keys = [
        F.nullif("state", F.lit("NA")).alias("state"),
        F.trunc("collection_week", "quarter").alias("quarter"),
    ]
    grain = F.lit(["state_quarter", "state", "quarter", "all"])[
        F.grouping_id().cast("int")
    ]
    cube = (
        filter_valid_hospital_weeks(df)
        .select("hospital_id", *group_keys)
        .cube("state", "quarter")
    )
    count_rows = collect_tuples(
        cube.agg(grain, F.count("*"), F.count_distinct("hospital_id"))
    )
    exact_counts = {
        (grain_name, state, quarter): counts
        for state, quarter, grain_name, *counts in count_rows
    }

    approx_counts = {
        row[:3]: row[3:] for row in collect_tuples(estimates.approx_hospital_counts(df))
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key, (count, distinct) in exact_counts.items():
        assert (
            approx_counts[key][0] == count
            and abs(approx_counts[key][1] - distinct) <= 0.05 * distinct
        )

    for duplicated_df in (df.union(df).repartition(5), df.union(df).coalesce(1)):
        actual = {
            row[:3]: row[4]
            for row in collect_tuples(estimates.approx_hospital_counts(duplicated_df))
        }
        assert actual == {key: estimate for key, (_, estimate) in approx_counts.items()}


def test_percentile_rank_error_is_within_half_a_percent(spark):
    df = spark.range(60_000).selectExpr(
        "date_add(DATE '2022-01-07', if(id < 3, 7, 0)) AS collection_week",
        "cast(if(id % 50 = 49, 0, 1000) AS decimal(18, 6)) AS adult_beds",
        "cast(nullif(pmod(hash(id), 100000), 7) / 100 AS decimal(18, 6)) AS adult_bed_occupied",
    )
    valid_pdf = (
        df.where("adult_beds > 0 AND adult_bed_occupied IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    for week, count, *percentiles in collect_tuples(
        estimates.occupancy_percentiles(df)
    ):
        sorted_occupancy = (
            np.sort(
                valid_pdf.adult_bed_occupied[valid_pdf.collection_week == week].astype(
                    float
                )
            )
            / 1000
        )
        assert count == len(sorted_occupancy)
        for quantile, estimate in zip(estimates.PERCENTILES.values(), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_occupancy[min_rank - 1]
                <= estimate
                <= sorted_occupancy[max_rank - 1]
            )


def test_frequent_submitters_finds_heavy_hitters_among_rare_ids(spark):
    df = spark.range(210_000).selectExpr(
        """CASE WHEN id % 210 < 66 THEN '000001' WHEN id % 210 < 70 THEN ' 000001' WHEN id % 210 < 71 THEN '000002'
           WHEN id % 210 < 81 THEN 'NA' ELSE concat('rare', id) END AS hospital_pk"""
    )
    actual = {
        row.hospital_pk: row for row in estimates.frequent_submitters(df).collect()
    }
    assert actual.keys() == {"000001", " 000001"}
    for hospital_pk, count in {"000001": 66_000, " 000001": 4_000}.items():
        assert (
            actual[hospital_pk].total_rows == 200_000
            and abs(actual[hospital_pk].row_estimate - count) <= 200
        )
