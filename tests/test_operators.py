"""Unit tests for the generic DataFrame operators."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, nth_friday, collect_tuples
from wardbook.operators.as_of import join_as_of, latest_as_of
from wardbook.operators.constraints import check_foreign_key, check_rows, check_unique
from wardbook.operators.dedupe import first_per_key, last_per_key
from wardbook.operators.lookup import join_lookup
from wardbook.operators.merge import filter_new_rows, upsert
from wardbook.plans.checks import audit_tables
from wardbook.plans.occupancy import enrich_weekly_beds
from wardbook.sources.folder import Tables

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_first_and_last_per_key_preserve_entire_row_including_nulls(spark):
    rows = [("k", 2, 5, None), ("k", 1, None, "a"), (None, 3, 7, "b")]
    df = spark.createDataFrame(rows, "key string, at int, n int, s string")
    deduplicated_df = first_per_key(df, ["key"], "at", seen=F.count("*"))
    assert_same_rows(deduplicated_df, [("k", 1, None, "a", 2), (None, 3, 7, "b", 1)])
    assert_same_rows(
        last_per_key(df, ["key"], "at"), [("k", 2, 5, None), (None, 3, 7, "b")]
    )


def test_upsert_updates_only_source_columns_including_nulls(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y"), (3, None, "z")],
        "id int, own string, other string",
    )
    source_df = spark.createDataFrame(
        [(1, None), (3, None), (4, "d")], "id int, own string"
    )
    merged_df = upsert(target_df, source_df, ["id"], compare=["own"]).orderBy("id")
    assert collect_tuples(merged_df.drop("outcome")) == [
        (1, None, "x"),
        (2, "b", "y"),
        (3, None, "z"),
        (4, "d", None),
    ]
    assert collect_tuples(merged_df, "outcome") == [
        ("updated",),
        ("unchanged",),
        ("unchanged",),
        ("inserted",),
    ]
    assert collect_tuples(filter_new_rows(source_df, target_df, ["id"])) == [(4, "d")]


@pytest.mark.parametrize(
    ("inclusive", "scores"),
    [(True, [None, 1, 1, 2, 2]), (False, [None, None, 1, 1, 2])],
)
def test_as_of_matches_same_date_only_if_inclusive(spark, inclusive, scores):
    history = [
        ("k", nth_friday(1), 1),
        ("k", nth_friday(3), 2),
        ("k", nth_friday(3), 2),
        ("other", nth_friday(0), 9),
    ]
    history_df = spark.createDataFrame(history, "key string, since date, score int")
    df = spark.createDataFrame(
        [("k", nth_friday(n)) for n in range(5)], "key string, week date"
    )
    joined_df = join_as_of(
        df, history_df, "key", "week", "since", inclusive=inclusive, how="left"
    )
    assert collect_tuples(joined_df.orderBy("week"), "score") == [
        (score,) for score in scores
    ]
    latest_df = latest_as_of(
        history_df, "key", "since", nth_friday(3), inclusive=inclusive
    )
    assert dict(collect_tuples(latest_df, "key", "score")) == {
        "k": scores[3],
        "other": 9,
    }


def test_constraint_checks_count_violations(spark):
    df = spark.createDataFrame([(1, 5), (1, -1), (2, None), (3, 0)], "id int, beds int")
    assert collect_tuples(check_rows(df, {"least": F.col("beds") >= 0})) == [
        ("least", 4, 1, 1)
    ]
    assert collect_tuples(check_unique(df, ["id"], "unique")) == [("unique", 4, 2, 0)]
    assert collect_tuples(
        check_foreign_key(df, "id", spark.range(3, 5), "id", "known")
    ) == [("known", 4, 3, 0)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_salts_skewed_keys_without_broadcast(
    spark, settings, how, match_nulls
):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    join_condition = F.expr(f"r.key {'<=>' if match_nulls else '='} l.key")
    expected = collect_tuples(
        df.alias("r").join(lookup_df.alias("l"), join_condition, how), "r.*", "value"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls), expected
    )

    settings(NO_BROADCASTS)
    salted_df = join_lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert_same_rows(salted_df, expected)
    partition_sizes = [
        count
        for _, count in collect_tuples(
            salted_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < len(expected) / 4


def test_lookup_join_matches_int_and_long_keys(spark):
    df = spark.sql("VALUES (1), (2) AS t(key)")
    lookup_df = spark.sql("VALUES (1L, 'a'), (1e12::LONG, 'b') AS t(key, v)")
    assert (
        collect_tuples(join_lookup(df, lookup_df, ["key"]))
        == collect_tuples(join_lookup(lookup_df, df, ["key"]))
        == [(1, "a")]
    )


def test_aqe_splits_skewed_partition_when_lookup_is_aggregated(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 7, id) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    partition_sizes = collect_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("id") >= F.col("first"))
        )
    )
    assert (
        sum(count for _, count in partition_sizes) == 90_000
        and max(count for _, count in partition_sizes) < 90_000 / 8
    )


def test_mart_joins_fact_table_once_and_audit_scans_fact_tables_twice(
    spark, settings, data_dir
):
    def get_executed_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    tables = Tables(spark, data_dir / "sf0.001")
    mart_plan = get_executed_plan(
        enrich_weekly_beds(tables.weekly_beds, tables.hospitals, tables.quality_ratings)
    )
    plan_above_fact_scan, _ = mart_plan.split("weekly_beds.parquet")
    assert (
        plan_above_fact_scan.count("Join")
        == plan_above_fact_scan.count("Exchange")
        == 1
    )
    audit_plan = get_executed_plan(
        audit_tables(tables.hospitals, tables.weekly_beds, tables.quality_ratings)
    )
    assert (
        audit_plan.count("weekly_beds.parquet")
        == audit_plan.count("quality_ratings.parquet")
        == 2
    )
