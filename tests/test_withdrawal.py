"""A rollback processes only the data affected by the withdrawn files. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    capacity_row,
    day,
    feed_file_row,
    create_df,
    nth_friday,
    rating_row,
    collect_tuples,
    weekly_row,
    write_tables,
)
from wardbook.plans import loads, withdrawal
from wardbook.queries.loads import withdraw_loaded_files
from wardbook.schemas import STORED_TABLES, WEEKLY_BEDS
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import create_working_copy

WRONG_DATE = "2023-02-01"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Tables:
    # The unparsable values and the null and duplicate keys are synthetic.
    capacity_rows = [
        capacity_row(
            1, "000001", "2023-01-06", "10 8 7 6 5 4 3 2", hospital_name="mistaken"
        ),
        capacity_row(1, "000002", "2023-01-06"),
        capacity_row(1, None, "2023-01-06"),
        capacity_row(
            2, "000001", "2023-01-06", "many 8 7 6 5 4 3 2", hospital_name="rejected"
        ),
        *[capacity_row(3, "000001", "2023-01-06", "30 8 7 6 5 4 3 2")] * 2,
        capacity_row(4, "000003", "2023-01-13"),
    ]
    feed_files = [
        feed_file_row(1, "capacity", received_on=WRONG_DATE),
        feed_file_row(5, "rating", "2023-01-01", received_on=WRONG_DATE),
        feed_file_row(6, "rating", "2023-01-01"),
        feed_file_row(7, "capacity", received_on=WRONG_DATE),
    ]
    rating_rows = [rating_row(5, "000001", "1"), rating_row(6, "000001", "4", None)]
    folder = tmp_path_factory.mktemp("inputs")
    write_tables(
        folder,
        capacity_feed=capacity_rows,
        rating_feed=rating_rows,
        feed_files=feed_files,
    )
    existing_rows = [
        weekly_row("000001", nth_friday(0)),
        weekly_row("", nth_friday(1)),
        weekly_row("000001", nth_friday(2)),
    ]
    existing_rows += [
        weekly_row("000001", nth_friday(3), id=9, adult_beds=beds) for beds in (1, 2)
    ]
    weekly_df = create_df(spark, WEEKLY_BEDS, existing_rows).replace(
        "", None, "hospital_id"
    )
    weekly_df = weekly_df.withColumn(
        "collection_week", F.nullif("collection_week", F.lit(nth_friday(2)))
    )
    weekly_df.write.parquet(f"{folder}/weekly_beds.parquet", mode="overwrite")
    return Tables(spark, folder)


def test_rollback_validates_each_feed_once_and_matches_full_table_diff(
    spark, inputs, monkeypatch
):
    warehouse = create_working_copy(inputs, *STORED_TABLES)
    loads.load_feeds(warehouse, inputs.feeds, inputs.feed_files)
    before_dfs = [warehouse.read(spec) for spec in STORED_TABLES]
    withdrawal.roll_back_files(warehouse, inputs, [1, 5, 7])
    full_diffs = map(
        withdrawal.lost_or_changed,
        STORED_TABLES,
        before_dfs,
        map(warehouse.read, STORED_TABLES),
    )

    validated_feeds = []
    original_screen = loads.screen
    monkeypatch.setattr(
        loads,
        "screen",
        lambda feed, *args: validated_feeds.append(feed.name)
        or original_screen(feed, *args),
    )
    result_df = withdraw_loaded_files(spark, inputs.folder, [day(WRONG_DATE)])
    for spec, expected_df in zip(STORED_TABLES, full_diffs):
        assert_same_rows(
            result_df.filter(F.col("table_name") == spec.name).select(
                *expected_df.columns
            ),
            expected_df,
        )
    rolled_back_df = result_df.filter(F.col("fact_date") == day("2023-01-06")).orderBy(
        "hospital_id"
    )
    assert collect_tuples(rolled_back_df, "outcome", "adult_beds") == [
        ("changed", 30),
        ("deleted", None),
    ]
    assert sorted(validated_feeds) == ["capacity", "rating"]


def test_diff_scans_only_rewritten_and_ambiguous_dates(spark, inputs, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = withdraw_loaded_files(spark, inputs.folder, [day(WRONG_DATE)])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "adult_beds" in line
    ]
    assert scans and all(
        f"IN ({nth_friday(1)},{nth_friday(3)},2023-01-06)" in scan for scan in scans
    )


def test_replacement_rows_are_not_computed_for_unaffected_dates(spark, warehouse):
    facts_df = create_df(
        spark,
        WEEKLY_BEDS,
        [weekly_row("000001", nth_friday(week)) for week in range(2)],
    )
    warehouse.table(WEEKLY_BEDS).append(facts_df.withColumn("file_id", F.col("id")))
    file_id = (
        F.when(F.col("collection_week") == nth_friday(0), 3)
        .otherwise(F.raise_error("another date"))
        .cast("long")
    )
    replacements_df = (
        warehouse.read(WEEKLY_BEDS).drop("id").withColumn("file_id", file_id)
    )

    assert warehouse.withdraw_facts(
        WEEKLY_BEDS, F.col("file_id") == 1, replacements_df
    ) == [nth_friday(0)]
    assert sorted(
        collect_tuples(warehouse.table(WEEKLY_BEDS).read(), "id", "file_id")
    ) == [(1, 3), (2, 2)]
    assert (
        warehouse.withdraw_facts(WEEKLY_BEDS, F.col("file_id") == 1, replacements_df)
        == []
    )
