"""Streaming results match batch results regardless of micro-batch boundaries, arrival order and failures."""

from functools import partial, partialmethod

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    capacity_row,
    day,
    feed_file_row,
    create_df,
    rating_row,
    collect_tuples,
    write_tables,
)
from wardbook import cli
from wardbook.plans.loads import load_hospitals
from wardbook.queries.statements import render_statement
from wardbook.schemas import (
    CAPACITY,
    CAPACITY_FEED,
    FEEDS,
    HOSPITALS,
    RATING,
    STORED_TABLES,
    WEEKLY_BEDS,
)
from wardbook.scratch import shared_folder
from wardbook.sources.files import Location
from wardbook.sources.folder import Tables
from wardbook.sources.table import Table
from wardbook.sources.warehouse import create_working_copy
from wardbook.streaming import loads, monitors
from wardbook.streaming.landing import read_landing
from wardbook.streaming.replay import replay


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("landed"), **generate_edge_case_tables(seed=3)
        ),
    )


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a streaming job so its second run crashes just before or after a table commit, then restarts."""

    def inject_crash(
        start_query, table_name: str, crash_points: tuple[str, ...] = ("before",)
    ):
        runs, original_commit = [], Table._commit

        def failing_commit(table, crash_point: str, **changes):
            if crash_point == "after" or not table.path.endswith(table_name):
                original_commit(table, **changes)
            if table.path.endswith(table_name):
                raise ConnectionError("stopped")

        def start_with_crash(*streams):
            runs.append(streams)
            for crash_point in crash_points if len(runs) == 2 else ():
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(
                        Table, "_commit", partialmethod(failing_commit, crash_point)
                    )
                    start_query(*streams).awaitTermination()
            return start_query(*streams)

        return start_with_crash

    return inject_crash


def deliver_out_of_order(landed: Tables, start_query, folder) -> None:
    """Stream the capacity feed in three batches, split by row ID hash so each file's rows arrive out of order."""
    for bucket in range(3):
        landed.capacity_feed.filter(
            F.pmod(F.hash("row_id"), F.lit(3)) == bucket
        ).write.parquet(f"{folder}/{bucket}")
        start_query(read_landing(landed.spark, CAPACITY, folder)).awaitTermination()


@pytest.mark.parametrize("failing", ["weekly_beds", "load_log"])
def test_capacity_load(landed, tmp_path, crashing, failing):
    warehouse = create_working_copy(landed, *STORED_TABLES)
    start_query = partial(
        loads.start_capacity_load, warehouse=warehouse, folder=tmp_path
    )
    replay(landed, [CAPACITY], crashing(start_query, failing))
    assert_matches_sql(
        warehouse.read(WEEKLY_BEDS),
        render_statement("load_capacity_feed"),
        landed.folder,
    )
    assert_matches_sql(
        warehouse.read(HOSPITALS),
        render_statement("upsert_hospital_locations"),
        landed.folder,
    )
    rejected_sql = f"SELECT file_id FROM ({render_statement('rejected_files')}) WHERE feed = 'capacity'"
    assert_matches_sql(
        warehouse.load_log.read().filter("NOT accepted").select("file_id"),
        rejected_sql,
        landed.folder,
    )


def test_current_ratings_include_ratings_committed_before_crash(
    landed, tmp_path, crashing
):
    warehouse = create_working_copy(landed, *STORED_TABLES)
    start_query = partial(
        loads.start_rating_load, deliveries=landed, warehouse=warehouse, folder=tmp_path
    )
    replay(landed, [RATING], crashing(start_query, "current_ratings"))
    assert_matches_sql(
        loads.current_ratings(warehouse).read(),
        render_statement("stream_current_ratings"),
        landed.folder,
    )


def test_hospital_upserts(landed, tmp_path, crashing):
    warehouse = create_working_copy(landed, HOSPITALS)
    start_query = partial(
        loads.start_hospital_upserts,
        deliveries=landed,
        warehouse=warehouse,
        folder=tmp_path,
    )
    replay(landed, FEEDS, crashing(start_query, "load_log"), deliveries=4)
    assert_matches_sql(
        warehouse.read(HOSPITALS),
        render_statement("stream_hospital_upserts"),
        landed.folder,
    )


@pytest.mark.parametrize(
    "empty",
    [{}, {"capacity_feed": []}, {"rating_feed": []}],
    ids=["both", "ratings", "capacity"],
)
def test_hospital_upserts_scan_input_twice_and_match_batch_load(spark, tmp_path, empty):
    # The unparsable values and the null, duplicate and overlapping IDs are synthetic.
    capacity_rows = [
        capacity_row(1, "000001", "2023-01-06", hospital_name="first", row_id=1),
        capacity_row(
            1, "000002", "2023-01-06", hospital_name="same position", row_id=1
        ),
        capacity_row(1, "000001", "2023-01-06", hospital_name="resent"),
        capacity_row(1, None, None),
        capacity_row(2, "000001", "someday", hospital_name="rejected"),
        *[capacity_row(3, "000003", "2023-01-13", row_id=9)] * 2,
    ]
    rating_rows = [
        rating_row(1, "000001", "3"),
        rating_row(2, "000004", "5", None),
        rating_row(4, "000001", "1", "No"),
    ]
    feed_rows = {"capacity_feed": capacity_rows, "rating_feed": rating_rows} | empty
    feed_files = [
        feed_file_row(1, "rating", "2023-01-01"),
        feed_file_row(2, "rating", "2023-02-01"),
        feed_file_row(4, "rating"),
    ]
    existing_hospitals = [
        {"id": "000003", "name": "stored", "type_of_hospital": "stays"}
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables",
            hospitals=existing_hospitals,
            feed_files=feed_files,
            **feed_rows,
        ),
    )
    stream_warehouse = create_working_copy(tables, HOSPITALS)
    batch_warehouse = create_working_copy(tables, HOSPITALS)
    report_df = load_hospitals(batch_warehouse, tables.feeds, tables.feed_files)

    for feed, feed_df in tables.feeds.items():
        feed_df.write.parquet(f"{tmp_path}/{feed.name}")
    streams = [read_landing(spark, feed, tmp_path / feed.name) for feed in FEEDS]
    query = loads.start_hospital_upserts(*streams, tables, stream_warehouse, tmp_path)
    query.awaitTermination()

    assert_same_rows(stream_warehouse.read(HOSPITALS), batch_warehouse.read(HOSPITALS))
    assert_same_rows(
        stream_warehouse.load_log.read().drop("loaded_at"),
        report_df.filter("rows_read > 0"),
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * sum(
        map(len, feed_rows.values())
    )


@pytest.mark.parametrize(
    ("start", "table", "expected"),
    [
        (
            monitors.start_weekly_counts,
            monitors.WEEKLY_COUNTS,
            "stream_records_per_week",
        ),
        (monitors.start_covid_by_state, monitors.STATE_TOTALS, "stream_covid_by_state"),
        (monitors.start_gap_tracking, monitors.GAPS, "stream_reporting_gaps"),
    ],
)
def test_monitors_handle_out_of_order_rows(
    spark, landed, tmp_path, crashing, start, table, expected
):
    extra_kwargs = {"stored": landed} if start is monitors.start_covid_by_state else {}
    deliver_out_of_order(
        landed,
        crashing(partial(start, folder=tmp_path, **extra_kwargs), table),
        tmp_path / "landing",
    )
    assert_matches_sql(
        monitors.read_live_table(spark, tmp_path, table),
        render_statement(expected),
        landed.folder,
    )


@pytest.mark.parametrize("failing", [monitors.QUARANTINE, monitors.VERDICT_COUNTS])
def test_validation_writes_every_row_exactly_once(
    spark, landed, tmp_path, crashing, failing
):
    start_query = partial(monitors.start_validation, folder=tmp_path)
    deliver_out_of_order(landed, crashing(start_query, failing), tmp_path / "landing")
    read_table = partial(monitors.read_live_table, spark, tmp_path)
    assert_matches_sql(
        read_table(monitors.VERDICT_COUNTS),
        render_statement("stream_feed_validation"),
        landed.folder,
    )
    valid_df = read_table(monitors.USABLE_ROWS)
    input_df = landed.capacity_feed
    assert_same_rows(
        read_table(monitors.QUARANTINE).drop("verdict"),
        input_df.join(valid_df, "row_id", "left_anti"),
    )
    assert (
        valid_df.count() + read_table(monitors.QUARANTINE).count() == input_df.count()
    )
    assert dict(valid_df.dtypes)["collection_week"] == "date"


def test_validation_rereads_single_task_output_in_bounded_partitions(
    spark, landed, settings, tmp_path
):
    landed.capacity_feed.coalesce(1).write.parquet(f"{tmp_path}/landing/first")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.files.maxRecordsPerFile": "50",
        }
    )
    scratch_root = Location(spark, shared_folder(spark))
    entries_before = scratch_root.names()
    partition_sizes = []
    original_append = Table.append

    def count_and_append(table, df, step):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_append(table, df, step)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", count_and_append)
        monitors.start_validation(
            read_landing(spark, CAPACITY, tmp_path / "landing"), tmp_path
        ).awaitTermination()
    assert sum(partition_sizes) == landed.capacity_feed.count() > 100
    assert max(partition_sizes) <= 50 and scratch_root.names() == entries_before


def test_running_stream_loads_files_moved_into_landing_folder(spark, landed, tmp_path):
    warehouse = create_working_copy(landed, HOSPITALS, WEEKLY_BEDS)
    landing_path = tmp_path / "landing"
    landing_path.mkdir()
    query = loads.start_capacity_load(
        read_landing(spark, CAPACITY, landing_path),
        warehouse,
        tmp_path,
        every="1 second",
    )
    try:
        for name, file_filter in {
            "first": "file_id < 6",
            "second": "file_id >= 6",
        }.items():
            landed.capacity_feed.filter(file_filter).repartition(3).write.parquet(
                str(tmp_path / name)
            )
            (tmp_path / name).rename(landing_path / name)
            query.processAllAvailable()
        query.processAllAvailable()  # The previous call may have used a file listing taken before the move.
    finally:
        query.stop()
    assert_matches_sql(
        warehouse.read(WEEKLY_BEDS),
        render_statement("load_capacity_feed"),
        landed.folder,
    )


def test_late_arriving_hospital_is_counted_in_all_reported_weeks(
    spark, warehouse, tmp_path
):
    def process_batch(name: str, *reports: tuple[str, str]) -> list[tuple]:
        batch_df = create_df(
            spark, CAPACITY_FEED, [capacity_row(1, *report) for report in reports]
        )
        batch_df.write.parquet(f"{tmp_path}/landing/{name}")
        monitors.start_covid_by_state(
            stream_df, warehouse_tables, tmp_path
        ).awaitTermination()
        totals_df = monitors.read_live_table(spark, tmp_path, monitors.STATE_TOTALS)
        return collect_tuples(
            totals_df.orderBy("collection_week"), "collection_week", "hospital_count"
        )

    (tmp_path / "landing").mkdir()
    stream_df = read_landing(spark, CAPACITY, tmp_path / "landing")
    warehouse_tables = Tables(spark, warehouse.path)
    warehouse.upsert_hospitals(
        create_df(spark, HOSPITALS, [{"id": "000001", "state": "AL"}])
    )
    assert process_batch(
        "first", ("000001", "2023-01-06"), ("000002", "2023-01-06")
    ) == [(day("2023-01-06"), 1)]
    warehouse.upsert_hospitals(
        create_df(spark, HOSPITALS, [{"id": "000002", "state": "AL"}])
    )
    assert process_batch("second", ("000002", "2023-01-13")) == [
        (day("2023-01-06"), 2),
        (day("2023-01-13"), 1),
    ]


def test_backlog_is_validated_in_batches_and_can_be_compacted(spark, landed, tmp_path):
    landed.capacity_feed.repartition(3).write.parquet(f"{tmp_path}/landing/backlog")
    monitors.start_validation(
        read_landing(spark, CAPACITY, tmp_path / "landing", 1), tmp_path
    ).awaitTermination()
    valid_table = Table(spark, tmp_path / monitors.USABLE_ROWS)
    assert (
        len(valid_table.version.folders) == 3
        and len(monitors.compact_validation(spark, tmp_path)) == 8
    )
    compacted_table = Table(spark, valid_table.path)
    assert (
        len(compacted_table.version.folders) == 1
        and compacted_table.version.steps == valid_table.version.steps
    )
    assert_same_rows(compacted_table.read(), valid_table.read())


def test_micro_batches_clean_up_scratch_folders(spark, landed, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = create_working_copy(landed, HOSPITALS, WEEKLY_BEDS)
    scratch_root = Location(spark, shared_folder(spark))
    entries_before = scratch_root.names()
    replay(
        landed,
        [CAPACITY],
        partial(loads.start_capacity_load, warehouse=warehouse, folder=tmp_path),
    )
    assert scratch_root.names() == entries_before


def test_state_store_uses_session_shuffle_partitions(spark, landed, settings, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    settings({"spark.sql.shuffle.partitions": str(num_partitions)})
    landed.capacity_feed.write.parquet(f"{tmp_path}/landing/first")
    query = monitors.start_weekly_counts(
        read_landing(spark, CAPACITY, tmp_path / "landing"), tmp_path
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == num_partitions


def test_stream_runs_from_cli(spark, landed, tmp_path):
    landed.capacity_feed.write.parquet(f"{tmp_path}/landing/first")
    assert (
        cli.main(
            [
                "stream",
                "weekly-counts",
                f"{tmp_path}/job",
                "--capacity",
                f"{tmp_path}/landing",
            ]
        )
        == 0
    )
    counts_df = monitors.read_live_table(
        spark, tmp_path / "job", monitors.WEEKLY_COUNTS
    )
    assert_matches_sql(
        counts_df, render_statement("stream_records_per_week"), landed.folder
    )
