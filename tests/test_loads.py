"""Test load invariants: idempotency, incremental loading, independence of feed order and failure recovery."""

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    capacity_row,
    create_df,
    collect_tuples,
    weekly_row,
    write_tables,
)
from wardbook.functions.ids import ID_BLOCK_SIZE
from wardbook.plans import checks, cleaning, loads
from wardbook.schemas import (
    CAPACITY,
    CAPACITY_FEED,
    HOSPITALS,
    MEASURES,
    RATING,
    STORED_TABLES,
    WEEKLY_BEDS,
)
from wardbook.sources.folder import Tables
from wardbook.sources.table import Table
from wardbook.sources.warehouse import Warehouse, create_working_copy


def collect_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        spec.name: sorted(collect_tuples(warehouse.read(spec)))
        for spec in STORED_TABLES
    }


def broken_rules(warehouse: Warehouse) -> list:
    return (
        checks.audit_tables(*map(warehouse.read, STORED_TABLES))
        .filter("violations > 0")
        .collect()
    )


def load_rows(warehouse: Warehouse, *rows: dict, **options) -> loads.LoadResult:
    return loads.load_feed(
        warehouse,
        CAPACITY,
        create_df(warehouse.spark, CAPACITY_FEED, list(rows)),
        **options,
    )


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("landed"), **generate_edge_case_tables(seed=2)
        ),
    )


@pytest.fixture(scope="module")
def loaded(spark, landed, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    loads.backfill(warehouse, landed)
    return warehouse


def test_loaded_tables_satisfy_all_constraints(loaded):
    assert all(collect_tables(loaded).values())
    assert broken_rules(loaded) == []


def test_load_is_idempotent(loaded, landed):
    before = collect_tables(loaded)
    report_df = loads.backfill(loaded, landed)
    assert collect_tables(loaded) == before
    assert report_df.filter("facts_inserted > 0").isEmpty()


@pytest.mark.parametrize(
    "failing", ["hospitals", "weekly_beds", "quality_ratings", "load_log"]
)
def test_retry_completes_load_after_commit_failure(
    warehouse, landed, loaded, monkeypatch, failing
):
    original_commit = Table._commit

    def fail_before_commit(table, **changes):
        if table.path.endswith(failing):
            raise ConnectionError("stopped")
        original_commit(table, **changes)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_commit", fail_before_commit)
        loads.backfill(warehouse, landed)
    assert not collect_tables(warehouse).get(failing)
    assert broken_rules(warehouse) == []

    loads.backfill(Warehouse(warehouse.spark, warehouse.path), landed)
    assert collect_tables(warehouse) == collect_tables(loaded)


def test_load_can_be_stopped_before_writing_fact_tables(warehouse, landed, loaded):
    with pytest.raises(loads.LoadStopped):
        loads.load_feeds(
            warehouse, landed.feeds, landed.feed_files, should_stop=lambda: True
        )
    assert collect_tables(warehouse) == collect_tables(loaded) | {
        "weekly_beds": [],
        "quality_ratings": [],
    }


def test_concurrent_feed_loads_do_not_lose_updates(
    warehouse, landed, loaded, monkeypatch
):
    original_commit = Table._commit

    def load_ratings_before_commit(table, **changes):
        monkeypatch.undo()
        loads.load_feed(warehouse, RATING, landed.rating_feed, landed.feed_files)
        original_commit(table, **changes)

    monkeypatch.setattr(Table, "_commit", load_ratings_before_commit)
    loads.load_feed(warehouse, CAPACITY, landed.capacity_feed)
    assert collect_tables(warehouse) == collect_tables(loaded)


@pytest.mark.parametrize(
    "fault",
    [
        {"week": "soon"},
        {"measures": "9 8 7 six 5 4 3 2"},
        {"point": "POINT (-80.0 100.5)"},
    ],
    ids=str,
)
def test_file_is_rejected_if_any_retained_row_is_malformed(warehouse, fault):
    malformed_row = capacity_row(
        **{"file_id": 1, "hospital": "000002", "week": "2023-01-06", **fault}
    )
    result = load_rows(
        warehouse, capacity_row(1, "000001", "2023-01-06"), malformed_row
    )
    assert collect_tuples(result.rejected_files, "file_id", "rejection") == [
        (1, "unreadable_cell")
    ]
    assert not any(collect_tables(warehouse).values())


def test_generated_ids_do_not_collide_with_existing_ids(spark, tmp_path):
    existing_ids = [120230106, ID_BLOCK_SIZE + 120230113]
    existing_rows = [
        weekly_row("000009", f"2022-01-0{n}", id=row_id)
        for n, row_id in enumerate(existing_ids, 1)
    ]
    warehouse = create_working_copy(
        Tables(spark, write_tables(tmp_path, weekly_beds=existing_rows)),
        HOSPITALS,
        WEEKLY_BEDS,
    )
    load_rows(warehouse, capacity_row(1, "000001", "2023-01-06"))
    load_rows(warehouse, capacity_row(2, "000001", "2023-01-13"))
    assert len(set(collect_tuples(warehouse.read(WEEKLY_BEDS), "id"))) == 4


def test_corrections_update_rows_in_place_and_are_idempotent(spark, tmp_path):
    existing_rows = [
        weekly_row("000001", "2023-01-06"),
        weekly_row("000002", "2023-01-06"),
    ]
    existing_rows += [weekly_row("000001", "2022-12-30")]
    warehouse = create_working_copy(
        Tables(spark, write_tables(tmp_path, weekly_beds=existing_rows)), *STORED_TABLES
    )
    rows = capacity_row(1, "000001", "2023-01-06"), capacity_row(
        1, "000003", "2023-01-06"
    )

    assert collect_tuples(
        load_rows(warehouse, *rows, corrections=True).report,
        "facts_inserted",
        "facts_updated",
    ) == [(1, 1)]
    merged = collect_tables(warehouse)
    adult_beds = dict(collect_tuples(warehouse.read(WEEKLY_BEDS), "id", "adult_beds"))
    assert adult_beds == {1: 9, 2: None, 3: None, ID_BLOCK_SIZE + 320230106: 9}
    assert collect_tuples(
        load_rows(warehouse, *rows, corrections=True).report,
        "facts_inserted",
        "facts_updated",
    ) == [(0, 0)]
    assert collect_tables(warehouse) == merged


def test_every_week_option_loads_all_distinct_weeks_in_file(warehouse):
    names_by_week = {
        "2023-01-13": "first",
        "1/13/2023": "second",
        "2023-01-06": "third",
    }
    rows = [
        capacity_row(1, "000001", week, hospital_name=name)
        for week, name in names_by_week.items()
    ]
    for expected_inserts in (2, 0):
        report_df = load_rows(warehouse, *rows, every_week=True).report
        assert collect_tuples(report_df, "hospitals_affected", "facts_inserted") == [
            (1, expected_inserts)
        ]
    assert collect_tuples(warehouse.read(HOSPITALS), "name") == [("first",)]


def test_create_preserves_existing_rows_unless_replace_is_set(landed):
    warehouse = create_working_copy(landed, *STORED_TABLES)
    before = collect_tables(warehouse)
    warehouse.create()
    assert collect_tables(warehouse) == before
    warehouse.create(replace=True)
    assert not any(collect_tables(warehouse).values())
    assert collect_tables(create_working_copy(landed, *STORED_TABLES)) == before


def test_repair_measures_is_idempotent(landed):
    first_pass_df = cleaning.repair_measures(
        cleaning.with_measures(landed.capacity_feed)
    ).select("row_id", *MEASURES)
    second_pass_df = cleaning.repair_measures(first_pass_df)
    assert_same_rows(second_pass_df.drop("repairs"), first_pass_df)
    assert second_pass_df.filter(F.size("repairs") > 0).isEmpty()


def test_rating_load_requires_date_and_path(warehouse):
    for date, path in (("", "ratings.csv"), ("2023-01-01", None)):
        with pytest.raises(ValueError, match="both"):
            loads.load_rating_file(warehouse, date, path)
