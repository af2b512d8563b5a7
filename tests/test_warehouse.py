"""Tests for warehouse writes, constraint enforcement and file rollback. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    capacity_row,
    create_df,
    nth_friday,
    stored_rating_row,
    collect_tuples,
    weekly_row,
    write_tables,
)
from wardbook import cli
from wardbook.plans import loads
from wardbook.schemas import (
    CAPACITY,
    CAPACITY_FEED,
    HOSPITALS,
    QUALITY_RATINGS,
    STORED_TABLES,
    WEEKLY_BEDS,
)
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import ConstraintError, Warehouse, create_working_copy
from wardbook.streaming.loads import current_ratings


def make_hospital_tables(spark, hospital_id: str) -> dict:
    return {
        "hospitals": create_df(spark, HOSPITALS, [{"id": hospital_id}]),
        "weekly_beds": create_df(
            spark, WEEKLY_BEDS, [weekly_row(hospital_id, nth_friday(0))]
        ),
        "quality_ratings": create_df(
            spark, QUALITY_RATINGS, [stored_rating_row(hospital_id, nth_friday(0), 3)]
        ),
    }


def read_hospital_ids(reader: Warehouse | Tables) -> list[str]:
    return [
        hospital_id
        for spec in STORED_TABLES
        for (hospital_id,) in collect_tuples(reader.read(spec), spec.key[0])
    ]


def test_any_constraint_violation_rejects_entire_append(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, enforce=True)
    warehouse.fill(make_hospital_tables(spark, "old"))
    cases = [
        (
            weekly_row(
                "new", nth_friday(0), adult_beds=1, adult_bed_occupied=1, beds_covid=5
            ),
            [],
        ),
        (weekly_row("old", nth_friday(1)), []),
        (weekly_row("old", nth_friday(0)), ["key_unique"]),
        (weekly_row("old", nth_friday(2)), ["key_unique"]),
        (
            weekly_row("old", nth_friday(2), icu_covid=-1),
            ["icu_covid_min", "key_unique"],
        ),
        (
            weekly_row("nobody", nth_friday(3), icu_beds=1, icu_bed_occupied=2),
            ["hospital_exists", "icu_bed_occupied_max"],
        ),
        (weekly_row("", nth_friday(4)), ["required_present"]),
        (weekly_row("", nth_friday(4)), ["required_present"]),
    ]
    weekly_df = create_df(
        spark, WEEKLY_BEDS, [row for row, _ in cases]
    ).withColumnRenamed("id", "row_id")
    weekly_df = weekly_df.replace("", None, "hospital_id")
    hospitals_df = create_df(spark, HOSPITALS, [{"id": "new"}])

    with pytest.raises(ConstraintError) as exc_info:
        warehouse.append({"hospitals": hospitals_df, "weekly_beds": weekly_df})
    violations = dict(
        collect_tuples(
            exc_info.value.offenders["weekly_beds"], "row_id", "broken_rules"
        )
    )
    assert violations == {
        row_id: rules for row_id, (_, rules) in enumerate(cases, 1) if rules
    }
    assert read_hospital_ids(warehouse) == ["old"] * 3

    warehouse.append(
        {"hospitals": hospitals_df, "weekly_beds": weekly_df.filter("row_id = 1")}
    )
    warehouse.append({"weekly_beds": weekly_df.filter("row_id = 2")})
    assert len(set(collect_tuples(warehouse.read(WEEKLY_BEDS), "id"))) == 3


def test_fill_and_adopt_reject_orphan_rows_when_constraints_are_enforced(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", enforce=True)
    with pytest.raises(ConstraintError) as exc_info:
        warehouse.fill(
            make_hospital_tables(spark, "a")
            | {"hospitals": create_df(spark, HOSPITALS, [{"id": "b"}] * 2)}
        )
    violations = {
        name: collect_tuples(df, F.explode("broken_rules"))
        for name, df in exc_info.value.offenders.items()
    }
    assert list(violations.values()) == [
        [("id_unique",)] * 2,
        [("hospital_exists",)],
        [("hospital_exists",)],
    ]

    source_path = write_tables(
        tmp_path / "given",
        hospitals=[{"id": "a"}],
        weekly_beds=[weekly_row("b", nth_friday(0))],
    )
    warehouse.adopt(HOSPITALS, f"{source_path}/hospitals.parquet")
    with pytest.raises(ConstraintError):
        warehouse.adopt(WEEKLY_BEDS, f"{source_path}/weekly_beds.parquet")
    assert not warehouse.table(WEEKLY_BEDS).exists


def test_rollback_restores_overwritten_and_skipped_rows(spark, tmp_path):
    def make_feed_row(file_id: int, hospital_id: str, week: str) -> dict:
        return capacity_row(
            file_id,
            hospital_id,
            week,
            f"{file_id}0 8 7 6 5 4 3 2",
            hospital_name=f"from {file_id}",
        )

    capacity_rows = [
        make_feed_row(1, "000001", "2023-01-06"),
        make_feed_row(1, "000002", "2023-01-13"),
        make_feed_row(2, "000001", "2023-01-06"),
    ]
    initial_tables = {
        "hospitals": [{"id": "000001", "name": "first"}],
        "weekly_beds": [weekly_row("000001", nth_friday(0))],
    }
    inputs = Tables(
        spark, write_tables(tmp_path, capacity_feed=capacity_rows, **initial_tables)
    )
    warehouse = create_working_copy(inputs, *STORED_TABLES)
    loads.load_feed(warehouse, CAPACITY, inputs.capacity_feed)

    def roll_back_and_read(file_id: int) -> tuple[list, list]:
        assert cli.main(["withdraw", warehouse.path, inputs.folder, str(file_id)]) == 0
        weekly_df = warehouse.read(WEEKLY_BEDS).orderBy("collection_week")
        return collect_tuples(warehouse.read(HOSPITALS), "name"), collect_tuples(
            weekly_df, "adult_beds"
        )

    assert roll_back_and_read(1) == ([("from 2",)], [(None,), (20,)])
    assert roll_back_and_read(2) == roll_back_and_read(1) == ([("first",)], [(None,)])
