"""Helpers for building test tables and comparing results. All hospitals and figures in the tests are synthetic."""

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType

from wardbook import schemas
from wardbook.schemas import MEASURE_SOURCE_COLUMNS, POINT_SOURCE_COLUMN, TableSpec

ALL_TABLES = (
    *schemas.STORED_TABLES,
    schemas.FEED_FILES,
    schemas.CAPACITY_FEED,
    schemas.RATING_FEED,
    schemas.CSV_FILES,
    schemas.CSV_RECORDS,
)
day = dt.date.fromisoformat


def nth_friday(week_offset: int) -> dt.date:
    return day("2022-01-07") + dt.timedelta(weeks=week_offset)


def arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, coercing dates and decimals. Omitted IDs default to the row number."""

    def get_field_value(row: dict, row_number: int, field):
        value = row.get(
            field.name, row_number if field.name in ("id", "row_id") else None
        )
        if value is not None and isinstance(field.dataType, DecimalType):
            return Decimal(str(value)).quantize(Decimal("0.000001"))
        return (
            day(value)
            if isinstance(value, str) and isinstance(field.dataType, DateType)
            else value
        )

    columns = {
        field.name: [get_field_value(row, n, field) for n, row in enumerate(rows, 1)]
        for field in spec.schema
    }
    return pa.table(columns, schema=to_arrow_schema(spec.schema))


def create_df(spark, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all eight tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def capacity_row(
    file_id: int, hospital: str, week: str, measures: str = "9 8 7 6 5 4 3 2", **cells
) -> dict:
    point = cells.pop("point", None)
    return {
        "file_id": file_id,
        "hospital_pk": hospital,
        "collection_week": week,
        POINT_SOURCE_COLUMN: point,
        **dict(zip(MEASURE_SOURCE_COLUMNS.values(), measures.split(), strict=True)),
        **cells,
    }


def rating_row(
    file_id: int, hospital: str, rating: str, flag: str = "Yes", **cells
) -> dict:
    base_fields = {
        "facility_id": hospital,
        "hospital_overall_rating": rating,
        "emergency_services": flag,
    }
    return {"file_id": file_id, **base_fields, **cells}


def feed_file_row(
    file_id: int, feed: str, snapshot_date: str | None = None, **columns
) -> dict:
    base_fields = {
        "file_name": f"{feed}-{file_id}.csv",
        "received_on": "2023-01-16",
        "snapshot_date": snapshot_date,
    }
    return {"file_id": file_id, "feed": feed, **base_fields, **columns}


def weekly_row(hospital: str, week, **measures) -> dict:
    return {"hospital_id": hospital, "collection_week": week, **measures}


def stored_rating_row(hospital: str, rating_date, score: int) -> dict:
    return {"hospital_id": hospital, "rating_date": rating_date, "quality_score": score}


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting columns first."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles with a 1e-9 tolerance and other values exactly."""
    actual, expected = (
        collect_tuples(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, folder) -> None:
    with duckdb.connect() as conn:
        for spec in ALL_TABLES:
            conn.execute(
                f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
            )
        cursor = conn.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def _sort_key(row: tuple):
    row = [value.normalize() if isinstance(value, Decimal) else value for value in row]
    non_floats = [str(value) for value in row if type(value) is not float]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 6) for value in row if type(value) is float],
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
