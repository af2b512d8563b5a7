"""Test parsing of individual cell values. All malformed inputs are synthetic."""

from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import day
from wardbook.functions import cells, display
from wardbook.functions.ids import fact_id


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("cell"))).collect()]


def assert_parses(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark, settings):
    settings({"spark.sql.ansi.enabled": request.param})
    return spark


def test_only_exact_missing_tokens_become_null(spark):
    unchanged = {
        text: text for text in ("na", " NA", "none", " ", "007", "Not Available")
    }
    assert_parses(
        spark, cells.text, dict.fromkeys([None, *cells.MISSING_TOKENS]) | unchanged
    )


def test_valid_id_is_exactly_six_ascii_digits(spark):
    invalid = [
        None,
        "",
        "12345",
        "1234567",
        "12345F",
        " 123456",
        "123456\n",
        "+12345",
        "１２３４５６",
    ]
    assert_parses(
        spark,
        cells.is_valid_id,
        {"000000": True, "010001": True} | dict.fromkeys(invalid, False),
    )


def test_week_accepts_three_date_formats(any_mode):
    valid = dict.fromkeys(
        ["2024-02-09", "2024/2/9", "2024/02/09", "2/9/2024", "02/09/2024"],
        day("2024-02-09"),
    )
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024-02-09T00",
        "31/12/2023",
        "2/9/24",
    ]
    boundary_cases = {
        "0001-01-01": day("0001-01-01"),
        "12/31/9999": day("9999-12-31"),
        "0000-01-01": None,
    }
    assert_parses(
        any_mode,
        cells.week,
        valid | boundary_cases | dict.fromkeys([*invalid, "2024", None]),
    )


def test_snapshot_date_accepts_only_iso_format(any_mode):
    expected = {"2024-02-29": day("2024-02-29"), "2024/2/29": None, "2024-02-30": None}
    assert_parses(any_mode, cells.snapshot_date, expected)


def test_parses_measures(any_mode):
    valid = {
        " +07. ": "7",
        "-.5": "-0.5",
        "1.2E3": "1200",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "-0.0000004": "0",
        "999999999999.9999994": "999999999999.999999",
        "0" * 60 + "1." + "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-99999999": "0",
        "1e-99999999999": "0",
    }
    too_large = ["999999999999.9999995", "1e12", "1e99999999"]
    invalid = [*too_large, "1,204", "\t1", "1\n", "１２", "1d", "Infinity", ".", "1e"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_parses(any_mode, cells.measure, expected | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,14}\.[0-9]{0,9}(e-?[0-9])?", fullmatch=True),
        min_size=30,
        max_size=30,
    )
)
def test_measures_use_decimal_half_up_rounding(spark, texts):
    rounded = [
        Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=60))
        for text in texts
    ]
    assert evaluate(spark, cells.measure, texts) == [
        value if abs(value) < 10**12 else None for value in rounded
    ]


def test_parses_flags_and_ratings(any_mode):
    assert_parses(
        any_mode,
        cells.flag,
        {" YES ": True, "t": True, "1": True, "No": False, "on": None, "\tyes": None},
    )
    assert_parses(
        any_mode,
        cells.rating,
        {" +03 ": 3, "-1": -1, "2147483648": None, "3.0": None, "3\n": None, "": None},
    )


def test_parses_points(any_mode):
    def parse_point(cell):
        return F.struct(
            cells.parse_latitude(cell),
            cells.parse_longitude(cell),
            cells.point_overflows(cell),
        )

    invalid = [None, "NA", "POINT (-71 42)", "point (1.0 2.0)", " POINT (1.0 2.0)"]
    invalid += ["POINT(1.0 2.0)", "POINT (1.0, 2.0)", "POINT (1000.0 100.0"]
    expected = {
        "POINT (-86.5 32.5)": (Decimal("32.5"), Decimal("-86.5"), False),
        "POINT (-1.0000005\t +2.0000004) or so": (
            Decimal("2"),
            Decimal("-1.000001"),
            False,
        ),
        "POINT (999.9999994 099.0)": (Decimal("99"), Decimal("999.999999"), False),
        "POINT (1.0 99.9999995)": (None, Decimal("1"), True),
        "POINT (-1000.0 1.0)": (Decimal("1"), None, True),
        **dict.fromkeys(invalid, (None, None, False)),
    }
    assert_parses(any_mode, parse_point, expected)


def test_percent_text_rounds_exact_double_value_half_even(spark):
    values = [-40.0, 0.5, 0.125, 0.375, 0.005, 0.015, -0.001, 0.0, 1234567.891]
    assert evaluate(spark, display.percent_text, [*values, None], "double") == [
        f"{v:.2f}%" for v in values
    ] + [None]


def test_fact_id_encodes_hospital_id_and_date(any_mode):
    expected = {"999999": 99999920221202, "000000": 20221202, "12345F": None}
    assert_parses(
        any_mode,
        lambda hospital_id: fact_id(hospital_id, F.lit(day("2022-12-02"))),
        expected,
    )
