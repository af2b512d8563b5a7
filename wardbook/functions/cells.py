"""Parsing and validation of raw feed cells.

Each parser returns null for text that doesn't match its format. Spark's casts are more lenient
(non-ASCII digits, tabs, a date followed by a time), so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.schemas import LATITUDE_TYPE, LONGITUDE_TYPE, MEASURE_TYPE

# Null markers written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Placeholder for an unrated hospital, and the accepted boolean values.
UNRATED_TOKEN = "Not Available"
TRUE_FLAGS = ("yes", "y", "true", "t", "1")
FALSE_FLAGS = ("no", "n", "false", "f", "0")

# Accepted formats for ids, dates, numbers and WKT points. Points list longitude first.
HOSPITAL_ID_PATTERN = r"\A[0-9]{6}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
MONTH_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
SCIENTIFIC_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)[eE][+-]?[0-9]++ *+\z"
)
POINT_PATTERN = r"\APOINT \(([+-]?[0-9]++\.[0-9]++)\s++([+-]?[0-9]++\.[0-9]++)\)"
# Prefix of a point whose coordinates cannot overflow. This fast path covers nearly every cell.
_IN_RANGE_POINT_PATTERN = r"\APOINT \(-?1?[0-9]{1,2}\.[0-9]++ -?[0-8]?[0-9]\."


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def is_unparseable(cell: Column, parsed: Column) -> Column:
    """Return whether ``parsed`` is null even though the cell is not missing."""
    return parsed.isNull() & ~is_missing(cell)


def is_valid_id(cell: Column) -> Column:
    """Return whether the cell is exactly six ASCII digits. Never null."""
    return cell.isNotNull() & cell.rlike(HOSPITAL_ID_PATTERN)


def is_unrated(cell: Column) -> Column:
    return is_missing(cell) | (cell == UNRATED_TOKEN)


def is_point(cell: Column) -> Column:
    """Return whether the cell starts with a WKT point, even if its coordinates overflow. Never null."""
    return cell.isNotNull() & cell.rlike(POINT_PATTERN)


def point_overflows(cell: Column) -> Column:
    """Return whether the cell is a point with a coordinate that overflows its type. Never null."""
    has_null_coordinate = parse_latitude(cell).isNull() | parse_longitude(cell).isNull()
    return F.when(cell.rlike(_IN_RANGE_POINT_PATTERN), False).otherwise(
        is_point(cell) & has_null_coordinate
    )


def text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is missing."""
    return F.when(~is_missing(cell), cell)


def week(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd``, ``yyyy/M/d`` or ``M/d/yyyy`` date without aligning it to a week boundary."""
    return (
        F.when(cell.rlike(ISO_DATE_PATTERN), cell)
        .when(cell.rlike(YEAR_FIRST_DATE_PATTERN), F.translate(cell, "/", "-"))
        .when(
            cell.rlike(MONTH_FIRST_DATE_PATTERN),
            F.regexp_replace(cell, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def snapshot_date(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return F.when(cell.rlike(ISO_DATE_PATTERN), cell).try_cast("date")


def measure(cell: Column) -> Column:
    """Parse a decimal, rounding half away from zero to six places. Return null if the result overflows."""
    # A number such as 1e-99999999 takes minutes to rescale as a decimal; as a double it underflows to 0.
    without_underflow = F.when(cell.try_cast("double") == 0, "0").otherwise(cell)
    return (
        F.when(cell.rlike(DECIMAL_PATTERN), cell)
        .when(cell.rlike(SCIENTIFIC_NUMBER_PATTERN), without_underflow)
        .try_cast(MEASURE_TYPE)
    )


def flag(cell: Column) -> Column:
    normalized = F.lower(F.trim(cell))
    return F.when(normalized.isin(*TRUE_FLAGS), True).when(
        normalized.isin(*FALSE_FLAGS), False
    )


def rating(cell: Column) -> Column:
    """Parse an integer rating without validating its range."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell).try_cast("int")


def parse_latitude(cell: Column) -> Column:
    return F.when(
        cell.rlike(POINT_PATTERN), F.regexp_extract(cell, POINT_PATTERN, 2)
    ).try_cast(LATITUDE_TYPE)


def parse_longitude(cell: Column) -> Column:
    return F.when(
        cell.rlike(POINT_PATTERN), F.regexp_extract(cell, POINT_PATTERN, 1)
    ).try_cast(LONGITUDE_TYPE)
