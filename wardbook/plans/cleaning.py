"""Parse feed rows into the warehouse schema and repair out-of-range bed measures.

All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.logic import any_of, is_true
from wardbook.schemas import (
    CAPACITY,
    MEASURE_SOURCE_COLUMNS,
    MEASURES,
    LOCATION_SOURCE_COLUMNS,
    POINT_SOURCE_COLUMN,
    RATING,
    UPPER_BOUNDS,
    Feed,
)
from wardbook.sources.rules import upper_bound


@dataclass(frozen=True)
class ParseSpec:
    """A feed's parsing rules: the output ``columns`` and a parse-failure predicate per cell (``unreadable``).

    ``hospital_id`` is null for rows that are not eligible for loading.
    """

    columns: dict[str, Column]
    unreadable: dict[str, Column]

    @cached_property
    def any_unreadable(self) -> Column:
        return any_of(self.unreadable.values())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the parsed columns and an ``unreadable`` flag that is true if any cell fails to parse."""
        # In a single projection, each value is a subexpression shared with its check, so codegen gives it
        # its own method. With two, all the parsing ends up in one method too large for the JVM to compile.
        return df.withColumns({**self.columns, "unreadable": self.any_unreadable})


@cache
def reading(feed: Feed) -> ParseSpec:
    """Return the feed's parse spec. Cached because the expressions are slow to build."""
    return {CAPACITY: _capacity_parse_spec, RATING: _rating_parse_spec}[feed]()


def _capacity_parse_spec() -> ParseSpec:
    """Build the capacity parse spec. Only rows with a valid id and a non-missing week are loaded."""
    id_text = F.col("hospital_pk")
    week_text = F.col("collection_week")
    point_text = F.col(POINT_SOURCE_COLUMN)
    columns = {
        "hospital_id": F.when(
            cells.is_valid_id(id_text) & ~cells.is_missing(week_text), id_text
        ),
        "collection_week": cells.week(week_text),
        **_measure_expressions(),
        **{
            name: cells.text(F.col(source))
            for name, source in LOCATION_SOURCE_COLUMNS.items()
        },
        "latitude": cells.parse_latitude(point_text),
        "longitude": cells.parse_longitude(point_text),
    }
    error_conditions = {
        "collection_week": cells.is_unparseable(week_text, columns["collection_week"]),
        POINT_SOURCE_COLUMN: cells.point_overflows(point_text),
        **{
            source: cells.is_unparseable(F.col(source), columns[name])
            for name, source in MEASURE_SOURCE_COLUMNS.items()
        },
    }
    return ParseSpec(columns, error_conditions)


def _rating_parse_spec() -> ParseSpec:
    """Build the rating parse spec. Only rows with a valid id are loaded; unrated rows get a null ``quality_score``."""
    id_text = F.col("facility_id")
    flag_text = F.col("emergency_services")
    rating_text = F.col("hospital_overall_rating")
    columns = {
        "hospital_id": F.when(cells.is_valid_id(id_text), id_text),
        "type_of_hospital": cells.text(F.col("hospital_type")),
        "type_of_ownership": cells.text(F.col("hospital_ownership")),
        "emergency_service": cells.flag(flag_text),
        "quality_score": cells.rating(rating_text),
    }
    error_conditions = {
        "emergency_services": cells.is_unparseable(
            flag_text, columns["emergency_service"]
        ),
        "hospital_overall_rating": columns["quality_score"].isNull()
        & ~cells.is_unrated(rating_text),
    }
    return ParseSpec(columns, error_conditions)


def with_measures(df: DataFrame) -> DataFrame:
    """Add the eight parsed measures to capacity rows without repairing them. Unparseable values become null."""
    return df.withColumns(_measure_expressions())


def filter_valid_hospital_weeks(df: DataFrame) -> DataFrame:
    """Return the capacity rows with a valid ``hospital_id`` and ``collection_week``, parsing the week to a date."""
    return (
        df.filter(cells.is_valid_id(F.col("hospital_pk")))
        .withColumnRenamed("hospital_pk", "hospital_id")
        .withColumn("collection_week", cells.week(F.col("collection_week")))
        .filter(F.col("collection_week").isNotNull())
    )


def repair_measures(df: DataFrame) -> DataFrame:
    """Set invalid measures to null so that each row satisfies the weekly table's bounds.

    Repairs run in order, each on the previous one's output. ``repairs`` lists those that changed the row.
    """
    repairs = _repair_expressions()
    for repair_columns in repairs.values():
        df = df.withColumns(repair_columns)
    applied_repairs = F.array_remove(
        F.array(*[F.when(F.col(name), name).otherwise("") for name in repairs]), ""
    )
    return df.withColumn("repairs", applied_repairs).drop(*repairs)


@cache
def _measure_expressions() -> dict[str, Column]:
    return {
        name: cells.measure(F.col(source))
        for name, source in MEASURE_SOURCE_COLUMNS.items()
    }


@cache
def _repair_expressions() -> dict[str, dict[str, Column]]:
    """Map each repair to its repaired measure columns and a change flag named after the repair."""

    def build_bound_conditions(measure: str) -> dict[str, Column]:
        # Null both the measure and its bound, since there is no way to tell which is wrong.
        return dict.fromkeys(
            (measure, *UPPER_BOUNDS[measure]), F.col(measure) > upper_bound(measure)
        )

    covid_beds = F.col("beds_covid")
    null_conditions = {
        "negative": {measure: F.col(measure) < 0 for measure in MEASURES},
        "adult_over": build_bound_conditions("adult_bed_occupied"),
        "pediatric_over": build_bound_conditions("pediatric_bed_occupied"),
        "icu_over": build_bound_conditions("icu_bed_occupied"),
        "icu_covid_over": build_bound_conditions("icu_covid"),
        "covid_unproven": {
            "beds_covid": covid_beds.isNotNull()
            & ~is_true(covid_beds <= upper_bound("beds_covid"))
        },
    }
    return {
        name: {
            name: any_of(conditions.values()),
            **{
                measure: F.when(is_invalid, None).otherwise(F.col(measure))
                for measure, is_invalid in conditions.items()
            },
        }
        for name, conditions in null_conditions.items()
    }
