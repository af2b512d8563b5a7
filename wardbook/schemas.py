"""Schemas and value constraints for the stored tables and their two source feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

WEEK = "collection_week"

MEASURE_TYPE = DecimalType(18, 6)
LATITUDE_TYPE = DecimalType(8, 6)
LONGITUDE_TYPE = DecimalType(9, 6)

# Source columns for the hospital id and week in the capacity feed.
KEY_SOURCE_COLUMNS = ("hospital_pk", "collection_week")

# Stored measure (a seven-day average) -> source column in the capacity feed.
MEASURE_SOURCE_COLUMNS = {
    "adult_beds": "all_adult_hospital_beds_7_day_avg",
    "adult_bed_occupied": "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    "pediatric_beds": "all_pediatric_inpatient_beds_7_day_avg",
    "pediatric_bed_occupied": "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "icu_beds": "total_icu_beds_7_day_avg",
    "icu_bed_occupied": "icu_beds_used_7_day_avg",
    "beds_covid": "inpatient_beds_used_covid_7_day_avg",
    "icu_covid": "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
}
MEASURES = tuple(MEASURE_SOURCE_COLUMNS)

# Hospital string column -> source column in the capacity feed.
LOCATION_SOURCE_COLUMNS = {
    "name": "hospital_name",
    "state": "state",
    "address": "address",
    "zip": "zip",
    "fips": "fips_code",
}
POINT_SOURCE_COLUMN = "geocoded_hospital_address"

# Rating feed column -> CSV header name.
RATING_HEADERS = {
    "facility_id": "Facility ID",
    "hospital_type": "Hospital Type",
    "hospital_ownership": "Hospital Ownership",
    "emergency_services": "Emergency Services",
    "hospital_overall_rating": "Hospital overall rating",
}

# Measure -> the measures whose sum is its upper bound.
UPPER_BOUNDS = {
    "adult_bed_occupied": ("adult_beds",),
    "pediatric_bed_occupied": ("pediatric_beds",),
    "icu_bed_occupied": ("icu_beds",),
    "beds_covid": ("adult_bed_occupied", "pediatric_bed_occupied"),
    "icu_covid": ("icu_bed_occupied",),
}

LOCATION_COLUMNS = (*LOCATION_SOURCE_COLUMNS, "latitude", "longitude")
PROFILE_COLUMNS = ("type_of_hospital", "type_of_ownership", "emergency_service")


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, plus the date partition column for fact tables."""

    name: str
    schema: StructType
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def key(self) -> list[str]:
        """The key columns: hospital id and date for fact tables, otherwise the first column."""
        return (
            ["hospital_id", self.date_column] if self.date_column else self.columns[:1]
        )

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in ("id", *self.key)]


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


HOSPITALS = TableSpec(
    "hospitals",
    StructType(
        [
            _required_field("id", StringType()),
            *_string_fields(*LOCATION_SOURCE_COLUMNS),
            StructField("latitude", LATITUDE_TYPE),
            StructField("longitude", LONGITUDE_TYPE),
            *_string_fields("type_of_hospital", "type_of_ownership"),
            StructField("emergency_service", BooleanType()),
        ]
    ),
)
WEEKLY_BEDS = TableSpec(
    "weekly_beds",
    StructType(
        [
            _required_field("id", LongType()),
            _required_field("hospital_id", StringType()),
            _required_field(WEEK, DateType()),
            *[StructField(measure, MEASURE_TYPE) for measure in MEASURES],
        ]
    ),
    date_column=WEEK,
)
QUALITY_RATINGS = TableSpec(
    "quality_ratings",
    StructType(
        [
            _required_field("id", LongType()),
            _required_field("hospital_id", StringType()),
            _required_field("rating_date", DateType()),
            _required_field("quality_score", IntegerType()),
        ]
    ),
    date_column="rating_date",
)
FACT_TABLES = (WEEKLY_BEDS, QUALITY_RATINGS)
STORED_TABLES = (HOSPITALS, *FACT_TABLES)

# file_id increases in load order; row_id increases with the row's position in the file.
_ROW_POSITION_FIELDS = [
    _required_field("row_id", LongType()),
    _required_field("file_id", LongType()),
]
_DELIVERY_FIELDS = [
    _required_field("file_id", LongType()),
    _required_field("feed", StringType()),
    _required_field("file_name", StringType()),
    _required_field("received_on", DateType()),
    *_string_fields("snapshot_date"),
]
_CAPACITY_SOURCE_COLUMNS = (
    *KEY_SOURCE_COLUMNS,
    *LOCATION_SOURCE_COLUMNS.values(),
    POINT_SOURCE_COLUMN,
    *MEASURE_SOURCE_COLUMNS.values(),
)

FEED_FILES = TableSpec("feed_files", StructType(_DELIVERY_FIELDS))
CAPACITY_FEED = TableSpec(
    "capacity_feed",
    StructType(
        _ROW_POSITION_FIELDS
        + _string_fields(*_CAPACITY_SOURCE_COLUMNS, "city", "remarks")
    ),
)
RATING_FEED = TableSpec(
    "rating_feed",
    StructType(
        _ROW_POSITION_FIELDS
        + _string_fields(*RATING_HEADERS, "facility_name", "footnote")
    ),
)
CSV_FILES = TableSpec(
    "csv_files", StructType(_DELIVERY_FIELDS + _string_fields("header_text"))
)
CSV_RECORDS = TableSpec(
    "csv_records",
    StructType([*_ROW_POSITION_FIELDS, _required_field("record_text", StringType())]),
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed: its landing table, the source columns it uses, and the targets it populates.

    Rows in a snapshot feed have no date column and inherit their file's snapshot date.
    """

    name: str
    landed: TableSpec
    headers: dict[str, str]
    facts: TableSpec
    hospital_columns: tuple[str, ...]
    is_snapshot: bool = False

    @property
    def used_columns(self) -> list[str]:
        return ["row_id", "file_id", *self.headers]


CAPACITY = Feed(
    "capacity",
    CAPACITY_FEED,
    {column: column for column in _CAPACITY_SOURCE_COLUMNS},
    WEEKLY_BEDS,
    LOCATION_COLUMNS,
)
RATING = Feed(
    "rating",
    RATING_FEED,
    RATING_HEADERS,
    QUALITY_RATINGS,
    PROFILE_COLUMNS,
    is_snapshot=True,
)
FEEDS = (CAPACITY, RATING)
