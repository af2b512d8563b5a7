"""Read-only data quality checks on the landed feeds and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.arithmetic import exact_mean
from wardbook.functions.logic import all_not_null
from wardbook.operators.constraints import check_foreign_key, check_rows, check_unique
from wardbook.operators.lookup import join_lookup
from wardbook.operators.reshape import explode_structs, build_struct, union_by_name
from wardbook.plans import cleaning
from wardbook.schemas import (
    CAPACITY,
    FEEDS,
    HOSPITALS,
    MEASURE_SOURCE_COLUMNS,
    MEASURES,
    POINT_SOURCE_COLUMN,
    QUALITY_RATINGS,
    RATING,
    UPPER_BOUNDS,
    WEEKLY_BEDS,
    Feed,
    TableSpec,
)
from wardbook.scratch import materialize
from wardbook.sources import csv
from wardbook.sources.rules import row_rules, upper_bound


def check_csv_health(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each CSV file's missing required columns and its counts of short and malformed records."""
    layouts = union_by_name(csv.parse_headers(feed, files) for feed in FEEDS)
    count_exprs = {
        "records": F.count("*"),
        "short_records": F.count_if("short"),
        "malformed_records": F.count_if("malformed"),
    }
    counts = (
        csv.split_records(records, layouts)
        .groupBy("file_id")
        .agg(*[c.alias(n) for n, c in count_exprs.items()])
    )
    return (
        layouts.select("file_id", "feed", "header_columns", "absent_columns")
        .join(counts, "file_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn(
            "parsable",
            (F.size("absent_columns") == 0) & (F.col("malformed_records") == 0),
        )
    )


def find_missing_keys(capacity: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per feed row and violation: a missing or invalid id, a missing week or a missing score."""

    def check_feed(
        feed: Feed, df: DataFrame, id_text: Column, **extra_rules: Column
    ) -> DataFrame:
        rules = {
            "missing_id": cells.is_missing(id_text),
            "invalid_id": ~cells.is_missing(id_text) & ~cells.is_valid_id(id_text),
            **extra_rules,
        }
        violations = [
            F.when(
                is_violated,
                build_struct(rule=rule, file_id=F.col("file_id"), id_text=id_text),
            )
            for rule, is_violated in rules.items()
        ]
        return explode_structs(
            df, [F.lit(feed.name).alias("feed"), "row_id"], violations
        )

    return union_by_name(
        [
            check_feed(
                CAPACITY,
                capacity,
                F.col("hospital_pk"),
                missing_week=cells.is_missing(F.col("collection_week")),
            ),
            check_feed(
                RATING,
                ratings,
                F.col("facility_id"),
                unrated=cells.is_unrated(F.col("hospital_overall_rating")),
            ),
        ]
    )


def find_duplicate_keys(
    capacity: DataFrame,
    ratings: DataFrame,
    deliveries: DataFrame,
    weekly: DataFrame,
    stored_ratings: DataFrame,
) -> DataFrame:
    """Return the (hospital, date) keys that are duplicated in a feed or already exist in its target table."""

    def find_duplicates(
        spec: TableSpec, incoming: DataFrame, stored: DataFrame
    ) -> DataFrame:
        date_col = F.col(spec.date_column)
        # Union in the stored rows with a null file_id, so a single aggregation covers both sources.
        return (
            union_by_name(
                [incoming.select(*spec.key, "file_id"), stored.select(*spec.key)]
            )
            .groupBy(
                F.lit(spec.name).alias("table_name"),
                "hospital_id",
                date_col.alias("key_date"),
            )
            .agg(
                F.count("file_id").alias("feed_rows"),
                F.count_distinct("file_id").alias("files"),
                F.min("file_id").alias("first_file_id"),
                F.bool_or(F.col("file_id").isNull()).alias("is_stored"),
            )
            .filter(F.col("feed_rows") + F.col("is_stored").cast("int") > 1)
        )

    snapshots = deliveries.select(
        "file_id", cells.snapshot_date(F.col("snapshot_date")).alias("rating_date")
    )
    valid_ratings = ratings.filter(
        cells.is_valid_id(F.col("facility_id"))
    ).withColumnRenamed("facility_id", "hospital_id")
    incoming_ratings = join_lookup(
        valid_ratings, snapshots.filter(all_not_null("rating_date")), ["file_id"]
    )
    return union_by_name(
        [
            find_duplicates(
                WEEKLY_BEDS, cleaning.filter_valid_hospital_weeks(capacity), weekly
            ),
            find_duplicates(QUALITY_RATINGS, incoming_ratings, stored_ratings),
        ]
    )


def find_unknown_hospitals(
    capacity: DataFrame, ratings: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Return the valid feed ids missing from the hospital table, with their row counts and first and last file."""
    feed_ids = union_by_name(
        df.select(
            F.col(id_column).alias("hospital_id"),
            "file_id",
            F.lit(feed.name).alias("feed"),
        )
        for feed, df, id_column in [
            (CAPACITY, capacity, "hospital_pk"),
            (RATING, ratings, "facility_id"),
        ]
    )
    id_counts = (
        feed_ids.filter(cells.is_valid_id(F.col("hospital_id")))
        .groupBy("hospital_id")
        .agg(
            *[
                F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_rows")
                for feed in FEEDS
            ],
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
    )
    return id_counts.join(
        hospitals.select(F.col("id").alias("hospital_id")), "hospital_id", "left_anti"
    )


def find_bound_violations(capacity: DataFrame) -> DataFrame:
    """Return the unrepaired measures that are negative or exceed their upper bound, with the violated bound."""

    def build_violation(measure: str, rule: str, bound: Column) -> Column:
        limit = bound.cast("decimal(19,6)")
        return build_struct(
            measure=measure,
            rule=rule,
            file_id=F.col("file_id"),
            reported=F.col(measure),
            bound=limit,
        )

    too_low = [
        F.when(F.col(name) < 0, build_violation(name, "negative", F.lit(0)))
        for name in MEASURES
    ]
    bounds = {name: upper_bound(name) for name in UPPER_BOUNDS}
    too_high = [
        F.when(F.col(name) > bound, build_violation(name, "over_bound", bound))
        for name, bound in bounds.items()
    ]
    return explode_structs(
        cleaning.with_measures(capacity), ["row_id"], too_low + too_high
    )


def find_unparseable_cells(capacity: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the cells that fail to parse as their type. ``rejects_file`` is true if a load would keep the row."""

    def check_feed(feed: Feed, df: DataFrame) -> DataFrame:
        dedup_key = ["hospital_id", "file_id"]
        parse_spec = cleaning.reading(feed)
        df = df.withColumn("hospital_id", parse_spec.columns["hospital_id"])
        error_flags = {
            f"{name}_unreadable": condition
            for name, condition in parse_spec.unreadable.items()
        }
        error_structs = [
            F.when(
                F.col("unreadable") & F.col(f"{name}_unreadable"),
                build_struct(column_name=name, cell_text=F.col(name)),
            )
            for name in parse_spec.unreadable
        ]
        flagged_df = df.withColumns(
            {**error_flags, "unreadable": parse_spec.any_unreadable}
        )
        parse_errors = materialize(
            explode_structs(flagged_df, [*dedup_key, "row_id"], error_structs)
        )
        candidates = join_lookup(
            df.select(*dedup_key, "row_id"),
            parse_errors.select(*dedup_key).distinct(),
            dedup_key,
        )
        kept_row_ids = (
            candidates.groupBy(*dedup_key)
            .agg(F.min("row_id").alias("kept_row_id"))
            .select("kept_row_id")
        )
        return parse_errors.join(
            kept_row_ids, F.col("row_id") == F.col("kept_row_id"), "left"
        ).select(
            F.lit(feed.name).alias("feed"),
            "row_id",
            "column_name",
            "file_id",
            "cell_text",
            F.col("kept_row_id").isNotNull().alias("rejects_file"),
        )

    return union_by_name([check_feed(CAPACITY, capacity), check_feed(RATING, ratings)])


def parse_geocoded_points(capacity: DataFrame) -> DataFrame:
    """Return each hospital's distinct point strings with their parse status and, if parsed, their coordinates."""
    point_text = F.col("point_text")
    is_parsed = all_not_null("latitude", "longitude")
    status = (
        F.when(point_text.isNull(), "missing")
        .when(is_parsed, "parsed")
        .when(cells.is_point(point_text), "overflow")
    )
    return (
        capacity.filter(cells.is_valid_id(F.col("hospital_pk")))
        .groupBy(
            F.col("hospital_pk").alias("hospital_id"),
            cells.text(F.col(POINT_SOURCE_COLUMN)).alias("point_text"),
        )
        .agg(F.count("*").alias("feed_rows"))
        .withColumns(
            {
                "latitude": cells.parse_latitude(point_text),
                "longitude": cells.parse_longitude(point_text),
            }
        )
        .select(
            "hospital_id",
            "point_text",
            "feed_rows",
            status.otherwise("no_match").alias("status"),
            *[
                F.when(is_parsed, F.col(name)).alias(name)
                for name in ("latitude", "longitude")
            ],
        )
    )


def profile_measures(capacity: DataFrame) -> DataFrame:
    """Profile each measure per file: cell counts by category, and the min, max and mean of non-negative values."""
    cell, value = F.col("cell"), F.col("value")
    valid_value = F.when(value >= 0, value)
    return (
        capacity.select(
            "file_id",
            *[
                F.col(source).alias(name)
                for name, source in MEASURE_SOURCE_COLUMNS.items()
            ],
        )
        .unpivot("file_id", list(MEASURES), "measure", "cell")
        .withColumn("value", cells.measure(cell))
        .groupBy("file_id", "measure")
        .agg(
            F.count_if(value.isNull() & cells.is_missing(cell)).alias("missing_cells"),
            F.count_if(cells.is_unparseable(cell, value)).alias("unreadable_cells"),
            F.count_if(value < 0).alias("negative_cells"),
            F.count_if(value == 0).alias("zero_cells"),
            F.count_if(value > 0).alias("positive_cells"),
            F.min(valid_value).cast("double").alias("min_value"),
            F.max(valid_value).cast("double").alias("max_value"),
            exact_mean(valid_value).alias("mean_value"),
        )
    )


def audit_tables(
    hospitals: DataFrame, weekly: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Check the stored tables' unique keys, foreign keys and bounds, returning one row per table and rule."""

    def audit_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.date_column:
            results = [
                check_foreign_key(
                    df,
                    "hospital_id",
                    hospitals,
                    "id",
                    "hospital_exists",
                    **row_rules(spec),
                ),
                check_unique(df, ["id"], "id_unique", key_unique=spec.key),
            ]
        else:
            results = [
                check_rows(df, row_rules(spec)),
                check_unique(df, ["id"], "id_unique"),
            ]
        return union_by_name(results).select(F.lit(spec.name).alias("table_name"), "*")

    return union_by_name(
        [
            audit_table(HOSPITALS, hospitals),
            audit_table(WEEKLY_BEDS, weekly),
            audit_table(QUALITY_RATINGS, ratings),
        ]
    )
