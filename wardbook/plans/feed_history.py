"""Derive history that loads don't store from the landed files: skipped rows, corrections, location changes, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.arithmetic import safe_divide
from wardbook.operators.lookup import join_lookup
from wardbook.operators.merge import filter_new_rows
from wardbook.operators.reshape import explode_structs, build_struct, union_by_name
from wardbook.operators.series import date_in
from wardbook.plans.cleaning import filter_valid_hospital_weeks
from wardbook.plans.loads import file_report
from wardbook.plans.screening import screen
from wardbook.schemas import (
    CAPACITY,
    LOCATION_COLUMNS,
    MEASURES,
    WEEK,
    WEEKLY_BEDS,
    Feed,
)
from wardbook.scratch import materialize


def clean_feed_rows(
    feed: Feed, df: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated rows of accepted files, with every warehouse column that the feed populates."""
    columns = [*feed.facts.values, *feed.hospital_columns]
    return screen(feed, df, deliveries, carry=columns).accepted.select(
        "row_id", "file_id", *feed.facts.key, *columns
    )


def rejected_files(feed: Feed, df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the files a load would reject, with the reason and the counts of rows read and otherwise kept."""
    files = screen(feed, df, deliveries, carry=()).files
    return files.filter(F.col("rejection").isNotNull()).drop("rating_date", "dates")


def preview_load(
    feed: Feed, df: DataFrame, deliveries: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the report for a dry run of loading the feed's files in ``deliveries`` into ``stored``."""
    batch = screen(
        feed,
        df,
        deliveries,
        carry=[name for name in feed.facts.values if name in feed.facts.required],
    )
    existing = stored.filter(date_in(feed.facts.date_column, batch.dates))
    new_rows = filter_new_rows(batch.first_offers, existing, feed.facts.key).withColumn(
        "outcome", F.lit("inserted")
    )
    return file_report(batch, new_rows).join(
        deliveries.select("file_id", "feed"), ["file_id", "feed"], "left_semi"
    )


def find_skipped_rows(capacity: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return the raw capacity rows that a load into ``weekly`` would skip, with the ``reason``."""
    batch = screen(CAPACITY, capacity, carry=())
    is_incoming = F.col("file_id").isNotNull()
    # Each key has at most one deduplicated row per file, plus one stored row.
    key_window = Window.partitionBy(*WEEKLY_BEDS.key)
    first_accepted_file_id = F.min(
        F.when(F.col("rejection").isNull(), F.col("file_id"))
    ).over(key_window)
    load_skip_reason = (
        F.when(F.col("rejection").isNotNull(), "file_rejected")
        .when(F.bool_or(~is_incoming).over(key_window), "already_stored")
        .when(F.col("file_id") > first_accepted_file_id, "already_loaded")
    )
    stored_keys = (
        weekly.filter(date_in(WEEK, batch.dates)).select(*WEEKLY_BEDS.key).distinct()
    )
    deduplicated = (
        union_by_name(
            [
                join_lookup(
                    batch.kept, batch.files.select("file_id", "rejection"), ["file_id"]
                ),
                stored_keys,
            ]
        )
        .withColumn("fate", load_skip_reason)
        .filter(is_incoming)
        .select("row_id", "file_id", F.lit(True).alias("is_kept"), "fate")
    )
    invalid_key_reason = F.when(
        ~cells.is_valid_id(F.col("hospital_pk")), "bad_id"
    ).when(cells.is_missing(F.col(WEEK)), "missing_week")
    skip_reason = F.when(F.col("is_kept").isNull(), "repeated_hospital").otherwise(
        F.col("fate")
    )
    # Shuffle only row identifiers to find the reasons, then join the raw columns back for the skipped rows.
    skipped_ids = (
        capacity.filter(invalid_key_reason.isNull())
        .join(deduplicated, ["row_id", "file_id"], "left")
        .select("row_id", "file_id", skip_reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    invalid_key_rows = capacity.withColumn("reason", invalid_key_reason).filter(
        F.col("reason").isNotNull()
    )
    return invalid_key_rows.unionByName(
        capacity.join(materialize(skipped_ids, batch.folder), ["row_id", "file_id"])
    )


def find_ignored_corrections(capacity: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return the measures where a later, skipped row differs from the stored or first-loaded row for its key."""
    batch = screen(CAPACITY, capacity)
    stored = weekly.filter(date_in(WEEK, batch.dates)).select(
        *WEEKLY_BEDS.key, *MEASURES
    )
    # Each key has at most one incoming row per file. Its stored row has a null file_id, so it sorts first.
    arrival_window = Window.partitionBy(*WEEKLY_BEDS.key).orderBy(
        F.asc_nulls_first("file_id")
    )
    late_rows = (
        union_by_name([batch.offers, stored])
        .withColumn("held", F.first(F.struct(*MEASURES)).over(arrival_window))
        .withColumn("arrival", F.row_number().over(arrival_window))
        .filter((F.col("arrival") > 1) & F.col("file_id").isNotNull())
    )
    differences = [
        F.when(
            ~F.col(name).eqNullSafe(F.col(f"held.{name}")),
            build_struct(
                measure=name,
                held_value=F.col(f"held.{name}"),
                offered_value=F.col(name),
            ),
        )
        for name in MEASURES
    ]
    corrections = explode_structs(
        late_rows, ["row_id", "file_id", *WEEKLY_BEDS.key], differences
    )
    return corrections.select(
        "row_id", "measure", "file_id", *WEEKLY_BEDS.key, "held_value", "offered_value"
    )


def location_history(capacity: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each hospital's name and location, with validity ranges given as file ids."""
    accepted = screen(CAPACITY, capacity, carry=LOCATION_COLUMNS).accepted
    # After deduplication, each hospital has at most one row per file.
    window = Window.partitionBy("hospital_id").orderBy("file_id")
    location = F.struct(*LOCATION_COLUMNS)
    changes = accepted.withColumn(
        "changed", ~location.eqNullSafe(F.lag(location).over(window))
    ).filter("changed")
    return changes.select(
        "hospital_id",
        F.row_number().over(window).alias("version"),
        F.col("file_id").alias("from_file_id"),
        F.lead("file_id").over(window).alias("to_file_id"),
        *LOCATION_COLUMNS,
    )


def reporting_delays(capacity: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each week's reports by days until first arrival, with a running total and cumulative share."""
    week_window = Window.partitionBy(WEEK)
    running_total = F.sum("reports").over(week_window.orderBy("delay_days"))
    return (
        join_lookup(
            filter_valid_hospital_weeks(capacity),
            deliveries.select("file_id", "received_on"),
            ["file_id"],
        )
        .groupBy("hospital_id", WEEK)
        .agg(F.min("received_on").alias("first_received"))
        .groupBy(WEEK, F.datediff("first_received", WEEK).alias("delay_days"))
        .agg(F.count("*").alias("reports"))
        .withColumns(
            {
                "reports_so_far": running_total,
                "share_so_far": safe_divide(
                    running_total, F.sum("reports").over(week_window)
                ),
            }
        )
    )
