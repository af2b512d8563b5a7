"""Streaming monitors for the capacity feed that handle out-of-order and arbitrarily late rows.

Late rows are never dropped, so there are no watermarks; each job instead keeps its state small or
stores it in a table. Each job owns one ``folder``, which holds its checkpoint and output tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions import cells
from wardbook.functions.arithmetic import safe_divide, total
from wardbook.operators.merge import filter_new_rows
from wardbook.operators.reshape import union_by_name
from wardbook.operators.series import date_window, distinct_dates, date_in
from wardbook.plans import cleaning
from wardbook.plans.facts import with_hospital
from wardbook.plans.upkeep import merge_appends
from wardbook.schemas import CAPACITY, LOCATION_COLUMNS, MEASURES, WEEK, WEEKLY_BEDS
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.sources.folder import Tables
from wardbook.sources.table import Step, Table, publish
from wardbook.streaming.landing import start_foreach_batch

# Names of the tables that the jobs maintain in their folders.
WEEKLY_COUNTS = "weekly_counts"
STATE_TOTALS = "state_totals"
FIRST_REPORTS = "first_reports"
USABLE_ROWS = "usable_rows"
QUARANTINE = "quarantine"
VERDICT_COUNTS = "verdict_counts"
SILENCES = "silences"
GAPS = "gaps"

GAP_DAYS = 14


def read_live_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a streaming job's table as of its last completed micro-batch."""
    return Table(spark, f"{folder}/{name}").read()


def start_weekly_counts(
    capacity: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_counts``: the row count and exact distinct hospital count per week.

    Hospital IDs have six digits, so each week's hospitals fit in a bitmap of at most 15,625 64-bit
    words. State size is therefore bounded by the number of weeks, regardless of row count.
    """
    bitmaps_df = (
        cleaning.filter_valid_hospital_weeks(capacity)
        .withColumn("number", F.col("hospital_id").try_cast("int"))
        .groupBy(WEEK, F.shiftright("number", 6).alias("word"))
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("hospitals"),
        )
    )
    hospital_count = F.col("hospital_records")

    def process_batch(batch_df: DataFrame, _: Step) -> None:
        counts_df = batch_df.groupBy(WEEK).agg(
            F.sum("rows").alias("rows_received"),
            F.sum(F.bit_count("hospitals")).alias("hospital_records"),
        )
        publish(
            counts_df.withColumn(
                "diff", hospital_count - F.lag(hospital_count).over(date_window(WEEK))
            ),
            f"{folder}/{WEEKLY_COUNTS}",
        )

    return start_foreach_batch(
        bitmaps_df, process_batch, folder, every, mode="complete"
    )


def start_covid_by_state(
    capacity: DataFrame, stored: Tables, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``state_totals``: provisional COVID beds per week and state, before any validation.

    Rows are deduplicated to the earliest per hospital and week. An earlier row may arrive late, so
    these rows are stored in a table partitioned by week, and each micro-batch recomputes only the
    affected weeks. Each batch also reloads the hospitals table from ``stored`` and recomputes all
    weeks if it has changed.
    """
    spark = capacity.sparkSession
    repaired_df = cleaning.repair_measures(
        cleaning.with_measures(cleaning.filter_valid_hospital_weeks(capacity))
    )
    report_columns = ["file_id", "row_id", "beds_covid"]
    first_report = F.min(F.struct(*report_columns)).alias("first")

    def process_batch(batch_df: DataFrame, _: Step) -> None:
        first_reports_table = Table(spark, f"{folder}/{FIRST_REPORTS}", WEEK)
        totals_table = Table(spark, f"{folder}/{STATE_TOTALS}")
        with create_scratch_folder(spark, "reports") as scratch:
            incoming_df = materialize(batch_df, scratch)
            affected_weeks = distinct_dates(incoming_df, WEEK)
            combined_df = (
                union_by_name([incoming_df, first_reports_table.read(affected_weeks)])
                if first_reports_table.exists
                else incoming_df
            )
            first_reports_table.replace_dates(
                combined_df.groupBy(*WEEKLY_BEDS.key)
                .agg(first_report)
                .select(*WEEKLY_BEDS.key, "first.*")
            )
        hospitals_df = stored.reopened().hospitals
        # Data files are immutable, so their paths identify the table version.
        hospitals_version = hashlib.sha256(
            "\n".join(sorted(hospitals_df.inputFiles())).encode()
        ).hexdigest()
        hospitals_unchanged = (
            totals_table.version.notes.get("hospitals") == hospitals_version
        )
        recomputed_df = (
            with_hospital(
                first_reports_table.read(
                    affected_weeks if hospitals_unchanged else None
                ),
                hospitals_df,
                "state",
            )
            .groupBy(WEEK, "state")
            .agg(
                F.count("*").alias("hospital_count"),
                total("beds_covid").alias("covid_beds"),
            )
        )
        unchanged_dfs = (
            [totals_table.read().filter(~date_in(WEEK, affected_weeks))]
            if hospitals_unchanged
            else []
        )
        totals_table.overwrite(
            union_by_name([recomputed_df, *unchanged_dfs]), hospitals=hospitals_version
        )

    return start_foreach_batch(
        repaired_df.select(*WEEKLY_BEDS.key, *report_columns),
        process_batch,
        folder,
        every,
    )


def start_validation(
    capacity: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Validate each row independently and maintain ``usable_rows``, ``quarantine`` and ``verdict_counts``.

    Writes are idempotent: each table records its last committed micro-batch and skips it on replay.
    """
    spark = capacity.sparkSession
    validation_status = (
        F.when(~cells.is_valid_id(F.col("hospital_pk")), "bad_id")
        .when(F.col("hospital_id").isNull(), "missing_week")
        .when(F.col("unreadable"), "unreadable")
        .when(F.size("repairs") > 0, "needs_repair")
        .otherwise("clean")
    )
    is_usable = F.col("hospital_id").isNotNull() & ~F.col("unreadable")
    typed_columns = [
        "row_id",
        "file_id",
        *WEEKLY_BEDS.key,
        *MEASURES,
        *LOCATION_COLUMNS,
        "repairs",
    ]
    routes = {
        USABLE_ROWS: F.when(is_usable, F.struct(*typed_columns, "verdict")),
        QUARANTINE: F.when(~is_usable, F.struct("raw.*", "verdict")),
    }

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        parsed_df = cleaning.reading(CAPACITY).apply(
            batch_df.withColumn("raw", F.struct("*"))
        )
        validated_df = cleaning.repair_measures(parsed_df).withColumn(
            "verdict", validation_status
        )
        validated_df = validated_df.select(
            "file_id",
            "verdict",
            *[row_struct.alias(name) for name, row_struct in routes.items()],
        )
        with create_scratch_folder(spark, "verdicts") as scratch:
            # Materialize instead of caching: a cached partition is many times its source file's size
            # and is read whole, whereas rows written to disk are split by size when read back.
            routed_df = materialize(validated_df, scratch)
            for name in routes:
                Table(spark, f"{folder}/{name}").append(
                    routed_df.filter(F.col(name).isNotNull()).select(f"{name}.*"), step
                )
            counts_table = Table(spark, f"{folder}/{VERDICT_COUNTS}")
            if counts_table.version.notes.get("step") != [step.job, step.number]:
                counts_table.overwrite(
                    _merge_validation_counts(counts_table, routed_df.drop(*routes)),
                    step=[step.job, step.number],
                )

    return start_foreach_batch(capacity, process_batch, folder, every)


def compact_validation(spark: SparkSession, folder: str) -> list[str]:
    """Compact a stopped validation job's per-batch folders and return the folders no longer in use."""
    tables = [
        Table(spark, f"{folder}/{name}")
        for name in (USABLE_ROWS, QUARANTINE, VERDICT_COUNTS)
    ]
    for table in tables:
        merge_appends(table)
    return [
        unused_folder for table in tables for unused_folder in table.unused_folders()
    ]


def start_gap_tracking(
    capacity: DataFrame, folder: str, every: str | None = None, days: int = GAP_DAYS
) -> StreamingQuery:
    """Maintain ``gaps``: each hospital's reporting gaps of at least ``days`` days.

    The streaming state is each hospital's set of reported weeks, bounded by the number of calendar
    weeks. Each micro-batch recomputes ``silences`` for the affected hospitals: their closed gaps and
    the open interval after their latest week. An open interval becomes a gap once another hospital
    reports a week at least ``days`` days after its start.
    """
    spark = capacity.sparkSession
    sorted_weeks = F.sort_array(F.collect_set(WEEK)).alias("weeks")
    reported_weeks_df = (
        cleaning.filter_valid_hospital_weeks(capacity)
        .groupBy("hospital_id")
        .agg(sorted_weeks)
    )
    next_week = F.col("next_week")
    is_gap_candidate = next_week.isNull() | (F.datediff(next_week, "last_week") >= days)

    def process_batch(batch_df: DataFrame, _: Step) -> None:
        gap_candidates_table = Table(spark, f"{folder}/{SILENCES}")
        week_pairs = F.arrays_zip("weeks", F.slice("weeks", 2, F.size("weeks")))
        intervals_df = batch_df.select(
            "hospital_id", F.inline(week_pairs).alias("last_week", "next_week")
        )
        with create_scratch_folder(spark, "silences") as scratch:
            recomputed_df = materialize(intervals_df.filter(is_gap_candidate), scratch)
            unchanged_dfs = (
                [
                    filter_new_rows(
                        gap_candidates_table.read(), recomputed_df, ["hospital_id"]
                    )
                ]
                if gap_candidates_table.exists
                else []
            )
            gap_candidates_table.overwrite(
                union_by_name([recomputed_df, *unchanged_dfs])
            )
        latest_week = gap_candidates_table.read().agg(F.max("last_week")).scalar()
        durations_df = gap_candidates_table.read().withColumn(
            "gap_days", F.datediff(F.coalesce(next_week, latest_week), "last_week")
        )
        publish(durations_df.filter(F.col("gap_days") >= days), f"{folder}/{GAPS}")

    return start_foreach_batch(
        reported_weeks_df, process_batch, folder, every, mode="update"
    )


def _merge_validation_counts(counts_table: Table, statuses_df: DataFrame) -> DataFrame:
    incoming_df = statuses_df.withColumn("row_count", F.lit(1))
    file_row_count = F.sum("row_count").over(Window.partitionBy("file_id"))
    return (
        (
            union_by_name([incoming_df, counts_table.read()])
            if counts_table.exists
            else incoming_df
        )
        .groupBy("file_id", "verdict")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("file_share", safe_divide(F.col("row_count"), file_row_count))
    )
