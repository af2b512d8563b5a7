"""Replay the landed files through each streaming job, stopping and restarting it partway through."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardbook.functions.logic import all_not_null
from wardbook.schemas import (
    CAPACITY,
    FEEDS,
    HOSPITALS,
    KEY_SOURCE_COLUMNS,
    MEASURE_SOURCE_COLUMNS,
    MEASURES,
    QUALITY_RATINGS,
    RATING,
    WEEKLY_BEDS,
    Feed,
)
from wardbook.scratch import create_scratch_folder
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import create_working_copy
from wardbook.streaming import loads, monitors
from wardbook.streaming.replay import replay


def stream_capacity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load capacity files as they arrive and return the inserted weekly rows."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, WEEKLY_BEDS)
    _replay_load(tables, [CAPACITY], loads.start_capacity_load, warehouse=warehouse)
    inserted_df = warehouse.table(WEEKLY_BEDS).read().filter(all_not_null("file_id"))
    return inserted_df.select(*WEEKLY_BEDS.key, "file_id", *MEASURES)


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load rating files as they arrive and return each hospital's current and previous rating."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS, QUALITY_RATINGS)
    _replay_load(
        tables,
        [RATING],
        loads.start_rating_load,
        deliveries=tables,
        warehouse=warehouse,
    )
    return loads.current_ratings(warehouse).read()


def stream_hospital_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream upserts from both feeds into the hospital table."""
    tables = Tables(spark, folder)
    warehouse = create_working_copy(tables, HOSPITALS)
    _replay_load(
        tables,
        FEEDS,
        loads.start_hospital_upserts,
        deliveries=tables,
        warehouse=warehouse,
    )
    return warehouse.read(HOSPITALS)


def stream_records_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running count of reporting hospitals per week."""
    return _replay_monitor(
        Tables(spark, folder),
        monitors.start_weekly_counts,
        monitors.WEEKLY_COUNTS,
        KEY_SOURCE_COLUMNS,
    )


def stream_covid_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain provisional COVID bed totals per state and week."""
    tables = Tables(spark, folder)
    start = partial(monitors.start_covid_by_state, stored=tables)
    return _replay_monitor(
        tables,
        start,
        monitors.STATE_TOTALS,
        [*KEY_SOURCE_COLUMNS, *MEASURE_SOURCE_COLUMNS.values()],
    )


def stream_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate capacity rows as they arrive and count the validation results per file."""
    return _replay_monitor(
        Tables(spark, folder), monitors.start_validation, monitors.VERDICT_COUNTS
    )


def stream_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Track each hospital's reporting gaps, closing them when late data arrives."""
    return _replay_monitor(
        Tables(spark, folder),
        monitors.start_gap_tracking,
        monitors.GAPS,
        KEY_SOURCE_COLUMNS,
    )


def _replay_load(
    tables: Tables,
    feeds: Sequence[Feed],
    start: Callable[..., StreamingQuery],
    **job_kwargs,
) -> None:
    start_job = partial(
        start, folder=create_scratch_folder(tables.spark, "stream"), **job_kwargs
    )
    replay(
        tables,
        feeds,
        start_job,
        cells=[column for feed in feeds for column in feed.headers],
    )


def _replay_monitor(
    tables: Tables,
    start: Callable[..., StreamingQuery],
    result_table: str,
    cells: Sequence[str] | None = None,
) -> DataFrame:
    output = create_scratch_folder(tables.spark, "stream")
    replay(
        tables,
        [CAPACITY],
        partial(start, folder=output),
        newest_first=True,
        cells=cells,
    )
    return monitors.read_live_table(tables.spark, output, result_table)
