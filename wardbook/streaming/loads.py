"""Load complete files into the warehouse as they arrive, in ``file_id`` order.

Each micro-batch runs as a regular load, and the fact table and load log commit the batch id with their rows.
Replaying a failed batch therefore causes no data loss or duplicates, and the warehouse is the only state.

``deliveries`` provides ``feed_files``, which holds each rating file's snapshot date. It is reloaded
for every batch and must list a file before that file's rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.operators.dedupe import first_per_key
from wardbook.operators.merge import filter_new_rows
from wardbook.operators.reshape import union_by_name
from wardbook.plans.loads import load_feed, load_hospitals
from wardbook.schemas import CAPACITY, FEEDS, QUALITY_RATINGS, RATING
from wardbook.sources.folder import Tables
from wardbook.sources.table import Step, Table
from wardbook.sources.warehouse import Warehouse
from wardbook.streaming.landing import start_foreach_batch


def start_capacity_load(
    capacity: DataFrame, warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the hospital and weekly tables and records every file in the load log."""

    def load_batch(batch_df: DataFrame, step: Step) -> None:
        load_feed(warehouse, CAPACITY, batch_df, step=step)

    return start_foreach_batch(
        capacity.select(*CAPACITY.used_columns), load_batch, folder, every
    )


def start_rating_load(
    ratings: DataFrame,
    deliveries: Tables,
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the hospital and rating tables and refreshes :func:`current_ratings`."""

    def load_batch(batch_df: DataFrame, step: Step) -> None:
        target = warehouse.pinned()
        dates = load_feed(
            target, RATING, batch_df, _get_file_metadata(deliveries), step=step
        ).dates
        history = first_per_key(target.read(QUALITY_RATINGS), QUALITY_RATINGS.key, "id")
        current = current_ratings(target)
        if not current.exists:
            return current.overwrite(_get_latest_two_ratings(history))
        # Refresh every hospital rated on these dates, not just new inserts: a replayed batch inserts no rows.
        affected_ids = (
            target.read(QUALITY_RATINGS, dates).select("hospital_id").distinct()
        )
        refreshed = _get_latest_two_ratings(
            history.join(affected_ids, "hospital_id", "left_semi")
        )
        current.overwrite(
            union_by_name(
                [
                    refreshed,
                    filter_new_rows(current.read(), affected_ids, ["hospital_id"]),
                ]
            )
        )

    return start_foreach_batch(
        ratings.select(*RATING.used_columns), load_batch, folder, every
    )


def start_hospital_upserts(
    capacity: DataFrame,
    ratings: DataFrame,
    deliveries: Tables,
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts both feeds into the hospital table only.

    The two streams are unioned into one query so that the table has a single writer and neither feed
    can overwrite the other's updates.
    """
    streams = zip(FEEDS, (capacity, ratings))
    combined = union_by_name(
        df.select(F.lit(feed.name).alias("feed"), *feed.used_columns)
        for feed, df in streams
    )

    def load_batch(batch_df: DataFrame, step: Step) -> None:
        load_hospitals(warehouse, batch_df, _get_file_metadata(deliveries), step)

    return start_foreach_batch(combined, load_batch, folder, every)


def current_ratings(warehouse: Warehouse) -> Table:
    """Return the table of each rated hospital's latest rating by date, previous score and rating count."""
    return warehouse.derived("current_ratings")


def _get_file_metadata(deliveries: Tables) -> DataFrame:
    # Null out the feed column so that a file is reported only by the batch that contains its rows.
    return deliveries.feed_files.withColumn("feed", F.lit(None).cast("string"))


def _get_latest_two_ratings(ratings: DataFrame) -> DataFrame:
    hospital_window = Window.partitionBy("hospital_id").orderBy("rating_date")
    return (
        ratings.select(
            *QUALITY_RATINGS.key,
            "quality_score",
            F.lag("quality_score").over(hospital_window).alias("previous_score"),
            F.row_number().over(hospital_window).cast("long").alias("rating_count"),
            F.lead("rating_date").over(hospital_window).alias("next_date"),
        )
        .filter(F.col("next_date").isNull())
        .drop("next_date")
    )
