"""Roll back files that were loaded into a warehouse by mistake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.logic import all_not_null, all_of
from wardbook.operators.merge import filter_new_rows, upsert
from wardbook.operators.reshape import union_by_name
from wardbook.operators.series import distinct_dates, date_in
from wardbook.plans.cleaning import reading
from wardbook.plans.loads import screened
from wardbook.plans.screening import ValidatedBatch
from wardbook.schemas import HOSPITALS, STORED_TABLES, TableSpec
from wardbook.session import run_concurrently
from wardbook.sources.folder import Tables
from wardbook.sources.warehouse import Warehouse


def roll_back_files(
    warehouse: Warehouse,
    inputs: Tables,
    file_ids: Collection[int],
    *,
    screening: Sequence[ValidatedBatch] | None = None,
) -> dict[str, list[dt.date]]:
    """Restore the warehouse as if these files, and any rolled back earlier, had never been loaded.

    ``inputs`` holds the warehouse's source data: its initial stored tables and the landed feeds.
    Facts skipped as duplicates of these files' rows are inserted, and overwritten hospital values are restored.
    Facts are rolled back before hospitals to avoid orphaned rows. Rerun an interrupted rollback to complete it.

    If all feeds of ``inputs`` are already validated, pass the batches as ``screening`` to avoid parsing them
    again. Returns the rewritten dates, keyed by fact table name.
    """
    warehouse = warehouse.require(*STORED_TABLES)
    hospitals = warehouse.table(HOSPITALS)
    rollback_file_ids = sorted(
        {*file_ids, *hospitals.version.notes.get("withdrawn_files", [])}
    )
    is_rolled_back = F.col("file_id").isin(rollback_file_ids)
    remaining_feeds = {
        feed: rows.filter(~is_rolled_back) for feed, rows in inputs.feeds.items()
    }
    affected_ids = union_by_name(
        rows.filter(is_rolled_back).select(
            reading(feed).columns["hospital_id"].alias("id")
        )
        for feed, rows in inputs.feeds.items()
    ).distinct()

    reused_batches = [batch.without(rollback_file_ids) for batch in screening or ()]
    with (
        nullcontext(reused_batches)
        if reused_batches
        else screened(warehouse, remaining_feeds, inputs.feed_files)
    ) as batches:
        rewritten_dates = run_concurrently(
            warehouse.spark,
            lambda batch: warehouse.withdraw_facts(
                batch.feed.facts, is_rolled_back, batch.first_offers
            ),
            batches,
        )
        restored = inputs.hospitals
        for batch in batches:
            restored = upsert(restored, batch.hospital_changes, HOSPITALS.key)
        rows = union_by_name(
            [
                filter_new_rows(hospitals.read(), affected_ids, HOSPITALS.key),
                restored.join(affected_ids, "id", "left_semi"),
            ]
        )
        hospitals.overwrite(rows, withdrawn_files=rollback_file_ids)
    return {
        batch.feed.facts.name: dates for batch, dates in zip(batches, rewritten_dates)
    }


def find_dates_with_invalid_keys(spec: TableSpec, facts: DataFrame) -> list[dt.date]:
    """Return the dates of facts whose (id, key) is duplicated or contains a null. Loads never write such rows."""
    counts = facts.groupBy("id", *spec.key).count()
    return distinct_dates(
        counts.filter((F.col("count") > 1) | ~all_not_null("id", *spec.key)),
        spec.date_column,
    )


def lost_or_changed(
    spec: TableSpec,
    before: DataFrame,
    after: DataFrame,
    dates: Collection[dt.date] | None = None,
) -> DataFrame:
    """Return the rows of ``before`` that are deleted or changed in ``after``, with their values from ``after``.

    If ``dates`` is given, facts on other dates are not read. The result is the same as long as ``dates`` includes
    every date rewritten between the two versions and those from :func:`find_dates_with_invalid_keys`.
    """
    if dates is not None:
        date_filter = (
            date_in(spec.date_column, dates) | F.col(spec.date_column).isNull()
        )
        before = before.filter(date_filter)
        after = after.filter(date_filter)
    join_keys = list(dict.fromkeys(["id", *spec.key]))
    old_rows = before.select(*join_keys, F.struct(*spec.values).alias("old"))
    is_unchanged = all_of(
        F.col(name).eqNullSafe(F.col("old")[name]) for name in spec.values
    )
    outcome = F.when(F.col("remains").isNull(), "deleted").when(
        ~is_unchanged, "changed"
    )
    return (
        old_rows.join(after.withColumn("remains", F.lit(True)), join_keys, "left")
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key[0]).alias("hospital_id"),
            (
                F.col(spec.date_column)
                if spec.date_column
                else F.lit(None).cast("date")
            ).alias("fact_date"),
            outcome.alias("outcome"),
            *spec.values,
        )
        .filter(F.col("outcome").isNotNull())
    )
