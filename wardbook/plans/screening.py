"""Pre-load validation: determine which files and rows can be loaded before anything is written.

Files are validated in one batch, with the same result as validating them individually. The feed is parsed
once, and only ids, dates and numbers are shuffled. Names and addresses, which make up most of a row's size, come from
a second scan of just those columns, filtered to the one row per hospital that is written to the hospital table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import cells
from wardbook.functions.logic import all_not_null
from wardbook.operators.dedupe import first_per_key, last_per_key
from wardbook.operators.lookup import join_lookup
from wardbook.operators.reshape import union_by_name
from wardbook.operators.series import distinct_dates
from wardbook.plans.cleaning import reading, repair_measures
from wardbook.schemas import FEED_FILES, MEASURES, Feed
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.sources.files import TemporaryFolder
from wardbook.sources.table import empty_dataframe


@dataclass(frozen=True)
class ValidatedBatch:
    """Validated files from one feed. As a context manager, it removes its scratch folder on exit.

    ``files`` has one row per file, with its ``dates`` and a ``rejection`` that is null if it is accepted. ``kept``
    holds the deduplicated rows of every file, accepted or not. ``typed`` is the full parsed input. ``winning_rows``
    is the subset of it identified by :attr:`winners`, if already fetched.
    """

    feed: Feed
    files: DataFrame
    kept: DataFrame
    typed: DataFrame
    every_week: bool
    folder: TemporaryFolder
    winning_rows: DataFrame | None = None

    def __enter__(self) -> ValidatedBatch:
        return self

    def __exit__(self, *_) -> None:
        self.folder.remove()

    def without(self, file_ids: Collection[int]) -> ValidatedBatch:
        """Return a batch that excludes ``file_ids`` and shares this scratch folder. Files are validated independently."""
        is_retained = ~F.col("file_id").isin(list(file_ids))
        files, deduplicated, typed = (
            df.filter(is_retained) for df in (self.files, self.kept, self.typed)
        )
        return replace(
            self, files=files, kept=deduplicated, typed=typed, winning_rows=None
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The deduplicated rows of the accepted files."""
        date_columns = ["rating_date"] if self.feed.is_snapshot else []
        accepted_files = self.files.filter(F.col("rejection").isNull()).select(
            "file_id", *date_columns
        )
        return join_lookup(self.kept, accepted_files, ["file_id"])

    @property
    def offers(self) -> DataFrame:
        """Candidate facts: accepted rows with all required values. A hospital and date may repeat across files."""
        return self.accepted.filter(
            all_not_null(*[name for name in self.feed.facts.required if name != "id"])
        )

    @property
    def first_offers(self) -> DataFrame:
        return first_per_key(self.offers, self.feed.facts.key, "file_id")

    @property
    def last_offers(self) -> DataFrame:
        return last_per_key(self.offers, self.feed.facts.key, "file_id")

    @cached_property
    def dates(self) -> list[dt.date]:
        """The distinct dates in the accepted files, covering all candidate facts."""
        accepted_files = self.files.filter(F.col("rejection").isNull())
        return distinct_dates(
            accepted_files.coalesce(1).select(F.explode("dates").alias("date")), "date"
        )

    @property
    def winners(self) -> DataFrame:
        """The ``file_id`` and ``row_id`` of each hospital's row in the latest accepted file that contains it."""
        row_keys = self.accepted.select("hospital_id", "file_id", "row_id")
        if self.every_week:
            row_keys = first_per_key(row_keys, ["hospital_id", "file_id"], "row_id")
        # Safe to broadcast: valid ids have six digits, so this is at most a million pairs of numbers.
        return F.broadcast(
            last_per_key(row_keys, ["hospital_id"], "file_id").drop("hospital_id")
        )

    @property
    def hospital_changes(self) -> DataFrame:
        """The feed's hospital columns for each ``id``, from the latest accepted file that contains it."""
        rows = self.winning_rows
        if rows is None:
            rows = self.typed.join(self.winners, ["file_id", "row_id"], "left_semi")
        return rows.select(
            F.col("hospital_id").alias("id"), *self.feed.hospital_columns
        )


def screen(
    feed: Feed,
    rows: DataFrame,
    deliveries: DataFrame | None = None,
    *,
    every_week: bool = False,
    carry: Sequence[str] | None = None,
) -> ValidatedBatch:
    """Clean and validate a feed's rows.

    Each file is deduplicated to its first row per hospital, or per hospital and week if ``every_week`` is set.
    A whole file is rejected if any retained row has an unparseable cell. For CSV input, it is also
    rejected if it has a ``malformed`` record or ``absent_columns``.

    ``deliveries`` is the file manifest, which ensures empty files are included. Rating files require it for their
    snapshot date. ``carry`` lists the stored columns to retain in addition to the key, and
    defaults to the fact table's value columns.
    """
    if every_week and feed.is_snapshot:
        raise ValueError("Only capacity files can hold several weeks.")
    if deliveries is None:
        if feed.is_snapshot:
            raise ValueError(
                "Rating files need their snapshot dates: give the list of deliveries."
            )
        deliveries = empty_dataframe(rows.sparkSession, FEED_FILES.schema)
    if "malformed" not in rows.columns:
        rows = rows.withColumn("malformed", F.lit(False))
    typed = reading(feed).apply(rows)
    carry = feed.facts.values if carry is None else carry

    date_columns = [] if feed.is_snapshot else [feed.facts.date_column]
    projected = typed.select(
        "hospital_id",
        "file_id",
        "row_id",
        "unreadable",
        "malformed",
        *date_columns,
        *carry,
    )
    dedupe_keys = ["hospital_id", "file_id", *(date_columns if every_week else [])]
    # Rows that can't be loaded have a null hospital_id. Keep them as one group so they are still counted.
    first_rows = first_per_key(
        projected,
        dedupe_keys,
        "row_id",
        rows_read=F.count("*"),
        malformed=F.bool_or("malformed"),
    )
    if set(MEASURES) <= set(carry):
        first_rows = repair_measures(first_rows).drop("repairs")
    folder = create_scratch_folder(rows.sparkSession, f"{feed.name}-batch")
    masked_dates = {
        name: F.when(all_not_null("hospital_id"), F.col(name)) for name in date_columns
    }
    first_rows = materialize(first_rows.withColumns(masked_dates), folder)
    files = materialize(_validate_files(feed, first_rows, deliveries), folder)
    deduplicated = first_rows.filter(F.col("hospital_id").isNotNull()).drop(
        "rows_read", "unreadable", "malformed"
    )
    return ValidatedBatch(feed, files, deduplicated, typed, every_week, folder)


def _validate_files(
    feed: Feed, first_rows: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one row per file that has rows or is in this feed's manifest, with its rejection reason, if any."""
    has_missing_columns = (
        F.size("absent_columns") > 0
        if "absent_columns" in deliveries.columns
        else F.lit(False)
    )
    manifest = deliveries.select(
        "file_id",
        "file_name",
        (F.col("feed") == feed.name).alias("is_listed"),
        cells.snapshot_date(F.col("snapshot_date")).alias("rating_date"),
        has_missing_columns.alias("lacks_columns"),
    )
    # Union each file's manifest entry with its data rows, so a single aggregation covers both.
    file_stats = (
        union_by_name([first_rows, manifest])
        .groupBy("file_id")
        .agg(
            *[F.max(name).alias(name) for name in manifest.columns[1:]],
            F.sum("rows_read").alias("rows_read"),
            F.count("hospital_id").alias("rows_kept"),
            F.bool_or("malformed").alias("malformed"),
            F.bool_or(F.col("unreadable") & F.col("hospital_id").isNotNull()).alias(
                "unreadable"
            ),
            F.collect_set(feed.facts.date_column).alias("dates"),
        )
    )
    rejection_reason = (
        F.when(F.col("lacks_columns"), "absent_columns")
        .when(
            F.lit(feed.is_snapshot) & F.col("rating_date").isNull(), "no_snapshot_date"
        )
        .when(F.col("malformed"), "malformed_record")
        .when(F.col("unreadable"), "unreadable_cell")
    )
    return file_stats.filter(
        F.col("rows_read").isNotNull() | F.col("is_listed")
    ).select(
        "file_id",
        F.lit(feed.name).alias("feed"),
        "file_name",
        "rating_date",
        rejection_reason.alias("rejection"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        "rows_kept",
        "dates",
    )
