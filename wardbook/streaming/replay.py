"""Replay archived landing files through a streaming job to rebuild its tables or test the job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.operators.reshape import union_by_name
from wardbook.schemas import Feed
from wardbook.scratch import create_scratch_folder
from wardbook.sources.folder import Tables
from wardbook.streaming.landing import read_landing


def replay(
    archive: Tables,
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = 2,
    newest_first: bool = False,
    cells: Sequence[str] | None = None,
) -> None:
    """Replay all archived files in up to ``deliveries`` batches, running the job to completion after each.

    ``start_query`` takes one stream per feed. The job stops after every delivery, so subsequent runs
    resume from its checkpoint. ``newest_first`` simulates late arrival of older files. If the job reads
    only some columns, list them in ``cells`` to avoid copying the rest.
    """
    spark = archive.spark
    feed_dfs = [archive.read(feed.landed) for feed in feeds]
    if cells is not None:
        feed_dfs = [
            df.select("row_id", "file_id", *[c for c in cells if c in df.columns])
            for df in feed_dfs
        ]
    file_filters = _build_file_range_filters(
        union_by_name(df.select("file_id") for df in feed_dfs), deliveries
    )
    with create_scratch_folder(spark, "landing") as landing_folder:
        for delivery_index, file_filter in enumerate(
            reversed(file_filters) if newest_first else file_filters
        ):
            for feed, df in zip(feeds, feed_dfs):
                df.filter(file_filter).write.parquet(
                    f"{landing_folder}/{feed.name}/delivery-{delivery_index}"
                )
            start_query(
                *[
                    read_landing(spark, feed, f"{landing_folder}/{feed.name}")
                    for feed in feeds
                ]
            ).awaitTermination()


def _build_file_range_filters(df: DataFrame, num_ranges: int) -> list[Column]:
    """Return non-overlapping ``file_id`` range filters that cover all files, in ascending order."""
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min("file_id"), F.max("file_id")).first()
    )
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [
        F.col("file_id").between(start, next_start - 1)
        for start, next_start in pairwise(boundaries)
    ]
