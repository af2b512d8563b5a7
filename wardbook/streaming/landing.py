"""Read a feed's landing directory as a stream and process it in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardbook.schemas import Feed
from wardbook.sources.files import Location
from wardbook.sources.table import Step


def read_landing(
    spark: SparkSession, feed: Feed, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the feed's rows from Parquet files that arrive in ``folder`` or its subdirectories.

    Jobs that validate whole files need all rows of a file to arrive atomically. Stage a delivery elsewhere,
    in as many part files as needed, then move its directory in. ``max_batch_bytes`` splits a backlog into
    micro-batches of roughly that size. This can split a delivery, so use it only for monitoring jobs.
    """
    reader = spark.readStream.schema(feed.landed.schema).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(str(folder))


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Step], object],
    folder: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch. A failed batch is replayed with the same step.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. If None, the query processes
    all available data and stops. On restart, it resumes from its checkpoint in ``folder``.
    """
    checkpoint = Location(stream.sparkSession, f"{folder}/checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are scoped to a checkpoint, so pair them with the query id, which has the same lifetime.
        batch_handler(
            batch_df,
            Step(json.loads((checkpoint / "metadata").read_text())["id"], batch_id),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=str(checkpoint))
