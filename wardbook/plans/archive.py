"""Archive delivered CSV files as landing tables for validation, lineage and reprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.csv_text import split_record
from wardbook.plans.checks import check_csv_health
from wardbook.schemas import CSV_FILES, CSV_RECORDS, FEED_FILES, FEEDS, Feed, TableSpec
from wardbook.scratch import materialize, create_scratch_folder
from wardbook.sources import csv
from wardbook.sources.table import Table, empty_dataframe

# row_id = file_id * ROWS_PER_FILE + the row's position in the file.
ROWS_PER_FILE = 10**11


def land_files(
    spark: SparkSession, folder: str, feed: Feed, sources: Sequence[csv.CsvFile]
) -> DataFrame:
    """Append CSV files to the landing tables in ``folder`` and return a health report per file.

    Every line of every file goes to ``csv_files`` and ``csv_records``. Parsable files are also registered
    in ``feed_files``, and their used columns go to the feed's landing table. Files are registered before
    their rows are written, so an interrupted run leaves files that appear empty and is safe to retry.
    """

    def get_table(spec: TableSpec) -> Table:
        return Table(spark, f"{folder}/{spec.name}")

    def append_rows(spec: TableSpec, df: DataFrame, *extra_columns: str) -> None:
        aligned_df = df.unionByName(
            empty_dataframe(spark, spec.schema), allowMissingColumns=True
        )
        get_table(spec).append(aligned_df.select(*spec.columns, *extra_columns))

    for known_feed in FEEDS:
        if not get_table(known_feed.landed).exists:
            append_rows(
                known_feed.landed, empty_dataframe(spark, known_feed.landed.schema)
            )

    with create_scratch_folder(spark, "csv") as scratch_folder:
        files, records = csv.read_csv(
            spark, feed, sources, csv.next_file_id(get_table(CSV_FILES)), scratch_folder
        )
        files = materialize(files, scratch_folder)
        records = records.withColumn(
            "row_id", F.col("file_id") * ROWS_PER_FILE + F.col("row_id")
        )
        health = materialize(
            files.select("file_id", "file_name").join(
                check_csv_health(files, records), "file_id"
            )
        )
        parsable_files = files.join(health.filter("parsable"), "file_id", "left_semi")
        append_rows(CSV_FILES, files)
        append_rows(CSV_RECORDS, records, "line_number", "record_number")
        append_rows(FEED_FILES, parsable_files)
        append_rows(
            feed.landed,
            csv.extract_feed_rows(
                feed, records, csv.parse_headers(feed, parsable_files)
            ),
        )
    return health


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archived line as ``file_id``, ``line_number``, ``line_text`` and a nullable ``record_number``."""
    files, records = (
        Table(spark, f"{folder}/{spec.name}").read()
        for spec in (CSV_FILES, CSV_RECORDS)
    )
    headers = files.select(
        "file_id",
        F.col("header_text").alias("record_text"),
        F.lit(1).alias("line_number"),
        F.when(split_record(F.col("header_text")).isNotNull(), 0).alias(
            "record_number"
        ),
    )
    lines = F.posexplode(F.split("record_text", r"\r\n|\r|\n")).alias(
        "offset", "line_text"
    )
    return (
        headers.union(records.select(*headers.columns))
        .select("*", lines)
        .select(
            "file_id",
            (F.col("line_number") + F.col("offset")).alias("line_number"),
            "line_text",
            "record_number",
        )
    )
