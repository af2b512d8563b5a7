"""CSV ingestion: split files into records and parse the records into a feed's columns.

A delivery consists of two DataFrames: ``files`` has one row per file, with its header, and ``records`` has
the raw text of each data record. Files with different columns can be read in a single scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.functions import csv_text
from wardbook.operators.dedupe import last_per_key
from wardbook.operators.lookup import join_lookup
from wardbook.operators.reshape import union_by_name
from wardbook.schemas import CSV_FILES, CSV_RECORDS, Feed
from wardbook.scratch import materialize
from wardbook.sources.files import Location, TemporaryFolder
from wardbook.sources.table import Table

_FILE_LIST_SCHEMA = "array<struct<file_id: long, feed: string, snapshot_date: string, file_name: string, uri: string>>"
_HEAD_BYTES = 1 << 16


@dataclass(frozen=True)
class CsvFile:
    """A CSV file to load. Rating files also require a snapshot date in ``yyyy-MM-dd`` format."""

    path: str
    snapshot_date: str | None = None


def read_csv(
    spark: SparkSession,
    feed: Feed,
    sources: Sequence[CsvFile],
    first_file_id: int = 1,
    folder: TemporaryFolder | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read optionally compressed UTF-8 files as ``(files, records)``, assigning file ids in input order.

    LF, CRLF and CR line endings are supported. Each record has the 1-based ``line_number`` of its first line
    and a ``record_number`` (0 for the header). From a file's first record with malformed quoting onward, record
    boundaries are ambiguous, so each line becomes a row with a null ``record_number``; loads reject such files.
    Records are materialized in ``folder``, or by default in scratch space kept until the application ends.
    """
    if not sources:
        raise ValueError("Give the path of at least one CSV file.")
    manifest = []
    paths_by_separator = {"\n": set(), "\r": set()}
    for file_id, source in enumerate(sources, start=first_file_id):
        location = Location(spark, source.path)
        if not location.is_file():
            raise FileNotFoundError(f"There is no file at {source.path}.")
        path_fields = {"file_name": str(location), "uri": location.uri}
        manifest.append(
            {
                "file_id": file_id,
                "feed": feed.name,
                "snapshot_date": source.snapshot_date,
                **path_fields,
            }
        )
        paths_by_separator[_detect_line_separator(location)].add(
            re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))
        )
    # Build from a literal because createDataFrame would start Python workers.
    manifest_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(manifest)), _FILE_LIST_SCHEMA))
    )

    lines_df = union_by_name(
        _scan_lines(spark, sorted(paths), separator)
        for separator, paths in paths_by_separator.items()
        if paths
    )
    raw_records_df = materialize(_assemble_records(lines_df, folder), folder)
    headers_df = raw_records_df.filter(F.col("row_id") == 0).select(
        "uri", F.col("record_text").alias("header_text")
    )
    files_df = manifest_df.join(headers_df, "uri", "left").withColumn(
        "received_on", F.current_date()
    )
    records_df = join_lookup(
        raw_records_df.filter(F.col("row_id") > 0),
        manifest_df.select("uri", "file_id"),
        ["uri"],
    )
    return files_df.select(*CSV_FILES.columns), records_df.select(
        *CSV_RECORDS.columns, "line_number", "record_number"
    )


def next_file_id(files_table: Table) -> int:
    """Return the highest file id plus one, or 1 if the table is empty or doesn't exist."""
    max_file_id = (
        files_table.read().agg(F.max("file_id")).first()[0]
        if files_table.exists
        else None
    )
    return (max_file_id or 0) + 1


def parse_headers(feed: Feed, files_df: DataFrame) -> DataFrame:
    """Filter to the feed's files and parse their headers.

    Adds ``header_columns`` (the column count), ``absent_columns`` (required columns missing from the
    header) and ``positions`` (the 0-based index of each required column, or -1 if missing).
    """
    required_headers = list(feed.headers.values())
    parsed_df = files_df.filter(F.col("feed") == feed.name).withColumn(
        "names", csv_text.parse_header_names(F.col("header_text"))
    )
    return parsed_df.withColumns(
        {
            "header_columns": F.size("names"),
            "absent_columns": F.sort_array(
                F.array_except(F.lit(required_headers), "names")
            ),
            "positions": F.array(
                *[
                    (F.array_position("names", name) - 1).cast("int")
                    for name in required_headers
                ]
            ),
        }
    ).drop("names", "header_text")


def split_records(records_df: DataFrame, file_layouts_df: DataFrame) -> DataFrame:
    """Split the given files' non-empty records into ``cells`` and add ``short`` and ``malformed`` flags."""
    fields = F.col("cells")
    expected_count = F.col("header_columns")
    non_empty_df = records_df.filter(F.col("record_text") != "")
    return (
        join_lookup(
            non_empty_df,
            file_layouts_df.select("file_id", "header_columns", "positions"),
            ["file_id"],
        )
        .withColumn("cells", csv_text.split_record(F.col("record_text")))
        .withColumn("short", fields.isNotNull() & (F.size(fields) < expected_count))
        .withColumn("malformed", fields.isNull() | (F.size(fields) > expected_count))
    )


def extract_feed_rows(
    feed: Feed, records_df: DataFrame, file_layouts_df: DataFrame
) -> DataFrame:
    """Extract the feed's required columns using each file's header positions, plus the ``malformed`` flag."""
    feed_columns = [
        csv_text.unquote(F.get("cells", F.col("positions")[index])).alias(name)
        for index, name in enumerate(feed.headers)
    ]
    return split_records(records_df, file_layouts_df).select(
        "row_id", "file_id", *feed_columns, "malformed"
    )


def _detect_line_separator(file: Location) -> str:
    """Choose the line separator, CR or LF, that keeps the scanned chunks short.

    Both produce the same lines, except that splitting on CR adds a trailing empty line if the file ends in LF.
    """
    head = file.read_head(_HEAD_BYTES)
    return (
        "\r"
        if head.count(b"\r") > 2 * head.count(b"\n") and not head.startswith(b"\n")
        else "\n"
    )


def _scan_lines(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    """Read each ``line`` with its file, block and position, and the line endings ``before`` and ``after`` it.

    Spark can split on any line ending but doesn't report which one it found, and quoted fields must preserve
    it. The scan therefore splits on one separator, then splits the resulting chunks on the other.
    """
    chunk = F.concat("value", F.lit(separator))
    # When splitting on CR, a chunk's leading LF belongs to the previous line's CRLF.
    leading_lf_pattern = r"(?:\A\n)?+" if separator == "\r" else ""
    raw_lines = F.regexp_extract_all(
        chunk, F.lit(rf"{leading_lf_pattern}[^\r\n]*+(?:\r\n|\r|\n)"), 0
    )
    needs_split = (
        F.contains(F.replace(chunk, F.lit("\r\n")), F.lit("\r"))
        if separator == "\n"
        else chunk.contains("\n")
    )
    raw_line = F.col("part")
    line = F.btrim("part", F.lit("\r\n"))
    return (
        spark.read.text(paths, lineSep=separator)
        .select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.explode(F.when(needs_split, raw_lines).otherwise(F.array(chunk))).alias(
                "part"
            ),
        )
        .select(
            "uri",
            "block",
            F.monotonically_increasing_id().alias("position"),
            F.when(
                F.lit(separator == "\r")
                & raw_line.startswith("\n")
                & (raw_line != "\n"),
                "\n",
            ).alias("before"),
            line.alias("line"),
            F.when(raw_line.endswith("\r\n"), "\r\n")
            .when(raw_line.endswith("\r"), "\r")
            .otherwise("\n")
            .alias("after"),
        )
    )


def _assemble_records(lines_df: DataFrame, folder: TemporaryFolder | None) -> DataFrame:
    """Assemble records with ``uri``, ``row_id`` (0 for the header), ``record_text``, and line and record numbers.

    Quoted fields may contain line breaks, but Spark's ``multiLine`` option reads each file in a single
    task. To keep files split into blocks, each block is evaluated for both start states, outside and
    inside a quoted field. A pass over one summary row per block then resolves the actual state.
    Lines are only concatenated for records with valid quoting.
    """
    line = F.col("line")
    opens_quote = F.col("opens")
    keeps_quote_open = F.col("keeps")
    block_window = Window.partitionBy("uri", "block").orderBy("position")
    file_window = Window.partitionBy("uri").orderBy("block")
    whole_file_window = Window.partitionBy("uri")

    quote_flags = {
        "opens": csv_text.opens_quote(line),
        "keeps": csv_text.keeps_quote_open(line),
    }
    lines_df = _propagate_quote_state(
        lines_df.withColumns(quote_flags), block_window
    ).withColumns(
        {
            "lines_so_far": F.row_number().over(block_window),
            "breaks_from_outside": csv_text.has_malformed_quoting(
                line, starts_inside=False
            ),
            "breaks_from_inside": csv_text.has_malformed_quoting(
                line, starts_inside=True
            ),
        }
    )
    for start_state, ends_in_quotes in (
        ("outside", opens_quote),
        ("inside", keeps_quote_open),
    ):
        is_continuation = F.col(f"continues_if_{start_state}")
        record_count = F.col(f"ended_if_{start_state}")
        is_malformed = F.when(is_continuation, F.col("breaks_from_inside")).otherwise(
            F.col("breaks_from_outside")
        )
        lines_df = lines_df.withColumns(
            {
                f"goes_on_if_{start_state}": ends_in_quotes,
                f"ended_if_{start_state}": F.count_if(~ends_in_quotes).over(
                    block_window
                ),
                f"continues_if_{start_state}": F.lag(
                    ends_in_quotes, 1, start_state == "inside"
                ).over(block_window),
            }
        ).withColumn(
            f"broken_if_{start_state}",
            F.min(
                F.when(is_malformed, record_count - (~ends_in_quotes).cast("long"))
            ).over(block_window),
        )
    lines_df = materialize(
        lines_df.drop("breaks_from_outside", "breaks_from_inside"), folder
    )

    def resolve_column(prefix: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(f"{prefix}_if_inside")).otherwise(
            F.col(f"{prefix}_if_outside")
        )

    record_count = resolve_column("ended")
    ends_in_quotes = resolve_column("goes_on")
    record_offset = F.col("ended_before")
    unterminated_index = F.when(
        ends_in_quotes & F.lead("block").over(file_window).isNull(), record_count
    )
    blocks_df = (
        _propagate_quote_state(
            last_per_key(
                lines_df.drop("before", "line", "after"), ["uri", "block"], "position"
            ),
            file_window,
        )
        .withColumn("starts_inside", F.lag(opens_quote, 1, False).over(file_window))
        .withColumn(
            "ended_before", F.sum(record_count).over(file_window) - record_count
        )
        .withColumn(
            "broken",
            record_offset + F.least(resolve_column("broken"), unterminated_index),
        )
        .select(
            "uri",
            "block",
            "starts_inside",
            "ended_before",
            (F.sum("lines_so_far").over(file_window) - F.col("lines_so_far")).alias(
                "lines_before"
            ),
            F.min("broken").over(whole_file_window).alias("first_broken"),
        )
    )

    record_number = record_offset + record_count - (~ends_in_quotes).cast("long")
    lines_df = lines_df.join(
        materialize(blocks_df, folder), ["uri", "block"]
    ).withColumns(
        {
            "line_number": F.col("lines_before") + F.col("lines_so_far"),
            "record_number": F.when(
                F.col("first_broken").isNull()
                | (record_number < F.col("first_broken")),
                record_number,
            ),
        }
    )
    is_multiline = F.col("record_number").isNotNull() & (
        resolve_column("continues") | ends_in_quotes
    )
    raw_line = F.concat_ws("", "before", line, "after").alias("text")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_number", raw_line)))
    record_text = F.btrim(F.array_join(sorted_lines["text"], ""), F.lit("\r\n"))
    multiline_records = lines_df.filter(is_multiline).groupBy("uri", "record_number")
    multiline_records = multiline_records.agg(
        F.min("line_number").alias("line_number"), record_text.alias("record_text")
    )
    single_line_records = (
        lines_df.filter(~is_multiline)
        .withColumnRenamed("line", "record_text")
        .select(*multiline_records.columns)
    )
    return single_line_records.union(multiline_records).withColumn(
        "row_id", F.coalesce("record_number", F.col("line_number") - 1)
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate ``opens`` and ``keeps`` over all text up to and including each segment (a line or block).

    The flags indicate whether the text ends inside a quoted field when it starts outside or inside one,
    respectively. Each segment resets, toggles or preserves the quote state, so the current state is
    the value at the last reset, flipped once for each subsequent toggle.
    """
    opens_quote = F.col("opens")
    keeps_quote_open = F.col("keeps")
    toggle_count = F.col("swaps")
    reset_offset = F.last(
        F.when(
            opens_quote == keeps_quote_open, opens_quote.cast("long") - toggle_count
        ),
        ignorenulls=True,
    ).over(window)

    def ends_in_quotes(start_state: int):
        return (F.coalesce("fixed", F.lit(start_state)) + toggle_count) % 2 == 1

    return (
        segments_df.withColumn(
            "swaps", F.count_if(opens_quote & ~keeps_quote_open).over(window)
        )
        .withColumn("fixed", reset_offset)
        .withColumns({"opens": ends_in_quotes(0), "keeps": ends_in_quotes(1)})
        .drop("swaps", "fixed")
    )
