"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import string
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.warc.records import encode_record
from wardbook.llm.warc.source import resolve_filesystem, read_warc
from wardbook.llm.workers import ship_package
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder

_PAGE_ID_HEADER = "WARC-Page-ID"
# The profile that the WARC 1.1 standard defines for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_IN_PROGRESS_SUFFIX = ".open"
_ROWS_PER_BATCH = 256


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a folder with no existing archives.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes a ``response`` and
    the rest become ``revisit`` records. A null ``html`` is written as an empty payload and a null ``url`` as
    ``about:blank``. A page with a null id is always a response. Duplicate rows produce duplicate records.

    Tasks write to temporary files that readers ignore. A second job renames the files of successful task attempts.
    """
    filesystem, folder = resolve_filesystem(str(path))
    filesystem.create_dir(folder)
    if any(
        file.base_name.endswith(".warc.gz")
        for file in filesystem.get_file_info(fs.FileSelector(folder))
    ):
        raise FileExistsError(f"{path} holds archives already")
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        records = (_encode_page_record(date, **row) for row in rows)
        for first_record in records:
            file_path = f"{folder}/part-{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                file_path + _IN_PROGRESS_SUFFIX, compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < file_bytes and (record := next(records, None)):
                    bytes_written += file.write(record)
            yield pa.record_batch({"name": [file_path]})

    ship_package(pages.sparkSession)
    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_files, "name string"
    )
    with create_scratch_folder(pages.sparkSession, "archive-names") as manifest_folder:
        materialize(manifest, manifest_folder).foreach(
            lambda row: _commit_file(filesystem, row.name)
        )


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, original page id (``refers_to``) and full ``payload``.

    If given, the ``payload_exprs`` columns replace ``payload``. They are computed from it once per response, so
    only their results are shuffled in the join with revisits. A revisit whose response is missing gets nulls.
    """
    record_type = F.col("record_type")
    page_id = F.col("page_id").try_cast("long")
    read = partial(read_warc, spark, path, headers={"page_id": _PAGE_ID_HEADER})
    payload_columns = [expr.alias(name) for name, expr in payload_exprs.items()] or [
        "payload"
    ]
    responses = (
        read(record_type == "response")
        .select("record_id", page_id.alias("refers_to"), *payload_columns)
        .distinct()
    )

    response_id = F.when(record_type == "revisit", F.col("refers_to")).otherwise(
        F.col("record_id")
    )
    pages = read(record_type.isin("response", "revisit"), payloads=False).select(
        page_id.alias("page_id"),
        F.col("target_uri").alias("url"),
        record_type,
        response_id.alias("record_id"),
    )
    resolved = join_lookup(pages, responses, ["record_id"], "left").drop("record_id")
    return resolved.withColumn(
        "refers_to", F.when(record_type == "revisit", F.col("refers_to"))
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 Base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        (string.digits + string.ascii_uppercase)[:32],
        string.ascii_uppercase + "234567",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and the id of the ``original`` page it duplicates, matching on digest alone."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    eligible = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    originals = eligible.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    revisits = join_lookup(eligible, originals.filter("copies > 1"), ["digest"]).filter(
        "page_id != original"
    )
    return hashed_pages.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "original"
    )


def _commit_file(filesystem: fs.FileSystem, path: str) -> None:
    """Rename a temporary file to its final path. Idempotent, since a failed task attempt may already have done so."""
    if not filesystem.get_file_info(path).is_file:
        filesystem.move(path + _IN_PROGRESS_SUFFIX, path)


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page} {digest}').urn}>"

    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(headers, http_head.encode() + (b"" if is_revisit else payload))
