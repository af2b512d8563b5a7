"""Test writing and reading WARC files. All pages and deliberately corrupted archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyarrow import fs
from pyspark.sql import datasource

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    create_df,
    read_input_rows,
    get_executed_plan,
    write_tables,
)
from wardbook.llm import queries
from wardbook.llm.warc.archive import _commit_file, read_pages, write_pages
from wardbook.llm.warc.records import encode_record, read_records
from wardbook.llm.warc.source import WarcDataSource, read_warc

WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:\r\n http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\nWARC-Type: request\nWARC-Target-URI: http://b.example/\nContent-Length: 0\n\n\n\n",
]
THIRD_PARTY_ARCHIVE = b"".join(THIRD_PARTY_RECORDS)


def create_reader(path, **options):
    source = WarcDataSource({"path": str(path), **options})
    return source.reader(source.schema())


def test_round_trip_returns_full_payload_size_and_digest(spark, tmp_path, data_dir):
    htmls = [html for _, _, html in read_input_rows(data_dir, "pages", 3)] + [
        *EDGE_CASE_TEXTS,
        WARC_LIKE_PAYLOAD,
        "é" * 3_000_000,
    ] * 2
    urls = [
        "http://example.org/é x",
        None,
        "http://example.org/\r\nWARC-Type: forged",
        "",
    ]
    pages = [(1000 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    pages += [pages[-1], pages[-13]]

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    rows = [*pages, (None, None, "x")]
    assert_rows(
        queries.archived_pages(spark, write_tables(tmp_path, pages=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        "pages",
    )
    (tmp_path / "lost-attempt.warc.gz.open").write_bytes(b"half a record")
    write_pages(pages_df, tmp_path, min_revisit_bytes=3, file_bytes=1)
    restored_df = read_pages(spark, tmp_path).select("page_id", "refers_to", "payload")
    assert_rows(
        restored_df,
        [(1, None, b"ab"), (2, None, b"ab"), (3, None, b"abc"), (4, 3, b"abc")],
    )

    records = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    assert len(records) == 4 and all(
        record.startswith(b"WARC/1.1\r\n") for record in records
    )
    assert sum(record.endswith(b"\r\n\r\nabc\r\n\r\n") for record in records) == 1
    with pytest.raises(FileExistsError):
        write_pages(pages_df, tmp_path)


def test_commit_is_idempotent_and_raises_on_missing_file(tmp_path):
    (tmp_path / "a.warc.gz.open").write_bytes(b"records")
    for _ in range(2):
        _commit_file(fs.LocalFileSystem(), str(tmp_path / "a.warc.gz"))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "a.warc.gz": b"records"
    }
    with pytest.raises(FileNotFoundError):
        _commit_file(fs.LocalFileSystem(), str(tmp_path / "b.warc.gz"))


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_ARCHIVE)
    records_df = read_warc(spark, tmp_path)
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    predicates = [
        "record_type IN ('response', 'request') AND content_length > 0",
        "NOT startswith(target_uri, 'http://a')",
        "target_uri IS NULL AND length(payload) = 4",
    ]
    assert "response" not in get_executed_plan(
        read_warc(spark, tmp_path, predicates[0])
    )
    for predicate in predicates:
        assert_rows(
            read_warc(spark, tmp_path, predicate),
            list(map(tuple, in_memory_df.filter(predicate).collect())),
        )

    union_df = records_df.filter("record_type = 'request'").union(
        records_df.filter("record_type != 'request'")
    )
    for reused_df in (union_df, records_df):
        assert_rows(reused_df, list(map(tuple, in_memory_df.collect())))


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_ARCHIVE,
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(THIRD_PARTY_ARCHIVE),
    ],
    ids=["plain", "one member per record", "one member"],
)
def test_reads_third_party_archives(content):
    actual = [
        (record.headers.get("warc-target-uri"), *record.read_content())
        for record in read_records(io.BytesIO(content))
    ]
    assert actual == [
        (None, None, b"info"),
        ("http://a.example/", "HTTP/1.1 200 OK", b"body"),
        ("http://b.example/", None, b""),
    ]
    assert len(list(read_records(io.BytesIO(content)))) == 3


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random.Random(1).randbytes(50_000))
    )
    corrupt_record[-20_000:] = bytes(20_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"kept")
    )
    reader = create_reader(tmp_path)
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        list(reader.read(*reader.partitions()))

    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "metadata"), payload_filter]
    ) == [payload_filter]
    assert [
        batch["payload"].to_pylist() for batch in reader.read(*reader.partitions())
    ] == [[b"kept"]]


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-8],
        THIRD_PARTY_RECORDS[1][:30],
        encode_record({}, b"abc")[:-3],
        b"<html>",
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises((EOFError, ValueError)):
        list(read_records(io.BytesIO(content)))


def test_small_files_share_a_partition_and_large_files_get_their_own(tmp_path):
    for name, size in {
        "a": 3_000_000,
        "b": 2_000_000,
        "c": 10,
        "d": 10,
        "e": 10,
    }.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    partitions = create_reader(tmp_path, partition_bytes="1000000").partitions()
    assert [
        "".join(file[-6] for file in partition.files) for partition in partitions
    ] == ["a", "b", "cde"]
