"""Test CSV text and file parsing against a character-by-character reference parser. All data is synthetic."""

import gzip
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from wardbook.functions import csv_text
from wardbook.plans.archive import read_archived_lines, land_files
from wardbook.plans.loads import load_rating_file
from wardbook.schemas import RATING
from wardbook.sources.csv import CsvFile, extract_feed_rows, parse_headers, read_csv

HEADER = ",".join(RATING.headers.values())
LINE_ENDS = ("\r\n", "\n", "\r")


def reference_parse_csv(text: str) -> list[tuple[str, list[str] | None]]:
    """Parse CSV text into (raw record, cells) pairs. Cells are None if the record's quoting is malformed."""
    records = []
    raw = ""
    cells = [""]
    state = "start"
    is_malformed = False
    for char in re.findall("\r\n|.", text, re.DOTALL):
        if char in LINE_ENDS and state != "quoted":
            records.append((raw, None if is_malformed else cells))
            raw = ""
            cells = [""]
            state = "start"
            is_malformed = False
            continue
        raw += char
        if char == "," and state != "quoted":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            cells[-1] += char
            is_malformed |= state == "closed" and char != '"'
            state = (
                "quoted"
                if state == "quoted" or (state, char) == ("closed", '"')
                else "plain"
            )
    return records + [
        (raw, None if is_malformed or state == "quoted" else cells)
    ] * bool(raw)


def read_records(spark, *paths) -> list[tuple]:
    files_df, records_df = read_csv(spark, RATING, [CsvFile(path) for path in paths])
    headers = collect_tuples(files_df, "file_id", F.lit(0), "header_text")
    return sorted(
        headers + collect_tuples(records_df, "file_id", "row_id", "record_text")
    )


def test_split_record_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for size in range(1, 8)
        for chars in itertools.product('a,"', repeat=size)
    ]
    cells = F.transform(
        csv_text.split_record(F.col("text")), lambda cell: csv_text.unquote(cell)
    )
    actual = dict(
        collect_tuples(
            spark.createDataFrame([(text,) for text in texts], "text string"),
            "text",
            cells,
        )
    )
    assert actual == {text: reference_parse_csv(text)[0][1] for text in texts}


def test_large_cells_do_not_cause_stack_overflow(spark):
    text = '"' + 'a""\n' * 200_000 + '",' + '"b",' * 50_000 + "c"
    text_col = F.col("text")
    exprs = [
        F.size(csv_text.split_record(text_col)),
        csv_text.opens_quote(text_col),
        csv_text.keeps_quote_open(text_col),
    ]
    assert collect_tuples(spark.createDataFrame([(text,)], "text string"), *exprs) == [
        (50_002, False, False)
    ]


@pytest.mark.parametrize("blocks", ["100", "1"])
def test_record_boundaries_are_independent_of_input_splits(
    spark, settings, tmp_path, blocks
):
    settings(
        {
            "spark.sql.files.minPartitionNum": blocks,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng, expected, paths = random.Random(3), [], []
    for file_id in range(1, 19):
        line_end_weights = [rng.choice([0.1, 3]) for _ in LINE_ENDS]
        fragments = [
            "a",
            ",",
            '"',
            "é",
            *LINE_ENDS,
            *[f',"x{end}""{end}",' for end in LINE_ENDS],
        ]
        weights = [
            6,
            3,
            rng.choice([0, 0.3, 1, 4]),
            1,
            *line_end_weights,
            0.1,
            0.1,
            0.1,
        ]
        text = "".join(rng.choices(fragments, weights, k=200)) + rng.choice(
            ["a", "a\r"]
        )
        paths.append(tmp_path / f"{file_id}.csv")
        paths[-1].write_bytes(text.encode())
        valid_records = [
            raw
            for raw, _ in itertools.takewhile(
                lambda record: record[1], reference_parse_csv(text)
            )
        ]
        unparsed_lines = list(enumerate(text.splitlines()))[
            sum(len(f"{raw}.".splitlines()) for raw in valid_records) :
        ]
        expected += [
            (file_id, row_id, raw)
            for row_id, raw in [*enumerate(valid_records), *unparsed_lines]
        ]
    assert read_records(spark, *paths) == expected


@pytest.mark.parametrize(
    "later", ["none", '"spoiled'], ids=["never closed", "badly closed"]
)
def test_malformed_quote_rejects_file_but_archives_all_lines(
    spark, warehouse, tmp_path, later
):
    lines = [
        HEADER,
        '000000,"two',
        'lines",b,Yes,3',
        *[f"{n:06d},a,b,Yes,3" for n in range(1, 1000)],
        "",
        "",
    ]
    lines[4], lines[900] = '000002,"stray,b,Yes,3', f"000900,{later},b,Yes,3"
    (tmp_path / "ratings.csv").write_text("\n".join(lines) + "\n")
    health_df = land_files(
        spark, warehouse.path, RATING, [CsvFile(tmp_path / "ratings.csv", "2023-01-01")]
    )
    assert collect_tuples(health_df, "records", "parsable") == [(1000, False)]
    record_numbers = [0, 1, 1, 2] + [None] * 1000
    archived_df = read_archived_lines(spark, warehouse.path).orderBy("line_number")
    assert collect_tuples(archived_df.drop("file_id")) == list(
        zip(itertools.count(1), lines, record_numbers)
    )
    load_result = load_rating_file(warehouse, "2023-01-01", tmp_path / "ratings.csv")
    assert collect_tuples(load_result.report, "rejection") == [("malformed_record",)]


def test_loads_file_with_cr_line_endings(warehouse, tmp_path):
    lines = [f"{HEADER},unused", *[f"00000{n},a,b,Yes,3,x" for n in range(3)]]
    (tmp_path / "ratings.csv.gz").write_bytes(gzip.compress("\r".join(lines).encode()))
    load_result = load_rating_file(warehouse, "2023-01-01", tmp_path / "ratings.csv.gz")
    assert collect_tuples(
        load_result.report, "accepted", "rows_read", "facts_inserted"
    ) == [(True, 3, 3)]


def test_reads_gzip_file_with_crlf_and_bom(spark, tmp_path):
    text = f'\ufeff{HEADER}\r\n010001,"two\r\nlines"," a, ""b"" \\",Yes,"3"\r\n\r\n010002\r\n'
    (tmp_path / "ratings.csv.gz").write_bytes(gzip.compress(text.encode()))
    files_df, records_df = read_csv(
        spark, RATING, [CsvFile(tmp_path / "ratings.csv.gz")]
    )
    assert collect_tuples(
        extract_feed_rows(RATING, records_df, parse_headers(RATING, files_df)).orderBy(
            "row_id"
        )
    ) == [
        (1, 1, "010001", "two\r\nlines", ' a, "b" \\', "Yes", "3", False),
        (3, 1, "010002", None, None, None, None, False),
    ]


def test_paths_are_not_globbed_and_may_repeat(spark, tmp_path):
    special_path, empty_path = (
        tmp_path / "week [1] 50% {é}*#?.csv",
        tmp_path / "empty.csv",
    )
    special_path.write_text("h\nr")
    empty_path.write_text("")
    assert read_records(spark, special_path, empty_path, special_path) == [
        (1, 0, "h"),
        (1, 1, "r"),
        (2, 0, None),
        (3, 0, "h"),
        (3, 1, "r"),
    ]


def test_missing_file_or_empty_file_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, RATING, [CsvFile(tmp_path / "absent.csv")])
    with pytest.raises(ValueError, match="at least one"):
        read_csv(spark, RATING, [])
