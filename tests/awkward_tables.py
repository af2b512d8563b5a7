"""Small test tables dominated by edge cases. All data is synthetic, and much of it is deliberately malformed."""

import datetime as dt
import random

from tests.support import day, feed_file_row, stored_rating_row, weekly_row
from wardbook.schemas import (
    CAPACITY,
    MEASURE_SOURCE_COLUMNS,
    MEASURES,
    POINT_SOURCE_COLUMN,
    RATING,
)

VALID_IDS = [
    "000000",
    "000001",
    "032767",
    "032768",
    "123456",
    "500000",
    "777777",
    "999999",
]
INVALID_IDS = [
    None,
    "",
    "NA",
    "12345",
    "1234567",
    " 123456",
    "123456\n",
    "12345F",
    "１２３４５６",
]
TEXTS = [
    None,
    "",
    "NA",
    "na",
    " ",
    "TX",
    "tx",
    " TX",
    'St "A", B',
    "line\nbreak",
    "back\\slash",
    "007",
    "病院 🏥",
]
WEEKS = [
    "2022-12-02",
    "12/2/2022",
    "2022/12/02",
    "2022-11-25",
    "2024-11-01",
    "2024/11/3",
    "2/29/2024",
    "1/6/2023",
]
BAD_WEEKS = [
    "2023-02-30",
    "2022-12-2",
    " 2022-12-02",
    "2022-12-02T00:00",
    "13/1/2023",
    "soon",
]
AMOUNTS = [
    None,
    "",
    "NaN",
    "0",
    "-0",
    "-999999",
    "0.1",
    "0.7",
    "0.8",
    " 3 ",
    "+07.",
    "-.5",
    "1.2e1",
    "5.0000005",
    "40",
]
BAD_AMOUNTS = [
    "1,204",
    "1e12",
    "999999999999.9999995",
    "\t3",
    "１２",
    "Infinity",
    "1d",
    ".",
    "0x10",
]
POINTS = [
    None,
    "NA",
    "POINT (-86.5 32.5)",
    "POINT (-86.50 +32.5000000) approx",
    "POINT (-86.0000005\t32.0000004)",
    "POINT (999.9999994 -99.9999994)",
    "POINT (-86 32)",
    "point (-86.5 32.5)",
    " POINT (-86.5 32.5)",
]
BAD_POINTS = ["POINT (-80.0 100.5)", "POINT (1000.0 1.0)", "POINT (1.0 99.9999995)"]
FLAGS = [None, "NA", "Yes", " no ", "T", "0", "TRUE"]
BAD_FLAGS = ["maybe", "on", "\tyes", "Not Available"]
SCORES = [None, "", "Not Available", "3", " +4 ", "05", "0", "-1"]
BAD_SCORES = ["3.5", "not available", "2147483648"]
COORDINATES = [
    (None, None),
    (30.0, None),
    (0, 0),
    (90, 10),
    (90, -170),
    (10, 180),
    (10.05, -179.99),
    (-95.5, 30.0),
]
COORDINATES += [(30 + step * 0.11, -97.0625) for step in range(6)]
SNAPSHOTS = [
    "2022-12-02",
    "2023-03-01",
    "2024-11-01",
    "2023-03-01",
    "2021-01-01",
    "2024-02-30",
    None,
    "2023-3-1",
]
CAPACITY_FILES = range(1, 13)
RATING_FILES = range(21, 37)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    # Files 12 and 36 have rows but no feed_files entry; files 13, 37 and 38 have an entry but no rows.
    received_dates = {
        n: day("2023-01-01") + dt.timedelta(rng.randrange(40)) for n in range(1, 12)
    }
    feed_files = [
        feed_file_row(n, "capacity", received_on=date)
        for n, date in received_dates.items()
    ]
    feed_files += [
        feed_file_row(n, "rating", SNAPSHOTS[n % len(SNAPSHOTS)]) for n in range(21, 36)
    ]
    feed_files += [
        feed_file_row(13, "capacity"),
        feed_file_row(37, "rating", "2023-05-01"),
        feed_file_row(38, "rating"),
    ]
    feed_files += [feed_file_row(40, "other")]
    csv_files, csv_records = _generate_csv_tables(rng, feed_files)
    return {
        **_generate_stored_tables(rng),
        "feed_files": feed_files,
        "capacity_feed": _number_and_shuffle(
            rng, [_capacity_row(rng, n) for n in CAPACITY_FILES for _ in range(25)]
        ),
        "rating_feed": _number_and_shuffle(
            rng, [_rating_row(rng, n) for n in RATING_FILES for _ in range(12)]
        ),
        "csv_files": csv_files,
        "csv_records": _number_and_shuffle(rng, csv_records),
    }


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    hospital_ids = [
        *VALID_IDS[:6],
        "12345F",
        "",
        *[f"{n:06d}" for n in range(200000, 200030)],
    ]
    hospitals = [
        {
            "id": hospital_id,
            **{
                name: rng.choice(TEXTS)
                for name in ("name", "type_of_hospital", "type_of_ownership", "fips")
            },
            "state": rng.choice([None, "TX", "TX", "TX", "tx", ""]),
            "zip": rng.choice([None, "", "00501", "00501 "]),
            "address": rng.choice(
                [None, " \t", "1 Elm St", " 1  ELM\r\nst ", "É Road", "é road", "2 Oak"]
            ),
            **dict(zip(("latitude", "longitude"), rng.choice(COORDINATES))),
            "emergency_service": rng.choice([None, True, True, False]),
        }
        for hospital_id in hospital_ids
    ]
    reporting_ids = [*hospital_ids[:-3], "777777", "orphan"]
    weeks = [
        day("2022-12-02") + dt.timedelta(days)
        for days in (*range(-140, 29, 7), -5, -57)
        if days != -14
    ]
    measure_values = [None, 0, 0.9, 1, 1, 2.7, 3, 9, 10, 10, 30.000001, -1]
    weekly_beds = [
        weekly_row(
            hospital_id, week, **{name: rng.choice(measure_values) for name in MEASURES}
        )
        for hospital_id in reporting_ids
        for week in weeks
        if rng.random() < 0.7
    ]
    ratings = [
        stored_rating_row(hospital_id, date, rng.choice([-1, 0, 3, 4, 5]))
        for hospital_id in reporting_ids
        for date in ("2021-01-01", "2022-10-07", "2022-12-02", "2023-03-01")
        if rng.random() < 0.5
    ]
    return {
        "hospitals": hospitals,
        "weekly_beds": weekly_beds,
        "quality_ratings": ratings,
    }


def _random_cell(
    rng: random.Random, file_id: int, valid_values: list, invalid_values: list
):
    return rng.choice(
        invalid_values if file_id % 3 == 0 and rng.random() < 0.04 else valid_values
    )


def _random_hospital_id(rng: random.Random) -> str | None:
    return rng.choice(VALID_IDS if rng.random() < 0.7 else INVALID_IDS)


def _capacity_row(rng: random.Random, file_id: int) -> dict:
    return {
        "file_id": file_id,
        "hospital_pk": _random_hospital_id(rng),
        "collection_week": _random_cell(rng, file_id, [*WEEKS, None, "N/A"], BAD_WEEKS),
        POINT_SOURCE_COLUMN: _random_cell(rng, file_id, POINTS, BAD_POINTS),
        **{
            column: _random_cell(rng, file_id, AMOUNTS, BAD_AMOUNTS)
            for column in MEASURE_SOURCE_COLUMNS.values()
        },
        **{
            column: rng.choice(TEXTS)
            for column in ("hospital_name", "state", "address", "zip")
            if rng.random() < 0.2
        },
    }


def _rating_row(rng: random.Random, file_id: int) -> dict:
    return {
        "file_id": file_id,
        "facility_id": _random_hospital_id(rng),
        "hospital_type": rng.choice(TEXTS),
        "hospital_ownership": rng.choice(TEXTS),
        "emergency_services": _random_cell(rng, file_id, FLAGS, BAD_FLAGS),
        "hospital_overall_rating": _random_cell(rng, file_id, SCORES, BAD_SCORES),
    }


def _generate_csv_tables(
    rng: random.Random, feed_files: list[dict]
) -> tuple[list[dict], list[dict]]:
    def to_csv_line(cells: list) -> str:
        texts = [cell or "" for cell in cells]
        needs_quotes = [
            rng.random() < 0.1 or any(char in text for char in ',"\n') for text in texts
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if q else text
            for text, q in zip(texts, needs_quotes)
        )

    files = []
    records = [{"file_id": 99, "record_text": "of,no,file"}]
    for file in feed_files:
        file_id = file["file_id"]
        feed, make_row = (
            (CAPACITY, _capacity_row)
            if file["feed"] == "capacity"
            else (RATING, _rating_row)
        )
        columns = rng.sample(
            list(feed.headers), len(feed.headers) - (file_id % 10 == 5)
        )
        header = to_csv_line(
            [*map(feed.headers.get, columns), "extra, unused", feed.headers[columns[0]]]
        )
        header_overrides = {
            2: "﻿" + header,
            10: None,
            28: "",
            31: '"unclosed,' + header.replace('"', ""),
        }
        files.append({**file, "header_text": header_overrides.get(file_id, header)})
        if file_id in (*CAPACITY_FILES, *RATING_FILES):
            rows = [
                [*map(make_row(rng, file_id).get, columns), 'a"b', "second of its name"]
                for _ in range(10)
            ]
            malformed_lines = {7: ['a,"b'], 11: ['"a"b,c'], 34: ["," * 40]}.get(
                file_id, []
            )
            texts = [
                to_csv_line(rows[0][:-4]),
                "",
                '""',
                *map(to_csv_line, rows[1:]),
                *malformed_lines,
            ]
            records += [{"file_id": file_id, "record_text": text} for text in texts]
    return files, records


def _number_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_ids = [{**row, "row_id": 3 * index} for index, row in enumerate(rows)]
    return rng.sample(rows_with_ids, len(rows_with_ids))
