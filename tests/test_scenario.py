"""End-to-end tests that load four synthetic CSV files through the CLI and compare with hand-computed results."""

import csv
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    capacity_row,
    day,
    rating_row,
    collect_tuples,
)
from wardbook import cli
from wardbook.plans import dashboard
from wardbook.queries import checks, maps, reports
from wardbook.schemas import (
    CAPACITY,
    HOSPITALS,
    MEASURES,
    QUALITY_RATINGS,
    RATING,
    WEEKLY_BEDS,
)
from wardbook.sources.warehouse import Warehouse

EARLIER = day("2022-09-23")
WEEK = day("2022-09-30")
HOSPITAL_LOCATIONS = {
    "010001": ("AL", "35004", "POINT (-86.5 32.5)"),
    "010002": ("AL", "35005", "POINT (-87.5 33.5)"),
    "010003": ("MA", "02114", "POINT (-72.0 42.0)"),
    "010004": ("MA", "02115", "POINT (-71.5 42.5)"),
    "010005": ("MA", "02116", "POINT (-71 42)"),
}


def make_capacity_report(hospital_id: str, week, measures: str, **overrides) -> dict:
    location = dict(
        zip(("state", "zip", "point"), HOSPITAL_LOCATIONS.get(hospital_id, ()))
    )
    return capacity_row(
        0,
        hospital_id,
        str(week),
        measures,
        hospital_name='St "A", B',
        **location | overrides,
    )


FIRST_WEEK = [
    make_capacity_report("010001", EARLIER, "100 80 10 5 20 10 8 2"),
    make_capacity_report("010001", WEEK, "1 1 1 1 1 1 1 1"),
    make_capacity_report("01001F", EARLIER, "1 1 1 1 1 1 1 1"),
    make_capacity_report("010002", "NA", "1 1 1 1 1 1 1 1"),
    make_capacity_report("010002", EARLIER, "50 60 10 5 10 5 4 1"),
    make_capacity_report("010003", EARLIER, "200 100 -999999 0 10 12 20 15"),
    make_capacity_report("010004", EARLIER, "40 30 0 0 10 3 31 4"),
    make_capacity_report("010005", EARLIER, "60 60 4 5 NA 2 6 2"),
]
SECOND_WEEK = [
    make_capacity_report("010001", WEEK, "100 90 10 5 20 10 10 4"),
    make_capacity_report("010002", WEEK, "50 30 10 0 10 5 30 3"),
    make_capacity_report("010003", WEEK, "200 150 0 0 10 8 20 5"),
    make_capacity_report("010004", EARLIER, "40 20 0 0 10 5 3 1", point="NA"),
]
SNAPSHOTS = {
    "2022-01-01": [
        rating_row(0, "010001", "3"),
        rating_row(0, "010002", "3", "No"),
        rating_row(0, "010003", "5", "NA"),
        rating_row(0, "010004", "Not Available"),
        rating_row(0, "010004", "1"),
        rating_row(0, "010009", "2"),
        rating_row(0, "01001F", "2"),
    ],
    "2022-09-30": [
        rating_row(0, "010001", "4"),
        rating_row(0, "010002", "Not Available", "No"),
    ],
}


def write_csv(path, feed, rows: list[dict]) -> str:
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows(
            [feed.headers.values(), *[map(row.get, feed.headers) for row in rows]]
        )
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("scenario")
    warehouse_dir = str(base_dir / "warehouse")
    capacity_paths = [
        write_csv(base_dir / f"{n}.csv", CAPACITY, rows)
        for n, rows in enumerate([FIRST_WEEK, SECOND_WEEK])
    ]
    assert cli.main(["create", warehouse_dir]) == 0
    assert cli.main(["load-capacity", warehouse_dir, *capacity_paths]) == 0
    for date, rows in SNAPSHOTS.items():
        assert (
            cli.main(
                [
                    "load-ratings",
                    warehouse_dir,
                    date,
                    write_csv(base_dir / f"{date}.csv", RATING, rows),
                ]
            )
            == 0
        )
    return warehouse_dir


def test_load_log_records_affected_row_counts(spark, folder):
    log_df = Warehouse(spark, folder).load_log.read().filter("accepted")
    counts_df = log_df.select("file_id", "hospitals_affected", "facts_inserted")
    assert_same_rows(counts_df, [(1, 5, 5), (2, 4, 3), (3, 5, 4), (4, 2, 1)])


def test_invalid_measures_are_nulled_and_corrections_ignored(spark, folder):
    assert_same_rows(
        Warehouse(spark, folder)
        .read(WEEKLY_BEDS, [EARLIER])
        .select("hospital_id", *MEASURES),
        [
            ("010001", 100, 80, 10, 5, 20, 10, 8, 2),
            ("010002", None, None, 10, 5, 10, 5, None, 1),
            ("010003", 200, 100, None, 0, None, None, 20, 15),
            ("010004", 40, 30, 0, 0, 10, None, None, None),
            ("010005", 60, 60, None, None, None, 2, None, 2),
        ],
    )


def test_each_feed_sets_its_own_hospital_columns(spark, folder):
    assert_same_rows(
        Warehouse(spark, folder)
        .read(HOSPITALS)
        .select("id", "name", "zip", "latitude", "emergency_service"),
        [
            ("010001", 'St "A", B', "35004", Decimal("32.5"), True),
            ("010002", 'St "A", B', "35005", Decimal("33.5"), False),
            ("010003", 'St "A", B', "02114", Decimal("42"), None),
            ("010004", 'St "A", B', "02115", None, True),
            ("010005", 'St "A", B', "02116", None, None),
            ("010009", None, None, None, True),
        ],
    )


def test_records_per_week(spark, folder):
    counts = collect_tuples(reports.records_per_week(spark, folder, WEEK))
    assert counts == [(EARLIER, 5, None, None, None), (WEEK, 3, 5, -2, -40.0)]
    assert collect_tuples(reports.week_summary(spark, folder, WEEK)) == [
        (WEEK, 3, 5, -2, -40.0, "-40.00%")
    ]
    assert collect_tuples(reports.week_summary(spark, folder, EARLIER)) == [
        (EARLIER, 5, None, None, None, None)
    ]
    assert collect_tuples(reports.week_summary(spark, folder, day("2022-10-01"))) == []


def test_bed_summary_is_sorted_by_week_descending(spark, folder):
    assert collect_tuples(reports.bed_summary(spark, folder, WEEK)) == [
        (WEEK, 350, 20, 275, 72, "Week 1", True),
        (EARLIER, 400, 20, 280, 48, "Week 2", False),
    ]


def test_beds_trend(spark, folder):
    axis_limits = (-4700, 5350, -972, 560)
    assert collect_tuples(reports.beds_trend(spark, folder, WEEK)) == [
        (EARLIER, 300, 28, *axis_limits),
        (WEEK, 350, 60, *axis_limits),
    ]


def test_rating_as_of_date_is_inclusive_for_covid_and_exclusive_for_occupancy(
    spark, folder
):
    assert_same_rows(
        reports.occupancy_by_rating(spark, folder, WEEK), [(3, 0.8), (5, 0.75)]
    )
    assert collect_tuples(reports.covid_by_rating(spark, folder, WEEK)) == [
        (EARLIER, 4, 8, 2, 0.25),
        (EARLIER, 5, 20, 15, 0.75),
        (WEEK, 3, 30, 3, 0.1),
        (WEEK, 4, 10, 4, 0.4),
        (WEEK, 5, 20, 5, 0.25),
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [(None, [(EARLIER, 28, 17), (WEEK, 60, 12)]), ([3], [(WEEK, 30, 3)]), ([], [])],
)
def test_covid_totals_are_filtered_by_rating(spark, folder, ratings, expected):
    assert (
        collect_tuples(reports.covid_totals(spark, folder, WEEK, ratings)) == expected
    )


def test_single_week_report_uses_partition_pruning(spark, folder):
    result_df = reports.covid_by_state(spark, folder, WEEK)
    assert_same_rows(result_df, [("AL", 40.0), ("MA", 20.0)])
    assert (
        "PartitionFilters: [isnotnull(collection_week"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (
            {},
            [
                ("010001", "Yes", 36.0, -82.0),
                ("010002", "No", 36.0, -82.0),
                ("010003", "No", 36.0, -82.0),
            ],
        ),
        (
            {"state": "AL"},
            [("010001", "Yes", 33.0, -87.0), ("010002", "No", 33.0, -87.0)],
        ),
        ({"state": "AL", "zip_code": "35005"}, [("010002", "No", 33.5, -87.5)]),
        ({"state": "MA", "emergency_only": True}, []),
    ],
)
def test_map_is_centered_on_filtered_hospitals(spark, folder, filters, expected):
    points_df = maps.emergency_map(spark, folder, **filters)
    assert_same_rows(
        points_df.select(
            "id", "emergency_service_text", "latitude_avg", "longitude_avg"
        ),
        expected,
    )


def test_republishing_overwrites_only_target_week(spark, folder, tmp_path):
    for week in (EARLIER, WEEK, WEEK):
        assert cli.main(["report", folder, str(week), str(tmp_path)]) == 0
    for week, expected in {
        EARLIER: [("AL", 8.0), ("MA", 20.0)],
        WEEK: [("AL", 40.0), ("MA", 20.0)],
    }.items():
        assert_same_rows(
            dashboard.read_weekly_report(spark, tmp_path, week)["covid_by_state"],
            expected,
        )


def test_queries_accept_cli_options(spark, folder, tmp_path):
    output_path = str(tmp_path / "totals")
    assert (
        cli.main(
            [
                "query",
                "covid_totals",
                folder,
                "--week",
                str(WEEK),
                "--ratings",
                "3",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [(WEEK, 30, 3)]


def test_loaded_tables_pass_audit(folder):
    assert cli.main(["audit", folder]) == 0


def test_rejected_file_is_reported_and_sets_exit_code(spark, folder, tmp_path, capsys):
    path = write_csv(
        tmp_path / "bad.csv",
        RATING,
        [rating_row(0, "010001", "5"), rating_row(0, "010002", "three")],
    )
    assert cli.main(["load-ratings", folder, "2022-06-01", path]) == cli.EXIT_BAD_DATA
    assert "unreadable_cell" in capsys.readouterr().out
    assert Warehouse(spark, folder).read(QUALITY_RATINGS).count() == 5


def test_landed_files_can_be_validated_and_backfilled(spark, folder, tmp_path):
    landing_dir = str(tmp_path / "landed")
    capacity_paths = [
        write_csv(tmp_path / f"{n}.csv", CAPACITY, rows)
        for n, rows in enumerate([FIRST_WEEK, SECOND_WEEK])
    ]
    ratings_path = write_csv(tmp_path / "ratings.csv", RATING, SNAPSHOTS["2022-01-01"])
    assert (
        cli.main(["land", landing_dir, *capacity_paths, ratings_path])
        == cli.EXIT_BAD_DATA
    )
    assert (
        cli.main(["land", landing_dir, ratings_path, "--ratings-of", "2022-01-01"]) == 0
    )
    assert cli.main(["create", landing_dir]) == 0

    file_checks_df = checks.check_csv_files(spark, landing_dir)
    assert dict(collect_tuples(file_checks_df, "file_id", "parsable")) == {
        1: True,
        2: True,
        3: False,
        4: True,
    }
    quarantine_df = checks.quarantine_capacity_rows(spark, landing_dir).orderBy(
        "row_id"
    )
    assert collect_tuples(quarantine_df, "reason") == [
        ("repeated_hospital",),
        ("bad_id",),
        ("missing_week",),
        ("already_loaded",),
    ]

    assert cli.main(["backfill", landing_dir, landing_dir]) == 0
    for spec, dates in (
        (HOSPITALS, None),
        (WEEKLY_BEDS, None),
        (QUALITY_RATINGS, [day("2022-01-01")]),
    ):
        assert_same_rows(
            Warehouse(spark, landing_dir).read(spec),
            Warehouse(spark, folder).read(spec, dates),
        )


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-ratings", "{}", "ratings.csv"],
        ["load-ratings", "{}", "2022-02-30", "ratings.csv"],
        ["load-capacity", "{}", "absent.csv"],
        ["audit", "{}/elsewhere"],
        ["query", "map_centers", "{}", "--week", "2022-09-30"],
        ["stream", "capacity-load", "{}/stream"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(folder, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([argument.format(folder) for argument in arguments])
    assert exc_info.value.code == 2
