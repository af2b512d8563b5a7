"""Edge case tests for reports, maps and checks, with hand-calculated expected results. All test data is synthetic."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    capacity_row,
    day,
    feed_file_row,
    nth_friday,
    rating_row,
    stored_rating_row,
    weekly_row,
    write_tables,
)
from wardbook.queries import checks, maps, reports
from wardbook.queries.defaults import SELECTED_WEEK

WEEK = "2023-01-06"
ADULT_BEDS_CELL = "all_adult_hospital_beds_7_day_avg"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def weekly_series(hospital_id: str, measure: str, values_by_week: dict) -> list[dict]:
    return [
        weekly_row(hospital_id, nth_friday(week_index), **{measure: value})
        for week_index, value in values_by_week.items()
    ]


def beds_row(hospital_id: str, week, total, occupied, **columns) -> dict:
    return weekly_row(
        hospital_id, week, adult_beds=total, adult_bed_occupied=occupied, **columns
    )


def hospital_location_row(hospital_id: str, latitude, longitude, **columns) -> dict:
    return {"id": hospital_id, "latitude": latitude, "longitude": longitude, **columns}


def test_hospital_without_state_or_zip_counts_only_in_overall_map_centers(run):
    hospitals = [
        hospital_location_row("a", 10, 20, state="AL", zip="1"),
        hospital_location_row("b", 30, 60, emergency_service=True),
    ]
    hospitals += [hospital_location_row("c", 5, None)]
    filtered_centers = [
        (*filters, False, 1, 10.0, 20.0)
        for filters in [("AL", "1"), ("AL", None), (None, "1")]
    ]
    expected = [
        *filtered_centers,
        (None, None, False, 2, 20.0, 40.0),
        (None, None, True, 1, 30.0, 60.0),
    ]
    assert_same_rows(run(maps.map_centers, hospitals=hospitals), expected)


def test_grid_cells_round_negative_coordinates_down(run):
    hospitals = [
        hospital_location_row("a", 0.25, -0.25, emergency_service=True),
        hospital_location_row("b", 0.2, -0.26),
    ]
    weekly_rows = [
        weekly_row("a", SELECTED_WEEK, beds_covid=3),
        weekly_row("b", WEEK, beds_covid=9),
    ]
    metrics_a = (1, 1, 0.25, -0.25, 3.0)
    metrics_b = (1, 0, 0.2, -0.26, None)
    expected = [
        (1, 0, -1, 2, 1, 0.225, -0.255, 3.0),
        (4, 1, -1, *metrics_a),
        (4, 0, -2, *metrics_b),
        (16, 4, -4, *metrics_a),
        (16, 3, -5, *metrics_b),
    ]
    assert_same_rows(
        run(maps.map_grid_cells, hospitals=hospitals, weekly_beds=weekly_rows), expected
    )


def test_duplicate_hospitals_are_linked_transitively_by_address_or_coordinates(run):
    hospitals = [
        hospital_location_row("c", 1, 1, zip="1", address=" 1 MAIN\tSt"),
        hospital_location_row("b", 2, 2, zip="1", address="1 main st"),
        hospital_location_row("a", 2, 2),
        hospital_location_row("d", 0, 0, zip="2", address="1 main st"),
        hospital_location_row("e", 0, 0, zip="1", address=" "),
        hospital_location_row("f", 1, None, zip="1", address=""),
    ]
    expected = [(hospital_id, "a", 3) for hospital_id in "abc"] + [
        (hospital_id, hospital_id, 1) for hospital_id in "def"
    ]
    assert_same_rows(run(maps.link_duplicate_hospitals, hospitals=hospitals), expected)


def test_spare_icu_beds_are_counted_within_20_km(run):
    # 20 km is about 0.17986 degrees at the equator.
    coordinates = {
        "a": (0, 0),
        "b": (0, 0),
        "c": (0.1798, 0),
        "d": (0, 0.1799),
        "e": (91, 0),
    }
    hospitals = [
        hospital_location_row(hospital_id, *point)
        for hospital_id, point in coordinates.items()
    ]
    occupancy = {"a": 9.5, "b": 12, "c": 7, "e": 0}
    weekly_rows = [
        weekly_row(hospital_id, SELECTED_WEEK, icu_beds=10, icu_bed_occupied=occupied)
        for hospital_id, occupied in occupancy.items()
    ]
    expected = [
        ("a", 0.5, 2, 1, 3.0),
        ("b", 0.0, 2, 1, 3.5),
        ("c", 3.0, 2, 0, 0.5),
        ("d", None, 0, 0, 0.0),
    ]
    assert_same_rows(
        run(maps.spare_icu_beds_nearby, hospitals=hospitals, weekly_beds=weekly_rows),
        expected,
    )


def test_menus_coverage_and_effective_ratings_treat_selected_date_differently(run):
    tables = {
        "hospitals": [
            hospital_location_row("a", 1, 1, state="AL", zip="1"),
            hospital_location_row("b", 2, 2, zip="1"),
            {"id": "c", "state": "AL"},
        ],
        "weekly_beds": [
            beds_row("a", SELECTED_WEEK, 9, 5, beds_covid=2, icu_covid=1),
            beds_row("b", SELECTED_WEEK, 9, 5),
            weekly_row("b", WEEK),
        ],
        "quality_ratings": [
            stored_rating_row("a", SELECTED_WEEK, 5),
            stored_rating_row("b", nth_friday(0), 1),
            stored_rating_row("b", SELECTED_WEEK, 2),
            stored_rating_row("c", WEEK, 3),
        ],
    }
    week_options = [("week", "2022-12-02", 1), ("week", WEEK, 2)]
    other_options = [
        ("rating", "5", None),
        ("state", "AL", None),
        ("state", None, None),
        ("zip", "1", None),
    ]
    assert_same_rows(run(reports.report_menus, **tables), week_options + other_options)
    assert_same_rows(
        run(reports.report_coverage, **tables),
        [("AL", 2, 1, 1, 1, 0, 0, 1), (None, 1, 0, 1, 0, 1, 1, 1)],
    )
    expected_ratings = [
        ("a", SELECTED_WEEK, 5, None, None),
        ("b", SELECTED_WEEK, 2, nth_friday(0), 1),
    ]
    assert_same_rows(run(reports.ratings_in_force, **tables), expected_ratings)


def test_required_keys_check_reports_each_missing_key_but_not_unparsable_values(run):
    capacity_rows = [
        capacity_row(1, "NA", ""),
        capacity_row(1, " 000001", WEEK),
        capacity_row(1, "000001", "soon"),
    ]
    rating_rows = [
        rating_row(2, "000001", "Not Available"),
        rating_row(2, "000001", "three"),
    ]
    expected = [
        ("capacity", 1, "missing_id", 1, "NA"),
        ("capacity", 1, "missing_week", 1, "NA"),
        ("capacity", 2, "invalid_id", 1, " 000001"),
        ("rating", 1, "unrated", 2, "000001"),
    ]
    assert_same_rows(
        run(
            checks.check_required_keys,
            capacity_feed=capacity_rows,
            rating_feed=rating_rows,
        ),
        expected,
    )


def test_unique_key_and_unknown_hospital_checks_count_duplicates_across_date_formats(
    run,
):
    tables = {
        "hospitals": [{"id": "000002"}],
        "quality_ratings": [stored_rating_row("000002", "2023-01-01", 3)],
        "feed_files": [
            feed_file_row(3, "rating", "2023-01-01"),
            feed_file_row(4, "rating", "2023-02-30"),
        ],
        "capacity_feed": [
            *[
                capacity_row(file_id, "000001", week)
                for file_id, week in [(1, WEEK), (1, "1/6/2023"), (2, "2023/1/6")]
            ],
            capacity_row(1, "000002", WEEK),
            capacity_row(1, "12345", WEEK),
        ],
        "rating_feed": [
            rating_row(3, "000002", "Not Available"),
            *[rating_row(4, "000001", "3")] * 2,
        ],
    }
    expected_duplicates = [
        ("weekly_beds", "000001", day(WEEK), 3, 2, 1, False),
        ("quality_ratings", "000002", day("2023-01-01"), 1, 1, 3, True),
    ]
    assert_same_rows(run(checks.check_unique_keys, **tables), expected_duplicates)
    assert_same_rows(
        run(checks.check_unknown_hospitals, **tables), [("000001", 3, 2, 1, 4)]
    )


def test_bed_constraints_allow_equality_and_nulls_and_compare_raw_negatives(run):
    capacity_rows = [
        capacity_row(1, "bad", "", "-1 0.7 NA 0.1 five 9 0.8 9"),
        capacity_row(1, "bad", "", "9 1 9 2 9 3 4 4"),
    ]
    expected = [
        (1, "adult_beds", "negative", 1, -1, 0),
        (1, "adult_bed_occupied", "over_bound", 1, Decimal("0.7"), -1),
        (2, "beds_covid", "over_bound", 1, 4, 3),
        (2, "icu_covid", "over_bound", 1, 4, 3),
    ]
    assert_same_rows(
        run(checks.check_bed_constraints, capacity_feed=capacity_rows), expected
    )


def test_unparsable_value_rejects_file_only_if_row_is_retained(run):
    malformed_measures = "many 8 7 6 5 4 3 2"
    keys = [("000001", "NA"), ("000001", WEEK), ("000001", WEEK), ("bad", WEEK)]
    capacity_rows = [
        capacity_row(1, *key, malformed_measures, point="nowhere") for key in keys
    ]
    expected = [
        ("capacity", row_id, ADULT_BEDS_CELL, 1, "many", row_id == 2)
        for row_id in (1, 2, 3, 4)
    ]
    expected += [("rating", 1, "emergency_services", 2, "maybe", True)]
    rating_rows = [rating_row(2, "000001", "Not Available", "maybe")]
    assert_same_rows(
        run(
            checks.check_cell_types,
            capacity_feed=capacity_rows,
            rating_feed=rating_rows,
        ),
        expected,
    )


def test_profile_checks_sign_after_rounding(run):
    raw_values = ["NA", "many", "-999999", "-0.0000004", "3", "6e0"]
    capacity_rows = [
        capacity_row(1, "bad", "", f"{value} 8 7 6 5 4 3 2") for value in raw_values
    ]
    profile_df = run(checks.profile_capacity_files, capacity_feed=capacity_rows).filter(
        "measure = 'adult_beds'"
    )
    assert_same_rows(profile_df, [(1, "adult_beds", 1, 1, 1, 1, 2, 0.0, 6.0, 3.0)])


def test_ignored_corrections_are_compared_with_loaded_row(run):
    measure_versions = ["9 8 7 6 5 4 3 2", "9.0 8 7 6 5 4 3 2e0", "10 8 7 6 5 4 3 NA"]
    capacity_rows = [
        capacity_row(file_id, "000001", WEEK, measures)
        for file_id, measures in enumerate(measure_versions, 1)
    ]
    expected = [
        (3, "adult_beds", 3, "000001", day(WEEK), 9, 10),
        (3, "icu_covid", 3, "000001", day(WEEK), 2, None),
    ]
    assert_same_rows(
        run(checks.ignored_corrections, capacity_feed=capacity_rows), expected
    )


def test_reverting_to_previous_address_creates_new_version(run):
    reports_by_file = {
        1: (WEEK, "old"),
        3: (WEEK, "old"),
        4: (WEEK, "new"),
        5: ("soon", "rejected"),
        6: (WEEK, "old"),
    }
    capacity_rows = [
        capacity_row(file_id, "000001", week, address=address)
        for file_id, (week, address) in reports_by_file.items()
    ]
    history_df = run(checks.hospital_location_history, capacity_feed=capacity_rows)
    versions_df = history_df.select("version", "from_file_id", "to_file_id", "address")
    assert_same_rows(
        versions_df, [(1, 1, 4, "old"), (2, 4, 6, "new"), (3, 6, None, "old")]
    )


def test_report_delay_uses_earliest_arrival(run):
    feed_files = [
        feed_file_row(1, "capacity", received_on="2023-01-16"),
        feed_file_row(2, "capacity", received_on="2023-01-05"),
    ]
    report_keys = [
        (1, "000001"),
        (2, "000001"),
        (1, "000002"),
        (1, "000002"),
        (1, "000003"),
        (9, "000004"),
    ]
    result_df = run(
        checks.late_reports,
        feed_files=feed_files,
        capacity_feed=[capacity_row(*key, WEEK) for key in report_keys],
    )
    assert_same_rows(
        result_df, [(day(WEEK), -1, 1, 1, 1 / 3), (day(WEEK), 10, 2, 3, 1.0)]
    )
