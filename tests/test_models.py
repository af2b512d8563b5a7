"""Test model accuracy on held-out rows and check the features for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    create_df,
    nth_friday,
    stored_rating_row,
    collect_tuples,
    weekly_row,
)
from wardbook.models import comparison, forecast, imputation
from wardbook.plans.occupancy import enrich_weekly_beds
from wardbook.queries import models
from wardbook.queries.defaults import TRAINING_CUTOFF
from wardbook.schemas import QUALITY_RATINGS, WEEKLY_BEDS
from wardbook.sources.folder import Tables


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def replace_where(df, column: str, condition: str, value):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def assert_same_estimates(
    left_df, right_df, column: str, condition: str, tolerance: float = 1e-6
) -> None:
    values = [
        table(df.where(condition).orderBy(df.columns[:2]))[column]
        for df in (left_df, right_df)
    ]
    assert len(values[0])
    np.testing.assert_allclose(*values, rtol=tolerance, atol=tolerance)


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def small(spark, data_dir) -> Tables:
    return Tables(spark, data_dir / "sf0.01")


def test_forecast_beats_persistence_baseline(spark, large):
    pdf = table(models.forecast_covid_beds(spark, large))
    holdout_df = Tables(spark, large).weekly_beds.where(
        f"beds_covid IS NOT NULL AND collection_week >= '{TRAINING_CUTOFF}'"
    )
    assert len(pdf) == holdout_df.count()
    assert (pdf.forecast_beds >= 0).all()
    shifted = pdf.assign(collection_week=pdf.collection_week - pd.Timedelta(days=14))
    labeled = pdf.merge(shifted, on=WEEKLY_BEDS.key, suffixes=("", "_later"))
    assert (
        len(labeled) == pdf.actual_beds.count()
        and (labeled.actual_beds == labeled.current_beds_later).all()
    )
    mae = (
        labeled[["forecast_beds", "current_beds"]]
        .sub(labeled.actual_beds, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_beds <= 0.7 * mae.current_beds


def test_strain_probabilities_meet_brier_score_and_auc_thresholds(spark, large):
    pdf = table(models.predict_icu_strain(spark, large))
    assert pdf.probability.between(0, 1).all()
    labeled = pdf.dropna()
    labels = labeled.strained_next_week.astype(bool)
    assert ((labeled.probability - labels) ** 2).mean() <= 0.45 * labels.var()
    roc_auc = (labeled.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.95


def test_predictions_do_not_use_future_data(small):
    is_future = "collection_week > '2022-01-07'"
    perturbed_df = replace_where(
        replace_where(small.weekly_beds, "beds_covid", is_future, 1),
        "icu_bed_occupied",
        is_future,
        0,
    )
    for column, predict in {
        "forecast_beds": lambda weekly_df: forecast.forecast_covid_beds(
            weekly_df, small.hospitals, TRAINING_CUTOFF
        ),
        "probability": lambda weekly_df: forecast.predict_icu_strain(
            weekly_df, TRAINING_CUTOFF
        ),
    }.items():
        assert_same_estimates(
            predict(small.weekly_beds),
            predict(perturbed_df),
            column,
            f"NOT {is_future}",
        )


def test_training_excludes_labels_on_or_after_cutoff(spark):
    def predict(occupied_at_cutoff: int):
        history = [
            weekly_row("000001", nth_friday(n), icu_beds=10, icu_bed_occupied=7 + n % 4)
            for n in range(9)
        ]
        history.append(
            weekly_row(
                "000001",
                nth_friday(9),
                icu_beds=10,
                icu_bed_occupied=occupied_at_cutoff,
            )
        )
        history.append(
            weekly_row("000002", nth_friday(9), icu_beds=10, icu_bed_occupied=7)
        )
        return forecast.predict_icu_strain(
            create_df(spark, WEEKLY_BEDS, history), nth_friday(9)
        )

    assert_same_estimates(
        predict(0), predict(10), "probability", "hospital_id = '000002'"
    )


def test_strain_probability_is_near_zero_without_positive_labels(spark):
    history = [
        weekly_row("000001", nth_friday(n), icu_beds=10, icu_bed_occupied=1)
        for n in range(6)
    ]
    no_strain_df = create_df(spark, WEEKLY_BEDS, history)
    assert collect_tuples(
        forecast.predict_icu_strain(no_strain_df, nth_friday(5)), "probability"
    ) == [(pytest.approx(0, abs=0.01),)]


def test_bed_imputation_beats_weekly_occupancy_baseline(spark, large):
    beds_df = Tables(spark, large).weekly_beds.select(
        *WEEKLY_BEDS.key, F.col("adult_beds").cast("double")
    )
    pdf = table(
        beds_df.where("adult_beds > 0").join(
            models.impute_occupied_beds(spark, large), WEEKLY_BEDS.key, "full"
        )
    )
    assert pdf.estimated_occupied.between(0, pdf.adult_beds).all()
    assert (
        pdf.filled_occupied == pdf.reported_occupied.fillna(pdf.estimated_occupied)
    ).all()
    labeled = pdf[~pdf.is_imputed]
    weekly_totals = labeled.groupby("collection_week")[
        ["reported_occupied", "adult_beds"]
    ].transform("sum")
    labeled = labeled.assign(
        plain=labeled.adult_beds
        * weekly_totals.reported_occupied
        / weekly_totals.adult_beds
    )
    mae = (
        labeled[["estimated_occupied", "plain"]]
        .sub(labeled.reported_occupied, axis=0)
        .abs()
        .mean()
    )
    assert mae.estimated_occupied <= 0.3 * mae.plain


def test_reported_occupancy_does_not_leak_into_own_estimate(small):
    row = small.weekly_beds.where("adult_bed_occupied > 50").orderBy("id").first()
    row_filter = f"hospital_id = '{row.hospital_id}' AND collection_week = '{row.collection_week}'"
    inputs = small.weekly_beds, replace_where(
        small.weekly_beds, "adult_bed_occupied", row_filter, 0
    )
    assert_same_estimates(
        *map(imputation.impute_occupied_beds, inputs),
        "estimated_occupied",
        row_filter,
        tolerance=0.01,
    )


def test_estimated_ratings_beat_mean_baseline(spark, large):
    pdf = table(models.estimate_missing_ratings(spark, large))
    assert (
        len(pdf) == Tables(spark, large).hospitals.count()
        and np.isfinite(pdf.estimated_score).all()
    )
    rated = pdf.dropna()
    baseline_mae = (rated.actual_score - rated.actual_score.mean()).abs().mean()
    assert (
        rated.estimated_score - rated.actual_score
    ).abs().mean() <= 0.75 * baseline_mae


def test_hospital_ratings_do_not_leak_into_own_estimate(small):
    hospital_filter = f"hospital_id = '{small.quality_ratings.first().hospital_id}'"
    inputs = small.quality_ratings, replace_where(
        small.quality_ratings, "quality_score", hospital_filter, 1000
    )
    estimates = [
        imputation.estimate_ratings(small.hospitals, small.weekly_beds, ratings_df)
        for ratings_df in inputs
    ]
    assert_same_estimates(*estimates, "estimated_score", hospital_filter)


def test_weekly_regressions_match_numpy_least_squares(small):
    shifted_ratings_df = small.quality_ratings.withColumn(
        "rating_date", F.date_add("rating_date", 1)
    )
    enriched = table(
        enrich_weekly_beds(small.weekly_beds, small.hospitals, shifted_ratings_df)
    )
    weekly_groups = enriched.dropna(subset=["quality_score", "adult_fraction"]).groupby(
        "collection_week"
    )
    fits = collect_tuples(
        comparison.rating_effect(small.weekly_beds, small.quality_ratings)
    )
    assert len(fits) == weekly_groups.ngroups
    for week, count, *fit_stats in fits:
        pdf = weekly_groups.get_group(week)
        design_matrix = np.column_stack(
            [np.ones(count), pdf.quality_score, np.log(pdf.adult_beds.astype(float))]
        )
        # lstsq returns an empty residual if the matrix is rank-deficient or has no more rows than coefficients.
        coefficients, residual, *_ = np.linalg.lstsq(design_matrix, pdf.adult_fraction)
        r_squared = 1 - residual / count / pdf.adult_fraction.var(ddof=0)
        assert fit_stats == (
            pytest.approx([*coefficients, *r_squared], abs=1e-9)
            if residual.size
            else [None] * 4
        )


def test_weekly_regression_returns_nulls_for_degenerate_fits(spark):
    scores = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 1, "f": 1, "g": 1}
    weekly_bed_counts = [
        {"a": 10, "b": 30, "c": 20},
        {"a": 10, "e": 30, "f": 20, "g": 70},
        {"a": 7.7, "b": 7.7, "c": 7.7, "d": 7.7},
        {"a": 3, "b": 9, "c": 27, "d": 81},
        {"a": 0.3, "b": 90, "c": 2.1, "d": 33},
    ]
    weekly_rows = [
        weekly_row(
            hospital_id,
            nth_friday(week_index),
            adult_beds=beds,
            adult_bed_occupied=beds / 3,
        )
        for week_index, beds_by_hospital in enumerate(weekly_bed_counts)
        for hospital_id, beds in beds_by_hospital.items()
    ]
    ratings = [
        stored_rating_row(hospital_id, day("2020-01-01"), score)
        for hospital_id, score in scores.items()
    ]
    fits_df = comparison.rating_effect(
        create_df(spark, WEEKLY_BEDS, weekly_rows),
        create_df(spark, QUALITY_RATINGS, ratings),
    )
    actual = collect_tuples(
        fits_df.orderBy("collection_week"), "intercept", "r_squared"
    )
    assert actual == [(None, None)] * 4 + [(pytest.approx(1 / 3), None)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_groups_are_compact_and_converged(spark, data_dir, scale):
    pdf = table(models.hospital_peer_groups(spark, str(data_dir / scale)))
    features = pdf[["log_beds", "bed_fraction", "covid_fraction"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.peer_group).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert squared_distances[pdf.index, pdf.peer_group - 1].sum() <= 0.5 * scaled.size
    assert (squared_distances.argmin(axis=1) + 1 == pdf.peer_group).mean() >= 0.98


@pytest.mark.parametrize("profiles", [1, 4])
def test_all_five_peer_groups_are_populated_with_duplicate_feature_vectors(
    spark, profiles
):
    weekly_rows = [
        weekly_row(
            f"{n}",
            nth_friday(week),
            adult_beds=beds * (1 + n % profiles),
            adult_bed_occupied=5,
            beds_covid=covid,
        )
        for n in range(60)
        for week, (beds, covid) in enumerate([(10, 1), (30, 3), (0, 9), (50, None)])
    ]
    pdf = table(
        comparison.peer_groups(create_df(spark, WEEKLY_BEDS, weekly_rows)).orderBy(
            "hospital_id"
        )
    )
    assert sorted(set(pdf.peer_group)) == [1, 2, 3, 4, 5]
    assert (pdf.groupby("peer_group").log_beds.nunique() == 1).all()
    assert tuple(pdf.iloc[0, 1:4]) == pytest.approx((np.log(20), 10 / 40, 4 / 40))


def test_strain_label_uses_row_exactly_seven_days_later(spark):
    reports = {
        0: (10, 1),
        1: (10, 9),
        2: (10, 8.999999),
        3: (0, 0),
        4: (10, 10),
        6: (10, 10),
        7: (10, None),
    }
    weekly_rows = [
        weekly_row("a", nth_friday(n), icu_beds=beds, icu_bed_occupied=used)
        for n, (beds, used) in reports.items()
    ]
    result_df = forecast.predict_icu_strain(
        create_df(spark, WEEKLY_BEDS, weekly_rows), TRAINING_CUTOFF
    )
    expected = {
        nth_friday(0): True,
        nth_friday(1): False,
        nth_friday(2): None,
        nth_friday(4): None,
        nth_friday(6): None,
    }
    assert (
        dict(collect_tuples(result_df, "collection_week", "strained_next_week"))
        == expected
    )
