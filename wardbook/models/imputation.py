"""Imputation models for missing occupied bed counts and quality ratings."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import safe_divide
from wardbook.functions.logic import all_not_null
from wardbook.models.linear import fit_linear_regression
from wardbook.operators.reshape import union_by_name
from wardbook.operators.series import date_window
from wardbook.plans.hospital_series import OUTLIER_FACTOR, one_row_per_week
from wardbook.schemas import PROFILE_COLUMNS, WEEK
from wardbook.scratch import materialize
from wardbook.session import run_concurrently

NUM_FOLDS = 5
DEFAULT_QUALITY_SCORE = 3.0
# Categorical profile columns are hashed, so model size doesn't depend on their cardinality.
NUM_RATING_FEATURES = 256
RATING_REG_PARAM = 0.05
# Bed utilization features for the rating model: (numerator, denominator) of a ratio averaged per hospital.
BED_RATIO_COLUMNS = {
    "adult_use": ("adult_bed_occupied", "adult_beds"),
    "pediatric_use": ("pediatric_bed_occupied", "pediatric_beds"),
    "icu_use": ("icu_bed_occupied", "icu_beds"),
    "covid_load": ("beds_covid", "adult_beds"),
}


def impute_occupied_beds(weekly: DataFrame) -> DataFrame:
    """Estimate each row's occupied adult beds from the hospital's other weeks, and impute missing values.

    Features are the previous and next non-null occupancy and the leave-one-out mean. They exclude
    the row's own occupancy, so target leakage doesn't understate the error on reported rows.
    """
    reported = F.col("reported_occupied")
    beds = F.col("beds")
    occupancy = F.col("occupancy")
    ordered_window = date_window(WEEK, "hospital_id")
    hospital_window = Window.partitionBy("hospital_id")
    geomean_beds = F.exp(F.avg(F.log(beds)).over(hospital_window))
    leave_one_out_mean = F.try_divide(
        F.sum(occupancy).over(hospital_window) - F.coalesce(occupancy, F.lit(0.0)),
        F.count(occupancy).over(hospital_window) - occupancy.isNotNull().cast("int"),
    )
    features = {
        "before": F.coalesce(
            F.expr("lag(occupancy) IGNORE NULLS").over(ordered_window),
            leave_one_out_mean,
            F.lit(0.0),
        ),
        "after": F.coalesce(
            F.expr("lead(occupancy) IGNORE NULLS").over(ordered_window),
            leave_one_out_mean,
            F.lit(0.0),
        ),
        "other_weeks": F.coalesce(leave_one_out_mean, F.lit(0.0)),
        "no_other_week": leave_one_out_mean.isNull().cast("double"),
    }
    features_df = materialize(
        one_row_per_week(
            weekly.filter(F.col("adult_beds") > 0), "adult_beds", "adult_bed_occupied"
        )
        .select(
            "hospital_id",
            WEEK,
            F.col("adult_beds").cast("double").alias("beds"),
            F.col("adult_bed_occupied").cast("double").alias("reported_occupied"),
        )
        # Replace outlier bed counts so that data entry errors don't inflate the estimate.
        .withColumn(
            "likely_beds",
            F.when(beds > OUTLIER_FACTOR * geomean_beds, geomean_beds).otherwise(beds),
        )
        .withColumn("occupancy", _clamp(reported / F.col("likely_beds"), 0.0, 1.0))
        .withColumns(features)
    )
    predicted_occupancy = fit_linear_regression(
        features_df.filter(reported.isNotNull()), list(features), occupancy, F.lit(0.0)
    )
    estimated_occupied = _clamp(predicted_occupancy, 0.0, 1.0) * F.col("likely_beds")
    return features_df.select(
        "hospital_id",
        WEEK,
        reported,
        reported.isNull().alias("is_imputed"),
        estimated_occupied.alias("estimated_occupied"),
        F.coalesce(reported, estimated_occupied).alias("filled_occupied"),
    )


def estimate_ratings(
    hospitals: DataFrame, weekly: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Estimate each hospital's latest quality score from its bed utilization and profile.

    Predictions are out-of-fold: hospitals are split into folds by id, and each fold is scored by a
    model trained on the others. A hospital's own ratings therefore never leak into its estimate.
    """
    feature_aggs = {"size": F.avg(F.log1p("adult_beds"))}
    for name, (numerator, denominator) in BED_RATIO_COLUMNS.items():
        feature_aggs[name] = F.avg(
            _clamp(safe_divide(F.col(numerator), F.col(denominator)), 0.0, 1.0)
        )
    missing_indicators = {
        f"no_{name}": F.col(name).isNull().cast("double") for name in feature_aggs
    }
    bed_utilization = weekly.groupBy("hospital_id").agg(
        *[expr.alias(name) for name, expr in feature_aggs.items()]
    )
    latest_scores = ratings.groupBy("hospital_id").agg(
        F.max_by("quality_score", "rating_date").alias("actual_score")
    )
    raw_features_df = materialize(
        hospitals.select(F.col("id").alias("hospital_id"), *PROFILE_COLUMNS)
        .join(bed_utilization, "hospital_id", "left")
        .join(latest_scores, "hospital_id", "left")
        .withColumns(
            {
                "fold": F.pmod(F.xxhash64("hospital_id"), F.lit(NUM_FOLDS)),
                **missing_indicators,
            }
        )
        .fillna(0.0, list(feature_aggs))
    )
    hasher = FeatureHasher(
        numFeatures=NUM_RATING_FEATURES,
        inputCols=[*PROFILE_COLUMNS, *feature_aggs, *missing_indicators],
        outputCol="features",
    )
    features_df = hasher.transform(raw_features_df)

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = features_df.filter(F.col("fold") == fold)
        train_df = features_df.filter(
            (F.col("fold") != fold) & all_not_null("actual_score")
        )
        if train_df.isEmpty():
            return holdout_df.withColumn("prediction", F.lit(DEFAULT_QUALITY_SCORE))
        ridge = LinearRegression(
            labelCol="actual_score", solver="normal", regParam=RATING_REG_PARAM
        )
        return ridge.fit(train_df).transform(holdout_df)

    predictions = union_by_name(
        run_concurrently(hospitals.sparkSession, predict_fold, range(NUM_FOLDS))
    )
    return predictions.select(
        "hospital_id", "actual_score", F.col("prediction").alias("estimated_score")
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
