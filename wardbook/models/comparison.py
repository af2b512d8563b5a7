"""Hospital comparison models: size-adjusted rating effect and peer group clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.arithmetic import exact_mean, safe_divide, ratio_of_sums
from wardbook.functions.logic import all_not_null
from wardbook.plans.facts import with_rating_as_of_row_week
from wardbook.schemas import WEEK
from wardbook.scratch import materialize
from wardbook.session import run_concurrently

MIN_ROWS_TO_FIT = 4
NUM_PEER_GROUPS = 5
KMEANS_SEEDS = (1, 2, 3)
# Relative differences below this are floating-point noise.
_EPSILON = 1e-12


def rating_effect(weekly: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each week, regress hospital occupancy on rating and log bed count.

    Least squares with two predictors has a closed form in the means and covariances, so a single
    aggregation fits every week. Weeks without a unique solution get nulls.
    """
    valid_rows = weekly.filter(
        (F.col("adult_beds") > 0) & all_not_null("adult_bed_occupied")
    )
    variables = {
        "s": F.col("quality_score").cast("double"),
        "b": F.log(F.col("adult_beds").cast("double")),
        "y": safe_divide(F.col("adult_bed_occupied"), F.col("adult_beds")),
    }
    covariance_pairs = ("ss", "bb", "yy", "sb", "sy", "by")
    moments = (
        with_rating_as_of_row_week(valid_rows, ratings, inclusive=False)
        .withColumns(variables)
        .groupBy(WEEK)
        .agg(
            F.count("*").alias("hospital_count"),
            *[F.avg(name).alias(f"mean_{name}") for name in variables],
            *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        )
    )
    ss, bb, yy, sb, sy, by = map(F.col, covariance_pairs)
    determinant = ss * bb - sb * sb
    solvable = (F.col("hospital_count") >= MIN_ROWS_TO_FIT) & (
        determinant > _EPSILON * ss * bb
    )
    rating_slope = F.when(solvable, (sy * bb - by * sb) / determinant)
    size_slope = F.when(solvable, (by * ss - sy * sb) / determinant)
    has_variance = F.sqrt(yy) > _EPSILON * F.abs("mean_y")
    return moments.select(
        WEEK,
        "hospital_count",
        (
            F.col("mean_y")
            - rating_slope * F.col("mean_s")
            - size_slope * F.col("mean_b")
        ).alias("intercept"),
        rating_slope.alias("rating_slope"),
        size_slope.alias("size_slope"),
        F.when(has_variance, (rating_slope * sy + size_slope * by) / yy).alias(
            "r_squared"
        ),
    )


def peer_groups(weekly: DataFrame, num_groups: int = NUM_PEER_GROUPS) -> DataFrame:
    """Cluster hospitals by size, occupancy and COVID load, standardized so each feature has equal weight.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    features = {
        "log_beds": F.log(exact_mean("adult_beds")),
        "bed_fraction": ratio_of_sums("adult_bed_occupied", "adult_beds"),
        "covid_fraction": ratio_of_sums("beds_covid", "adult_beds"),
    }
    hospitals = materialize(
        weekly.filter(
            (F.col("adult_beds") > 0) & all_not_null("adult_bed_occupied", "beds_covid")
        )
        .groupBy("hospital_id")
        .agg(*[feature.alias(name) for name, feature in features.items()])
    )
    feature_stats = hospitals.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > _EPSILON * abs(mean)
    ]
    if not scaled_features:
        return _fill_empty_groups(
            hospitals.withColumn("peer_group", F.lit(1)), num_groups
        )

    training_df = hospitals.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = run_concurrently(
        weekly.sparkSession,
        lambda seed: KMeans(k=num_groups, seed=seed, maxIter=100, tol=0.005).fit(
            training_df
        ),
        KMEANS_SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(training_df).select(
        *hospitals.columns, (F.col("prediction") + 1).alias("peer_group")
    )
    return (
        assignments
        if sum(map(bool, best_model.summary.clusterSizes)) == num_groups
        else _fill_empty_groups(assignments, num_groups)
    )


def _fill_empty_groups(assignments: DataFrame, num_groups: int) -> DataFrame:
    """Reassign one of the largest group's lowest-id hospitals to each empty group.

    Groups can end up empty when hospitals have identical features.
    """
    sizes = dict(
        assignments.groupBy("peer_group").count().orderBy("peer_group").collect()
    )
    empty_groups = [
        group_id for group_id in range(1, num_groups + 1) if group_id not in sizes
    ]
    group_col = F.col("peer_group")
    largest_group = assignments.filter(
        group_col == max(sizes, key=sizes.get, default=1)
    ).orderBy("hospital_id")
    for group_id, row in zip(
        empty_groups, largest_group.head(len(empty_groups) + 1)[1:]
    ):
        group_col = F.when(F.col("hospital_id") == row.hospital_id, group_id).otherwise(
            group_col
        )
    return assignments.withColumn("peer_group", group_col)
