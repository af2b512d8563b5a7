"""Compute the geometric median (the point minimizing the sum of distances) for all groups in parallel."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.dedupe import first_per_key
from wardbook.operators.lookup import join_lookup
from wardbook.operators.reshape import build_struct, union_by_name
from wardbook.scratch import materialize, create_scratch_folder

# Step sizes to try for Weiszfeld's algorithm (guaranteed descent) and Newton's method (faster convergence).
_WEISZFELD_STEP_SIZES = (1, 3, 10, 100, 1000)
_NEWTON_STEP_SIZES = (1, 0.3)


def geometric_median(points: DataFrame, tolerance: float) -> DataFrame:
    """Return the ``size``, geometric median (``cx``, ``cy``) and ``cost`` of each ``group`` of (``x``, ``y``) points.

    The cost is the sum of distances and is guaranteed to be within relative ``tolerance`` of the minimum.
    Each iteration evaluates several candidate centers per unconverged group in one aggregation; five or six
    iterations usually suffice. A group also stops after two consecutive iterations without improvement,
    which can only result from floating-point rounding at the optimum.
    """
    scratch_dir = create_scratch_folder(points.sparkSession, "median")
    points = materialize(
        points.groupBy("group", "x", "y").agg(F.count("*").alias("weight")), scratch_dir
    )
    means = [
        F.sum(F.col(axis) * F.col("weight")) / F.sum("weight") for axis in ("x", "y")
    ]
    medians = [F.percentile_approx(axis, 0.5, 100) for axis in ("x", "y")]
    initial_df = points.groupBy("group").agg(
        build_struct(cx=means[0], cy=means[1]).alias("mean"),
        build_struct(cx=medians[0], cy=medians[1]).alias("middle"),
    )
    initial_df = initial_df.withColumns(
        {"floor": F.lit(0.0), "cost": F.lit(math.inf), "last_cost": F.lit(math.inf)}
    )
    candidates = _build_candidate_centers(
        initial_df, F.lit(0.0), [F.col("mean"), F.col("middle")]
    )

    converged_dfs, next_centers = [], _next_centers()
    has_converged = (F.col("cost") <= F.col("floor") * (1 + tolerance)) | (
        F.col("cost") >= F.col("earlier_cost")
    )
    snap_radius = F.col("cost") / F.col("size") * (tolerance / 10)
    while True:
        best_df = materialize(
            first_per_key(
                _evaluate_candidate_centers(points, candidates),
                ["group"],
                "cost",
                floor=F.max("floor"),
            ),
            scratch_dir,
        )
        converged_dfs.append(best_df.filter(has_converged))
        unconverged_df = best_df.filter(~has_converged)
        if unconverged_df.isEmpty():
            return union_by_name(converged_dfs).select(
                "group", "size", "cx", "cy", "cost"
            )
        candidates = _build_candidate_centers(unconverged_df, snap_radius, next_centers)


def _build_candidate_centers(
    groups: DataFrame, snap_radius: Column, centers: list[Column]
) -> DataFrame:
    """Return one row per group and distinct non-null candidate in ``centers``."""
    distinct_centers = F.array_distinct(F.array_compact(F.array(*centers)))
    previous_costs = [
        F.col("cost").alias("last_cost"),
        F.col("last_cost").alias("earlier_cost"),
    ]
    indexed_centers = F.posexplode(distinct_centers).alias("trial", "center")
    candidates = groups.select(
        "group", "floor", *previous_costs, snap_radius.alias("snap"), indexed_centers
    )
    return candidates.select("*", "center.*").drop("center")


def _evaluate_candidate_centers(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's cost, negative gradient and Hessian, and a lower bound (``floor``) on the optimal cost.

    Each point contributes a unit vector to the gradient. Points within ``snap`` of the center are treated as
    coincident with it and may take any subgradient that offsets the others. Distributing the residual over all
    points gives a dual feasible solution, whose objective is a lower bound on the cost of any center (weak duality).
    """
    weight = F.col("weight")
    dx = F.col("dx")
    dy = F.col("dy")
    distance = F.col("distance")
    outside_snap_radius = distance > F.col("snap")

    def inverse_distance_sum(term: Column) -> Column:
        return F.sum(
            F.when(outside_snap_radius, weight * term / distance).otherwise(0.0)
        )

    stats_df = (
        join_lookup(points, candidates, ["group"], match_nulls=True)
        .withColumns({"dx": F.col("x") - F.col("cx"), "dy": F.col("y") - F.col("cy")})
        .withColumn("distance", F.sqrt(dx * dx + dy * dy))
        .groupBy("group", "trial", "cx", "cy", "floor", "last_cost", "earlier_cost")
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * distance).alias("cost"),
            F.sum(F.when(outside_snap_radius, 0).otherwise(weight)).alias("held"),
            F.sum(F.when(outside_snap_radius, 0.0).otherwise(weight * distance)).alias(
                "held_cost"
            ),
            F.sum(weight * dx).alias("sum_dx"),
            F.sum(weight * dy).alias("sum_dy"),
            inverse_distance_sum(dx).alias("pull_x"),
            inverse_distance_sum(dy).alias("pull_y"),
            inverse_distance_sum((dy / distance) * (dy / distance)).alias("bend_xx"),
            inverse_distance_sum((dx / distance) * (dx / distance)).alias("bend_yy"),
            inverse_distance_sum(-(dx / distance) * (dy / distance)).alias("bend_xy"),
            *[
                F.min_by(axis, F.when(outside_snap_radius, distance)).alias(
                    f"nearest_{axis}"
                )
                for axis in ("x", "y")
            ],
        )
    )
    descent_x = F.col("pull_x")
    descent_y = F.col("pull_y")
    size = F.col("size")
    gradient_norm = F.hypot(descent_x, descent_y)
    residual_scale = F.when(
        gradient_norm > F.col("held"), 1 - F.col("held") / gradient_norm
    ).otherwise(0.0)
    dual_objective = (
        F.col("cost")
        - 2 * F.col("held_cost")
        - (descent_x * F.col("sum_dx") + descent_y * F.col("sum_dy")) / size
    )
    return stats_df.withColumns(
        {"pull_x": descent_x * residual_scale, "pull_y": descent_y * residual_scale}
    ).withColumn(
        "floor", F.greatest("floor", dual_objective / (1 + gradient_norm / size))
    )


def _next_centers() -> list[Column]:
    descent_x = F.col("pull_x")
    descent_y = F.col("pull_y")
    h_xx = F.col("bend_xx")
    h_yy = F.col("bend_yy")
    h_xy = F.col("bend_xy")
    trace = h_xx + h_yy
    determinant = h_xx * h_yy - h_xy * h_xy

    def apply_step(step_size: float, x: Column, y: Column, divisor: Column) -> Column:
        return build_struct(
            cx=F.col("cx") + step_size * x / divisor,
            cy=F.col("cy") + step_size * y / divisor,
        )

    newton_step = (
        h_yy * descent_x - h_xy * descent_y,
        h_xx * descent_y - h_xy * descent_x,
        determinant,
    )
    return [
        *[
            apply_step(step_size, descent_x, descent_y, trace)
            for step_size in _WEISZFELD_STEP_SIZES
        ],
        *[
            F.when(
                determinant > 1e-12 * trace * trace, apply_step(step_size, *newton_step)
            )
            for step_size in _NEWTON_STEP_SIZES
        ],
        build_struct(cx=F.col("nearest_x"), cy=F.col("nearest_y")),
    ]
