"""Exact distance joins that use a bounding box tree to handle dense regions efficiently.

All inputs are *points*: one row per distinct coordinate pair, produced by :func:`aggregate_by_point`.
Target points are sorted in Morton order for spatial locality and aggregated into a hierarchy of
bounding boxes. A search joins each *probe* (query point) to the top-level boxes and descends only
into those whose bounds don't determine the result.

Radius searches use a dual-tree traversal, in which the probes are also boxes. Two boxes entirely within the
radius of each other yield one row regardless of point count, so individual points are compared only when they
are about one radius apart.

Expanding one side by one level takes one equi-join, whose fan-out is bounded by the number of children per box.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import geo
from wardbook.scratch import materialize

# A box has 2 ** bits children. Low fan-out prunes best, but nearest-neighbor search sorts at every level.
_NEAREST_BITS, _RADIUS_BITS = 4, 3
# Tree level of the initial probe boxes in a radius search. Higher levels have too few boxes to parallelize well.
_PROBE_LEVEL = 2
_AXES = ("x", "y", "z")
_ROW_BITS = (
    33  # monotonically_increasing_id stores the partition ID above this many bits.
)

_PairPredicate = Callable[[Column, Column], Column]


def with_point_code(df: DataFrame) -> DataFrame:
    """Filter to rows with valid ``latitude`` and ``longitude``, and add their Morton code as ``spot``."""
    coordinates = F.col("latitude"), F.col("longitude")
    return df.filter(geo.is_valid_coordinate(*coordinates)).withColumn(
        "spot", geo.morton_code(*coordinates)
    )


def aggregate_by_point(df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate the output of :func:`with_point_code` to one row per point, with the given aggregates."""
    aggs = {
        "latitude": F.min("latitude"),
        "longitude": F.min("longitude"),
        **extra_aggs,
    }
    points = df.groupBy("spot").agg(*[expr.alias(name) for name, expr in aggs.items()])
    return points.withColumns(
        geo.to_cartesian(F.col("latitude"), F.col("longitude"))
    ).drop("latitude", "longitude")


def find_nearest(
    probes: DataFrame, targets: DataFrame, label_col: str, tie_tolerance_km: float
) -> DataFrame:
    """Return the nearest target's ``label_col`` and ``distance_km`` for each probe ``spot``.

    Targets within ``tie_tolerance_km`` of the minimum distance are tied; ties resolve to the smallest label.
    """
    tree = _BoundingBoxTree(targets, _NEAREST_BITS, **{label_col: F.min(label_col)})
    probe_window = Window.partitionBy("spot")
    # Each box's sample is an actual target, so it gives an upper bound on the nearest-neighbor distance.
    search_radius = F.col("reach") + 2 * tie_tolerance_km
    distance_cols = {"closest": tree.closest, "to_sample": tree.to_sample}
    candidates = _prepare_probes(materialize(probes)).withColumn(
        "reach", F.lit(math.inf)
    )
    for level in tree.levels:
        candidates = tree.open(
            candidates, level, tree.closest <= search_radius
        ).withColumns(distance_cols)
        candidates = candidates.withColumn(
            "reach", F.least("reach", F.min("to_sample").over(probe_window))
        )
        candidates = candidates.filter(F.col("closest") <= search_radius)
    distance = geo.great_circle_km(
        [F.col(axis) for axis in _AXES], [F.col(f"sample_{axis}") for axis in _AXES]
    )
    return (
        candidates.withColumn("distance_km", distance)
        .withColumn("least_km", F.min("distance_km").over(probe_window))
        .filter(F.col("distance_km") <= F.col("least_km") + tie_tolerance_km)
        .groupBy("spot")
        .agg(
            F.min(label_col).alias(label_col), F.min("distance_km").alias("distance_km")
        )
    )


def sum_within_radius(
    points: DataFrame, radius_km: float, columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` over all points within ``radius_km`` of each ``spot``, including the point itself."""
    sums = {name: F.sum(name) for name in columns}
    tree = _BoundingBoxTree(points, _RADIUS_BITS, **sums)
    chord_radius = geo.chord_km(radius_km)
    pairs_in_radius = tree.pairs(
        relevant=lambda probe, target: _min_box_distance(probe, target) <= chord_radius,
        settled=lambda probe, target: _max_box_distance(probe, target) <= chord_radius,
    )
    sum_exprs = [expr.alias(name) for name, expr in sums.items()]
    partial_sums = pairs_in_radius.select(
        "probe.level",
        "probe.box",
        *[F.col("target")[name].alias(name) for name in columns],
    )
    box_totals = partial_sums.groupBy("level", "box").agg(*sum_exprs)
    members = tree.members.filter(F.col("level") <= _PROBE_LEVEL).select(
        "spot", "level", "box"
    )
    return members.join(box_totals, ["level", "box"]).groupBy("spot").agg(*sum_exprs)


def build_cell_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Build edges ``a`` < ``b`` between grid cells that have a pair of points within ``radius_km``.

    All points in a cell (see :func:`geo.morton_cell_code`) are within that distance of each other, so these
    edges give the same connectivity as all point pairs within the radius. The result may contain duplicates.
    """
    tree = _BoundingBoxTree(
        points, _RADIUS_BITS, first_spot=F.min("spot"), last_spot=F.max("spot")
    )
    chord_radius = geo.chord_km(radius_km)

    def first_cell(box: Column) -> Column:
        return geo.morton_cell_code(box["first_spot"], radius_km)

    def last_cell(box: Column) -> Column:
        return geo.morton_cell_code(box["last_spot"], radius_km)

    def is_candidate_edge(probe: Column, target: Column) -> Column:
        return (first_cell(probe) < last_cell(target)) & (
            _min_box_distance(probe, target) <= chord_radius
        )

    def is_edge(probe: Column, target: Column) -> Column:
        sample_distance = geo.euclidean_norm(
            probe[f"sample_{axis}"] - target[f"sample_{axis}"] for axis in _AXES
        )
        return (
            (first_cell(probe) == last_cell(probe))
            & (first_cell(target) == last_cell(target))
            & (sample_distance <= chord_radius)
        )

    return tree.pairs(is_candidate_edge, is_edge).select(
        first_cell(F.col("probe")).alias("a"), last_cell(F.col("target")).alias("b")
    )


class _BoundingBoxTree:
    """Spatial index of points aggregated into nested bounding boxes. Level 0 holds the individual points.

    ``members`` maps each point to its ``box`` at every ``level``. For a probe point joined to a box, ``closest`` is
    a lower bound on the distance to any point in the box, and ``to_sample`` is the distance to the box's sample
    point. Both are Euclidean distances in kilometers.
    """

    def __init__(self, points: DataFrame, bits: int, **extra_aggs: Column) -> None:
        self.spots = materialize(
            points.orderBy("spot").withColumn(
                "sorted_id", F.monotonically_increasing_id()
            )
        )
        # Assign ranks as if all sorted partitions were the same size. This avoids numbering all points
        # in a single task, and the resulting gaps only leave a few boxes underfilled.
        partition_id = F.shiftright("sorted_id", _ROW_BITS)
        row_index = F.col("sorted_id").bitwiseAND(2**_ROW_BITS - 1)
        num_partitions, partition_size = (
            (max_index or 0) + 1
            for max_index in self.spots.agg(
                F.max(partition_id), F.max(row_index)
            ).first()
        )
        self._bits = bits
        self._last_rank = num_partitions * partition_size - 1
        self.levels = range(max(self._last_rank.bit_length() - 1, 0) // bits, -1, -1)

        aggs = dict(extra_aggs)
        for axis in _AXES:
            aggs[f"middle_{axis}"] = (F.min(axis) + F.max(axis)) / 2
            aggs[f"half_{axis}"] = (F.max(axis) - F.min(axis)) / 2
            aggs[f"sample_{axis}"] = F.min_by(axis, F.xxhash64("spot"))
        ranked_df = self.spots.withColumns(
            {
                "rank": partition_id * partition_size + row_index,
                "level": F.explode(F.lit(list(self.levels))),
            }
        )
        self.members = ranked_df.withColumn(
            "box", F.expr(f"shiftright(rank, level * {bits})")
        )
        self._boxes = materialize(
            self.members.groupBy("level", "box").agg(
                *[expr.alias(name) for name, expr in aggs.items()]
            )
        )

        axis_gaps = (
            F.abs(F.col(f"middle_{axis}") - F.col(axis)) - F.col(f"half_{axis}")
            for axis in _AXES
        )
        self.closest = geo.euclidean_norm(
            F.greatest(gap, F.lit(0.0)) for gap in axis_gaps
        )
        self.to_sample = geo.euclidean_norm(
            F.col(f"sample_{axis}") - F.col(axis) for axis in _AXES
        )

    def open(self, probes: DataFrame, level: int, relevant: Column) -> DataFrame:
        """Expand each probe's current box into its children at ``level`` that satisfy ``relevant``."""
        boxes = self._boxes.filter(F.col("level") == level).drop("level")
        if level == self.levels[0]:
            return (
                probes.withColumn("box", self._each_top_box())
                .join(boxes, "box")
                .filter(relevant)
            )
        parents = probes.withColumnRenamed("box", "outer_box").drop(*boxes.columns)
        is_child = F.col("outer_box") == F.shiftright("box", self._bits)
        return parents.join(boxes, is_child & relevant).drop("outer_box")

    def pairs(self, relevant: _PairPredicate, settled: _PairPredicate) -> DataFrame:
        """Return (``probe``, ``target``) box pairs that cover each ``relevant`` point pair exactly once.

        A single dual-tree traversal expands the two sides alternately until a pair is ``settled`` or both are leaves.
        """
        probe = F.col("probe")
        target = F.col("target")
        child = F.col("child")
        start_level = min(_PROBE_LEVEL, self.levels[0])
        num_partitions = _get_shuffle_partitions(self.spots)
        is_relevant = {
            "probe": relevant(child, target),
            "target": relevant(probe, child),
        }
        is_settled = settled(probe, target)

        probes = (
            self._level(start_level, "probe")
            .repartition(num_partitions, "probe.box")
            .withColumn("top", self._each_top_box())
        )
        pairs_df = probes.join(
            self._level(self.levels[0], "child"),
            (F.col("top") == child["box"]) & is_relevant["target"],
        )
        pairs_df = pairs_df.select(probe, child.alias("target")).withColumn(
            "is_settled", is_settled
        )
        for level in self.levels[1:]:
            children = self._level(level, "child")
            for side in ("probe", "target") if level < start_level else ("target",):
                # Settled pairs get a negative join key that matches no box, so they pass through the left join.
                parent_key = F.when(F.col("is_settled"), -1 - probe["box"]).otherwise(
                    F.col(side)["box"]
                )
                is_child = parent_key == F.shiftright(child["box"], self._bits)
                pairs_df = pairs_df.join(children, is_child & is_relevant[side], "left")
                pairs_df = pairs_df.filter(
                    F.col("is_settled") | child.isNotNull()
                ).withColumn(side, F.coalesce(child, side))
                pairs_df = pairs_df.select(
                    probe,
                    target,
                    (F.col("is_settled") | is_settled).alias("is_settled"),
                )
                # Coalesce splits whole-stage codegen; otherwise the generated method would grow too large to compile.
                pairs_df = pairs_df.coalesce(num_partitions)
        return pairs_df.drop("is_settled")

    def _level(self, level: int, alias: str) -> DataFrame:
        return self._boxes.filter(F.col("level") == level).select(
            F.struct("*").alias(alias)
        )

    def _each_top_box(self) -> Column:
        return F.explode(
            F.sequence(
                F.lit(0), F.lit(self._last_rank >> (self.levels[0] * self._bits))
            )
        )


def _min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the Euclidean distance between points in two boxes."""
    return geo.euclidean_norm(
        F.greatest(offset - extent, F.lit(0.0))
        for offset, extent in _axis_offsets_and_extents(box_a, box_b)
    )


def _max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return an upper bound on the Euclidean distance between points in two boxes."""
    return geo.euclidean_norm(
        offset + extent for offset, extent in _axis_offsets_and_extents(box_a, box_b)
    )


def _axis_offsets_and_extents(
    box_a: Column, box_b: Column
) -> Iterator[tuple[Column, Column]]:
    """Yield, for each axis, the distance between two box centers and the sum of their half-extents."""
    for axis in _AXES:
        yield F.abs(box_a[f"middle_{axis}"] - box_b[f"middle_{axis}"]), box_a[
            f"half_{axis}"
        ] + box_b[f"half_{axis}"]


def _prepare_probes(points: DataFrame) -> DataFrame:
    # Probes are small but compute-heavy, so repartition explicitly to stop AQE from coalescing partitions.
    # The points must be materialized, or Spark may reuse the upstream shuffle instead.
    return points.select("spot", *_AXES).repartition(
        _get_shuffle_partitions(points), "spot"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
