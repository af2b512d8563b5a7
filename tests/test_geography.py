"""Compare distance joins, connected components and geometric medians with brute force on synthetic locations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_tuples, weekly_row, write_tables
from wardbook.operators import spatial
from wardbook.operators.components import connected_components
from wardbook.queries import maps
from wardbook.queries.statements import render_statement


@pytest.fixture(scope="module")
def globe(tmp_path_factory) -> str:
    """Write a spatially skewed dataset and return its path.

    A third of the hospitals share one point. The rest are in a city, near the poles, along the antimeridian or
    scattered at random.
    """
    rng = random.Random(5)
    coords = [(41.8, -87.6)] * 900
    coords += [(rng.gauss(41.8, 0.25), rng.gauss(-87.6, 0.25)) for _ in range(800)]
    coords += [(rng.uniform(30, 33), rng.uniform(-100, -96)) for _ in range(500)]
    coords += [
        (rng.choice([-1, 1]) * rng.uniform(89.3, 90), rng.uniform(-180, 180))
        for _ in range(150)
    ]
    coords += [
        (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        for _ in range(150)
    ]
    coords += [(rng.uniform(-95, 95), rng.uniform(-190, 190)) for _ in range(200)]
    hospitals = [
        {
            "id": f"{hospital_id:06d}",
            "latitude": lat,
            "longitude": lon,
            "emergency_service": rng.random() < 0.6,
        }
        for hospital_id, (lat, lon) in zip(
            rng.sample(range(10**6), len(coords)), coords
        )
    ]
    weekly_rows = [
        weekly_row(
            row["id"], "2022-12-02", icu_beds=3, icu_bed_occupied=rng.uniform(0, 4)
        )
        for row in hospitals[::2]
    ]
    return write_tables(
        tmp_path_factory.mktemp("globe"), hospitals=hospitals, weekly_beds=weekly_rows
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, settings):
    if request.param == "shuffled":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def pairwise_distances_km(latitudes, longitudes) -> np.ndarray:
    lat, lon = np.radians(np.array([latitudes, longitudes], dtype=float))[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


@pytest.mark.parametrize(
    "query", [maps.nearest_emergency_hospital, maps.spare_icu_beds_nearby]
)
def test_distance_joins_match_brute_force(spark, globe, either_plan, query):
    assert_matches_sql(query(spark, globe), render_statement(query.__name__), globe)


@pytest.mark.parametrize("km", [20.0, 3.0])
def test_coverage_clusters_match_brute_force(spark, globe, either_plan, km):
    emergency_df = spark.read.parquet(f"{globe}/hospitals.parquet").filter(
        "emergency_service AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    ids, *coords = zip(*collect_tuples(emergency_df, "id", "latitude", "longitude"))
    nearby_pairs = np.argwhere(pairwise_distances_km(*coords) <= km)
    expected = reference_components(
        ids, [(ids[a], ids[b]) for a, b in nearby_pairs if a < b]
    )
    assert (
        dict(
            collect_tuples(
                maps.emergency_coverage_clusters(spark, globe, km),
                "hospital_id",
                "cluster_id",
            )
        )
        == expected
    )


def test_sums_match_brute_force_for_dense_clusters_inside_across_and_outside_radius(
    spark,
):
    rng = np.random.default_rng(7)
    cluster_origins = np.array(
        [(40.0, -90.0), (40.05, -90.0), (40.18, -90.0), (41.0, -90.0)]
    )
    coords = (
        np.repeat(cluster_origins, 700, axis=0) + rng.uniform(0, 0.01, (2800, 2))
    ).round(6)
    weights = rng.integers(1, 1000, len(coords))
    rows = zip(range(len(coords)), *coords.T.tolist(), weights.tolist())
    points_df = spark.createDataFrame(
        rows, "id long, latitude double, longitude double, weight long"
    )
    decimal_columns = {
        name: F.col(name).cast("decimal(9, 6)") for name in ("latitude", "longitude")
    }
    points_df = spatial.with_point_code(points_df.withColumns(decimal_columns))

    sums_df = spatial.sum_within_radius(
        spatial.aggregate_by_point(points_df, nearby=F.sum("weight")), 20.0, ["nearby"]
    )
    expected = (pairwise_distances_km(*coords.T) <= 20.0) @ weights
    assert dict(
        collect_tuples(points_df.join(sums_df, "spot"), "id", "nearby")
    ) == dict(enumerate(expected))


def test_nearest_hospital_breaks_ties_by_smallest_id_even_at_antipode(spark, tmp_path):
    coords_by_id = {
        "000003": (0, 1),
        "000002": (0, -1),
        "000004": (1, 0),
        "100000": (0, 0),
        "100001": (0, 180),
    }
    hospitals = [
        {
            "id": hospital_id,
            "latitude": lat,
            "longitude": lon,
            "emergency_service": hospital_id < "1",
        }
        for hospital_id, (lat, lon) in coords_by_id.items()
    ]
    result_df = maps.nearest_emergency_hospital(
        spark, write_tables(tmp_path, hospitals=hospitals)
    ).orderBy("hospital_id")
    near_km, far_km = (
        pytest.approx(6371 * np.radians(degrees)) for degrees in (1, 179)
    )
    assert collect_tuples(result_df) == [
        ("100000", "000002", near_km),
        ("100001", "000002", far_km),
    ]


def test_connected_components_match_union_find_on_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 3000)]
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(500)]
    actual = dict(
        collect_tuples(
            connected_components(
                spark.createDataFrame([*edges, (9, 9), (7000, 7000)], "a long, b long")
            )
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert (
        len(set(actual.values()))
        == len(set(expected.values()))
        == len({(actual[n], expected[n]) for n in actual})
    )


def find_min_cost(points: np.ndarray) -> float:
    """Return the minimum total distance to the points. The cost is convex, so nested ternary searches find it."""

    def ternary_search(cost_fn, low, high):
        for _ in range(50):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if cost_fn(left) <= cost_fn(right) else (left, high)
            )
        return cost_fn(low)

    xs, ys = points.T
    return ternary_search(
        lambda x: ternary_search(
            lambda y: np.hypot(xs - x, ys - y).sum(), ys.min(), ys.max()
        ),
        xs.min(),
        xs.max(),
    )


def test_robust_center_cost_is_within_tolerance_of_optimum(spark, tmp_path):
    rng = np.random.default_rng(7)
    points_by_state = {
        None: [(0.1, 0.7)] * 7,
        "pair": [(1, 1), (2, 3)],
        "line": [(n**2 / 50, 5) for n in range(30)],
        "heavy point": [(30, -90)] * 51 + [(35, -80)] * 49 + [(20, -85)],
        "wrong geocodes": [*rng.normal((40, -100), 0.5, (60, 2)), (0, 0), (-99, 40)],
    }
    for trial in range(30):
        centers = rng.normal(size=(4, 2)) * 10 ** rng.uniform(-3, 1, (4, 1))
        samples = [
            rng.normal(center, rng.choice([0, 1e-5, 0.1]), (rng.choice([1, 20, 21]), 2))
            for center in centers
        ]
        points_by_state[f"clumps {trial}"] = np.vstack(samples)
    points_by_state = {
        state: np.round(np.array(points, dtype=float), 6)
        for state, points in points_by_state.items()
    }
    rows = [
        (state, *point) for state, points in points_by_state.items() for point in points
    ]
    hospitals = [
        dict(zip(("id", "state", "latitude", "longitude"), (str(n), *row)))
        for n, row in enumerate(rows)
    ]

    actual = collect_tuples(
        maps.robust_map_centers(spark, write_tables(tmp_path, hospitals=hospitals))
    )
    assert len(actual) == len(points_by_state)
    for state, count, lat, lon, cost in actual:
        points = points_by_state[state]
        assert count == len(points)
        assert cost == pytest.approx(np.hypot(*(points - (lat, lon)).T).sum())
        assert cost <= 1.001 * find_min_cost(points)
