"""Test cover trees and top-k search against brute-force inner products."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    assert_rows,
    read_input_rows,
    get_executed_plan,
    write_tables,
)
from wardbook.llm import queries, search
from wardbook.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from wardbook.llm.search import top_inner_products


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int = 5) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def generate_clustered_vectors(rng, count: int, dim: int) -> np.ndarray:
    return rng.integers(-1000, 1000, (40, dim))[
        rng.integers(0, 40, count)
    ] + rng.integers(-9, 10, (count, dim))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.arange(600),
        generate_clustered_vectors(np.random.default_rng(1), 600, 3),
        leaf_size=1,
    )
    assert sorted(tree.ids) == list(range(600))
    for node in np.flatnonzero(tree.child_count):
        children = tree.children(np.array([node]))
        node_points = tree.points[tree.start[node] : tree.end[node]]
        centers = tree.points[tree.start[children]]
        cover_radius = tree.radius[node] / 1.3
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.radius[children].max() <= cover_radius + 1e-9
        )
        assert (
            np.linalg.norm(centers[:, None] - centers, axis=2) > cover_radius
        ).sum() == len(centers) * (len(centers) - 1)


@pytest.mark.parametrize("leaf_size", [1, 8, 64])
@pytest.mark.parametrize(
    "largest", [1, 100, 10**9], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_dual_tree_search_matches_brute_force(leaf_size, largest):
    rng = np.random.default_rng(leaf_size)
    ids = rng.permutation(400) - 50
    vectors = rng.integers(-largest, largest + 1, (400, 4))
    query_tree = CoverTree(ids[:90], vectors[:90], leaf_size)
    top_k = DualTreeSearch(query_tree, CoverTree(ids, vectors, leaf_size), 5)
    actual = [
        (q, r + 1, top_k.ids[n, r], top_k.scores[n, r])
        for n, q in enumerate(query_tree.ids)
        for r in range(5)
    ]
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual) == sorted(
        brute_force_top_k(dict(list(vectors_by_id.items())[:90]), vectors_by_id)
    )


def test_scores_saturate_on_int64_overflow():
    ids = np.arange(4)
    vectors = np.array([[2**40], [2**40], [-(2**40)], [3]])
    top_k = DualTreeSearch(CoverTree(ids[:1], vectors[:1]), CoverTree(ids, vectors), 3)
    assert (top_k.ids.tolist(), top_k.scores.tolist()) == (
        [[1, 3, 2]],
        [[2**63 - 1, 3 * 2**40, 1 - 2**63]],
    )


def test_search_prunes_most_pairs_of_clustered_vectors():
    ids = np.arange(8000)
    vectors = generate_clustered_vectors(np.random.default_rng(2), 8000, 32)
    top_k = DualTreeSearch(
        CoverTree(ids[:2000], vectors[:2000]), CoverTree(ids, vectors), 5
    )
    assert (top_k.scores != NO_SCORE).all() and top_k.scored < 0.15 * 2000 * 8000


def test_unclustered_vectors_share_leaves_and_few_scores_are_ranked(monkeypatch):
    ranked_sizes = []
    original_partition = np.partition
    monkeypatch.setattr(
        np,
        "partition",
        lambda a, *args, **kw: ranked_sizes.append(a.size)
        or original_partition(a, *args, **kw),
    )
    directions = np.random.default_rng(5).normal(size=(6000, 48))
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    tree = CoverTree(np.arange(6000), vectors)
    top_k = DualTreeSearch(CoverTree(np.arange(600), vectors[:600]), tree, 5)
    assert 1 < len(tree.start) < 600
    assert sum(ranked_sizes) < 0.25 * top_k.scored


@pytest.mark.parametrize("largest", [1, 10**8], ids=["many ties", "beyond doubles"])
def test_search_is_exact_for_large_leaves_with_duplicates(largest):
    rng = np.random.default_rng(6)
    ids = rng.permutation(1500)
    vectors = rng.integers(-largest, largest + 1, (1500, 300))
    vectors[::5], vectors[1] = vectors[0], 0
    query_tree = CoverTree(ids[:300], vectors[:300])
    tree = CoverTree(ids, vectors)
    top_k = DualTreeSearch(query_tree, tree, 5)
    assert (tree.end - tree.start)[tree.child_count == 0].max() > 1000
    for query_id, products, scores, match_ids in zip(
        query_tree.ids, query_tree.vectors @ vectors.T, top_k.scores, top_k.ids
    ):
        is_candidate = ids != query_id
        assert (
            list(zip(-scores, match_ids))
            == sorted(zip(-products[is_candidate], ids[is_candidate]))[:5]
        )


def test_extend_keeps_existing_results_and_prunes_lower_scoring_tree():
    ids = np.arange(400)
    vectors = np.random.default_rng(4).integers(90, 100, (400, 4))
    top_k = DualTreeSearch(
        CoverTree(ids[:50], vectors[:50]), CoverTree(ids, vectors), 5
    )
    ids_before = top_k.ids.copy()
    scored_before = top_k.scored
    top_k.extend(CoverTree(ids + 400, vectors // 2))
    assert (top_k.ids == ids_before).all() and top_k.scored == scored_before


def test_edge_case_embeddings_are_quantized_or_dropped(spark, tmp_path, data_dir):
    valid_rows = read_input_rows(data_dir, "embeddings")
    valid_rows += [
        (1000, [0.0] * 64),
        (1050, []),
        (-50, [-0.001, 3.5]),
        (1001, [2.0] * 70),
        (1300, [1e9, -1e9]),
    ]
    invalid_rows = [
        (1100, None),
        (1150, [1.0, None]),
        (1200, [math.nan]),
        (1250, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in embedding]
        for vec_id, embedding in valid_rows
    }
    result_df = queries.best_matching_embeddings(
        spark,
        write_tables(tmp_path, embeddings=valid_rows + invalid_rows + valid_rows[:60]),
    )
    assert_rows(
        result_df,
        brute_force_top_k({i: v for i, v in vectors.items() if i % 50 == 0}, vectors),
    )


def test_each_side_is_quantized_once_and_invalid_duplicates_are_ignored(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_materialize = search.materialize
    monkeypatch.setattr(
        search,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    rows = [
        (0, [1.0]),
        (0, None),
        (1, [None]),
        (1, [-5.0, None]),
        (1, [3.0]),
        (1, [2.0]),
        (2, [None]),
        (None, [9.0]),
    ]
    result_df = queries.best_matching_embeddings(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert_rows(result_df, [(0, 1, 1, 256 * 512)])
    assert [plan.count("transform(") for plan in plans] == [1, 1]


@pytest.mark.parametrize(
    ("count", "block_size", "tile_bytes"),
    [(120, 16, 1 << 20), (120, 7, 1000), (3, 1, 10)],
)
def test_blocked_search_matches_brute_force_with_duplicate_vectors(
    spark, count, block_size, tile_bytes
):
    rng = np.random.default_rng(3)
    vectors = {
        n: [9, 9] if n % 3 == 0 else rng.integers(-9, 10, 2).tolist()
        for n in range(count)
    }
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<int>"
    )
    result_df = top_inner_products(
        vectors_df, vectors_df, block_size=block_size, tile_bytes=tile_bytes
    )
    assert_rows(result_df, brute_force_top_k(vectors, vectors))
