"""Exact top-k search by inner product.

Queries and candidates are hash-partitioned into tiles by id, so duplicate vectors don't cause skew.
Each vector is shuffled once per tile of the other side, so tiles are as large as a task can hold.
A task indexes both of its tiles as cover trees, one per block. Each query tree searches the candidate trees in
turn, carrying over its k-th best scores. Only a task's top ``k`` rows per query reach the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from wardbook.llm.workers import ship_package
from wardbook.scratch import materialize


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    block_size: int = 8192,
    tile_bytes: int = 64 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers; shorter vectors are zero-padded.
    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, vector or component
    are ignored. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    Scores are clamped to the 64-bit range.

    Each tree indexes up to ``block_size`` vectors, and each task receives up to about ``tile_bytes`` per side.
    """
    if min(k, block_size, tile_bytes) < 1:
        raise ValueError("k, block_size and tile_bytes must be positive")

    def search_tiles(query_tile: pa.Table, data_tile: pa.Table) -> pa.Table:
        if not len(query_tile) or not len(data_tile):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
            )
        dim = max(
            pc.max(pc.list_value_length(tile["vector"])).as_py()
            for tile in (query_tile, data_tile)
        )
        data_trees = _build_cover_trees(data_tile, dim, block_size)
        first_tree = next(data_trees)
        searches = [
            DualTreeSearch(tree, first_tree, k)
            for tree in _build_cover_trees(query_tile, dim, block_size)
        ]
        for tree in data_trees:
            for search in searches:
                search.extend(tree)
        return pa.concat_tables(map(_to_top_k_table, searches))

    ship_package(queries.sparkSession)
    sides = {
        "query_tile": materialize(_prepare_vectors(queries)),
        "data_tile": materialize(_prepare_vectors(candidates)),
    }
    tile_counts = dict(
        zip(sides, _compute_tile_counts(*sides.values(), block_size, tile_bytes))
    )
    left, right = (
        df.drop("length")
        .withColumn(side, F.pmod(F.xxhash64("vec_id"), tile_counts[side]).cast("int"))
        .withColumn(
            other_side,
            F.explode(F.sequence(F.lit(0), F.lit(tile_counts[other_side] - 1))),
        )
        .groupBy(*sides)
        for (side, df), other_side in zip(sides.items(), reversed(sides))
    )
    local_top_k = left.cogroup(right).applyInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Keep the smallest null-free ``vector`` per id, and add its ``length`` to size tiles without reading vectors."""
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    # As a filter, this check would be pushed down and duplicate the expression that computes the vector.
    valid_vector = F.when(F.forall("vector", lambda x: x.isNotNull()), F.col("vector"))
    deduplicated = (
        typed.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min(valid_vector).alias("vector"))
    )
    return deduplicated.filter(F.col("vector").isNotNull()).withColumn(
        "length", F.size("vector")
    )


def _compute_tile_counts(
    queries: DataFrame, candidates: DataFrame, block_size: int, tile_bytes: int
) -> tuple[int, int]:
    """Return the fewest tiles per side that fit ``tile_bytes`` and, given enough blocks, fill the shuffle partitions."""

    def count_blocks_and_tiles(df: DataFrame) -> tuple[int, int]:
        n_rows, n_bytes = df.agg(F.count("*"), F.sum(8 * (F.col("length") + 1))).first()
        return 1 + n_rows // block_size, 1 + (n_bytes or 0) // tile_bytes

    (_, query_tiles), (data_blocks, data_tiles) = count_blocks_and_tiles(
        queries
    ), count_blocks_and_tiles(candidates)
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return query_tiles, max(
        data_tiles, min(data_blocks, math.ceil(n_partitions / query_tiles))
    )


def _build_cover_trees(
    tile: pa.Table, dim: int, block_size: int
) -> Iterator[CoverTree]:
    for start in range(0, len(tile), block_size):
        block = tile.slice(start, block_size)
        lengths = pc.list_value_length(block["vector"]).to_numpy()
        vectors = np.zeros((len(block), dim), np.int64)
        vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
            block["vector"]
        ).to_numpy()
        yield CoverTree(block["vec_id"].to_numpy(), vectors)


def _to_top_k_table(search: DualTreeSearch) -> pa.Table:
    has_score = search.scores != NO_SCORE
    query_ids = np.repeat(search.queries.ids, has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": search.ids[has_score],
            "score": search.scores[has_score],
        }
    )
