"""Exact maximum inner product search between two blocks of integer vectors, using dual-tree search on cover trees.

The node-pair bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import numpy as np

from wardbook.llm.arrays import lengths_to_offsets, concat_ranges

NO_SCORE = np.iinfo(np.int64).min
# Floating-point bounds are widened by this relative tolerance, so rounding never prunes a true result.
_TOLERANCE = 1e-6
_POINTS_PER_BATCH = 256
_PAIRS_PER_BATCH = 1 << 17
# Bounding a few points costs more than scoring them, so children must average at least this fraction of a full leaf.
_MIN_FILL_RATIO = 1 / 8


class CoverTree:
    """A cover tree in which node ``n`` holds ``points[start[n]:end[n]]``, all within ``radius[n]`` of its center.

    A node's center is its first point and is shared with its first child. Child centers are more than
    ``radius / base`` apart and cover the node's points within that distance. A node is a leaf if it has at most
    ``leaf_size`` points, if its points are identical, or if splitting it would create too many small children.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = 64,
        base: float = 1.3,
    ) -> None:
        points = vectors.astype(np.float64)
        order = np.arange(len(vectors))
        spans, node_metadata = [(0, len(vectors))], []
        for start, end in spans:
            point_indices = order[start:end]
            centered = points[point_indices] - points[point_indices[0]]
            sq_distances = np.einsum("ij,ij->i", centered, centered)
            first_child = len(spans)
            if end - start > leaf_size and sq_distances.any():
                max_children = (end - start) / (leaf_size * _MIN_FILL_RATIO)
                labels = _assign_nearest_centers(
                    centered, sq_distances, sq_distances.max() / base**2, max_children
                )
                if labels is not None:
                    order[start:end] = point_indices[np.argsort(labels, kind="stable")]
                    child_offsets = start + lengths_to_offsets(np.bincount(labels // 2))
                    spans.extend(zip(child_offsets[:-1], child_offsets[1:]))
            node_metadata.append(
                (np.sqrt(sq_distances.max()), first_child, len(spans) - first_child)
            )

        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.start, self.end = np.array(spans).T
        self.radius, self.first_child, self.child_count = map(
            np.array, zip(*node_metadata)
        )
        self.norm = np.linalg.norm(self.points[self.start], axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])


class DualTreeSearch:
    """Find the top ``k`` ``scores`` and their ``ids`` in ``data`` for each point of ``queries``, in tree order.

    Ties are broken by the smaller id, and points with the query's own id are excluded. Unfilled result
    slots hold ``NO_SCORE``. ``scored`` counts the point pairs whose inner product was computed.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self._k = queries, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored = 0
        self.extend(data)

    def extend(self, data: CoverTree) -> None:
        """Search an additional data tree. Existing scores are retained and used for pruning from the root down."""
        queries, self._data = self.queries, data
        # Doubles multiply much faster than integers, and are exact while every sum stays below 2 ** 53.
        self._doubles_suffice = (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        ) < 2**52
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes = self._descend_data(query_node, data_nodes)
            if len(data_nodes):
                stack.extend(
                    (child, data_nodes)
                    for child in queries.children(np.array([query_node]))
                )

    def _descend_data(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Prune and expand the data nodes paired with a query node. Return those remaining for its children."""
        queries, data = self.queries, self._data
        query_rows = slice(queries.start[query_node], queries.end[query_node])
        bounds = self._bounds(query_node, data_nodes)
        batch_size = _POINTS_PER_BATCH
        while True:
            is_candidate = bounds >= self.scores[query_rows, -1].min()
            data_nodes = data_nodes[is_candidate]
            bounds = bounds[is_candidate]
            if queries.child_count[query_node]:
                selected = (data.radius[data_nodes] > queries.radius[query_node]) & (
                    data.child_count[data_nodes] > 0
                )
            else:
                selected = _select_top_nodes(
                    bounds, (data.end - data.start)[data_nodes], batch_size
                )
            if not selected.any():
                return data_nodes
            leaves = data_nodes[selected & (data.child_count[data_nodes] == 0)]
            if len(leaves):
                self._score(
                    query_rows,
                    concat_ranges(
                        data.start[leaves], data.end[leaves] - data.start[leaves]
                    ),
                )
                batch_size *= 2
            child_nodes = data.children(data_nodes[selected])
            data_nodes = np.concatenate([data_nodes[~selected], child_nodes])
            bounds = np.concatenate(
                [bounds[~selected], self._bounds(query_node, child_nodes)]
            )

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product between points in ``query_node`` and in each data node."""
        queries, data = self.queries, self._data
        center_products = (
            data.points[data.start[data_nodes]]
            @ queries.points[queries.start[query_node]]
        )
        max_norm_products = (queries.norm[query_node] + queries.radius[query_node]) * (
            data.norm[data_nodes] + data.radius[data_nodes]
        )
        return (
            center_products
            + max_norm_products * (1 + _TOLERANCE)
            - queries.norm[query_node] * data.norm[data_nodes]
        )

    def _score(self, query_rows: slice, data_indices: np.ndarray) -> None:
        """Score queries against data points in batches of bounded size."""
        for query_start in range(query_rows.start, query_rows.stop, _POINTS_PER_BATCH):
            query_batch = slice(
                query_start, min(query_start + _POINTS_PER_BATCH, query_rows.stop)
            )
            data_batch_size = _PAIRS_PER_BATCH // (query_batch.stop - query_start)
            for data_start in range(0, len(data_indices), data_batch_size):
                data_batch = data_indices[data_start : data_start + data_batch_size]
                products = self._products(query_batch, data_batch)
                self.scored += products.size
                # Few products reach a query's k-th best score, so rank only the rows and columns that contain one.
                is_candidate = products >= self.scores[query_batch, -1:].astype(
                    products.dtype
                )
                rows = np.flatnonzero(is_candidate.any(axis=1))
                columns = np.flatnonzero(is_candidate.any(axis=0))
                if len(rows):
                    self._keep_best(
                        query_start + rows,
                        data_batch[columns],
                        products[np.ix_(rows, columns)].astype(np.int64),
                    )

    def _products(self, query_rows: slice, data_indices: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using doubles when they have enough precision."""
        queries, data = self.queries, self._data
        float_products = queries.points[query_rows] @ data.points[data_indices].T
        if self._doubles_suffice:
            return float_products
        # Integer sums wrap on overflow, so they are exact whenever the final result fits.
        products = queries.vectors[query_rows] @ data.vectors[data_indices].T
        (
            products[float_products >= 2.0**63],
            products[float_products <= -(2.0**63)],
        ) = (~NO_SCORE, NO_SCORE + 1)
        return products

    def _keep_best(
        self, query_rows: np.ndarray, data_indices: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge a batch of inner products into the top ``k`` results of the given queries."""
        queries = self.queries
        data = self._data
        k = self._k
        products[queries.ids[query_rows, None] == data.ids[data_indices]] = NO_SCORE
        scores = np.hstack([self.scores[query_rows], products])
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        )
        previous_ids = self.ids[query_rows][rows, np.minimum(columns, k - 1)]
        ids = np.where(
            columns < k,
            previous_ids,
            data.ids[data_indices[np.maximum(columns - k, 0)]],
        )
        order = np.lexsort((ids, ~scores[rows, columns], rows))
        top_k = order[
            np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = (
            scores[rows, columns][top_k],
            ids[top_k],
        )


def _assign_nearest_centers(
    points: np.ndarray, sq_norms: np.ndarray, sq_radius: float, max_centers: float
) -> np.ndarray | None:
    """Select centers by farthest-first traversal from the origin until all squared distances are within ``sq_radius``.

    The ``i``-th center is labeled ``2 * i``, and the other points nearest to it ``2 * i + 1``.
    Return the labels, or None if more than ``max_centers`` centers are needed.
    """
    labels = np.ones(len(points), np.int64)
    min_sq_distances = sq_norms.copy()
    centers = [0]
    while min_sq_distances[farthest := min_sq_distances.argmax()] > sq_radius:
        if len(centers) + 1 > max_centers:
            return None
        sq_distances = sq_norms - 2 * (points @ points[farthest]) + sq_norms[farthest]
        labels[sq_distances < min_sq_distances] = 2 * len(centers) + 1
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
        centers.append(farthest)
    labels[centers] -= 1
    return labels


def _select_top_nodes(
    bounds: np.ndarray, sizes: np.ndarray, min_points: int
) -> np.ndarray:
    """Return a mask selecting nodes in descending bound order until they hold at least ``min_points`` points."""
    order = np.argsort(-bounds)
    selected = np.zeros(len(bounds), bool)
    selected[order] = lengths_to_offsets(sizes[order])[:-1] < min_points
    return selected
