"""Link 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

The join traverses pairs of trie nodes, counts the bits in which their prefixes differ, and prunes pairs
that exceed the error budget. The budget grows with depth: when split into ``distance + 1`` blocks,
any two matching fingerprints have a rotation whose first ``j`` blocks differ in fewer than ``j`` bits, for
every ``j`` (the cycle lemma). So there is one trie per rotation, and none allows a mismatch in its top block.

Spark expands the top levels until every node pair fits in a task, and each task traverses the rest locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.arrays import lengths_to_offsets, run_offsets, run_sums
from wardbook.llm.workers import ship_package
from wardbook.operators.lookup import join_lookup
from wardbook.scratch import materialize, create_scratch_folder

_FINGERPRINT_BITS = 64
# A node pair is identified by its trie, its depth and the bit prefixes of both nodes.
_NODE_PAIR_COLUMNS = ["trie", "depth", "left", "right"]
_LEVELS_PER_SHUFFLE = 4
_PAIRS_PER_BATCH = 1 << 15


def hamming_links(
    fingerprints: DataFrame, distance: int, max_pair_size: int = 100_000
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within ``distance``.

    The input must be deduplicated. Each task returns a spanning forest of the pairs it finds, so a
    dense cluster yields about as many edges as it has members. Node pairs with more than
    ``max_pair_size`` fingerprints are split before being assigned to a task.
    """
    if not 0 <= distance < _FINGERPRINT_BITS or max_pair_size < 2:
        raise ValueError(
            "distance must be between 0 and 63, and task_fingerprints at least 2"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, offsets in _rebatch_by_node_pair(batches):
            keys = members["key"].to_numpy().view(np.uint64)
            values = members["fingerprint"].to_numpy()
            starts, ends = offsets[:-1], offsets[1:]
            left_sizes, right_sizes = (
                run_sums(members[side].to_numpy(), offsets)
                for side in ("in_left", "in_right")
            )
            roots = np.stack(
                [
                    starts,
                    starts + left_sizes,
                    ends - right_sizes,
                    ends,
                    np.zeros_like(starts),
                ]
            )
            component_ids = values[_find_components(keys, roots, distance)]
            yield pa.record_batch(
                {
                    "a": values[values != component_ids],
                    "b": component_ids[values != component_ids],
                }
            )

    ship_package(fingerprints.sparkSession)
    side_flags = [
        (_path() == F.col(side)).cast("int").alias(f"in_{side}")
        for side in ("left", "right")
    ]
    members = _partition_node_pairs(fingerprints, distance, max_pair_size)
    sorted_members = members.repartition(*_NODE_PAIR_COLUMNS).sortWithinPartitions(
        *_NODE_PAIR_COLUMNS, "key"
    )
    return sorted_members.select("*", *side_flags).mapInArrow(
        find_edges, "a long, b long"
    )


def _max_distance_at_depth(depth: int, distance: int) -> int:
    """Return the mismatches allowed in the top ``depth`` bits: one less than the number of blocks they may overlap."""
    return max(-(-depth * (distance + 1) // _FINGERPRINT_BITS) - 1, 0)


def _path() -> Column:
    return F.expr(f"shiftrightunsigned(key, {_FINGERPRINT_BITS} - depth)")


def _partition_node_pairs(
    fingerprints: DataFrame, distance: int, max_pair_size: int
) -> DataFrame:
    """Return one row per node pair and fingerprint under either node, splitting oversized pairs into child pairs."""
    folder = create_scratch_folder(fingerprints.sparkSession, "tries")
    value = F.col("fingerprint")
    depth = _FINGERPRINT_BITS // (distance + 1)
    shifts = [
        _FINGERPRINT_BITS * trie // (distance + 1) for trie in range(distance + 1)
    ]
    rotations = [
        F.shiftleft(value, shift).bitwiseOR(
            F.shiftrightunsigned(value, -shift % _FINGERPRINT_BITS)
        )
        for shift in shifts
    ]
    members = fingerprints.select(
        value, F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    members = members.withColumn("depth", F.lit(depth)).withColumns(
        {"left": _path(), "right": _path()}
    )
    completed_dfs = []
    while True:
        both_exist = (F.min(_path()) == F.col("left")) & (
            F.max(_path()) == F.col("right")
        )
        sizes = members.groupBy(*_NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"), both_exist.alias("both_exist")
        )
        oversized_pairs = materialize(
            sizes.filter(F.col("size") > max_pair_size), folder
        )
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members)
        flagged = materialize(
            join_lookup(members, oversized_pairs, _NODE_PAIR_COLUMNS, "left"), folder
        )
        completed_dfs.append(flagged.filter("size IS NULL").select(*members.columns))
        levels = min(_LEVELS_PER_SHUFFLE, _FINGERPRINT_BITS - depth)
        depth += levels
        members = _expand_node_pairs(
            flagged.filter("both_exist"),
            levels,
            _max_distance_at_depth(depth, distance),
        ).select(*members.columns)


def _expand_node_pairs(members: DataFrame, levels: int, max_distance: int) -> DataFrame:
    partner_start = F.shiftleft(
        F.when(_path() == F.col("left"), F.col("right")).otherwise(F.col("left")),
        levels,
    )
    expanded = members.withColumn(
        "partner", F.explode(F.sequence(partner_start, partner_start + (2**levels - 1)))
    )
    expanded = expanded.withColumn("depth", F.col("depth") + levels)
    candidates = expanded.filter(
        F.bit_count(_path().bitwiseXOR(F.col("partner"))) <= max_distance
    )
    return candidates.withColumns(
        {"left": F.least(_path(), "partner"), "right": F.greatest(_path(), "partner")}
    )


def _rebatch_by_node_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no node pair spans two batches, yielding each batch with its pair offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = run_offsets(*[rows[name].to_numpy() for name in _NODE_PAIR_COLUMNS])[
            :-1
        ]
        yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _find_components(keys: np.ndarray, roots: np.ndarray, distance: int) -> np.ndarray:
    """Return the smallest index in each key's connected component, searching below the given node pairs.

    A node is a range of the sorted keys. A pair is an array column holding both ranges and the mismatch count so far.
    """

    @cache
    def cumulative_zero_counts(depth: int) -> np.ndarray:
        return lengths_to_offsets(
            keys >> (_FINGERPRINT_BITS - 1 - depth) & 1 == 0
        ).astype(np.int32)

    union_find = _UnionFind(len(keys))
    stack = [(0, roots)]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, mismatches = pairs
        pairs = pairs[
            :,
            (a < a_end)
            & (b < b_end)
            & (mismatches <= _max_distance_at_depth(depth, distance)),
        ]
        pairs = pairs[:, ~union_find.spans(*pairs[:4])]
        a, a_end, b, b_end, _ = pairs
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        is_match = is_leaf_pair & (np.bitwise_count(keys[a] ^ keys[b]) <= distance)
        union_find.link(a[is_match], b[is_match])

        a, a_end, b, b_end, mismatches = pairs[:, ~is_leaf_pair]
        if len(a):
            zeros = cumulative_zero_counts(depth)
            a_mid = a + zeros[a_end] - zeros[a]
            b_mid = b + zeros[b_end] - zeros[b]
            children = np.hstack(
                [
                    np.stack([a, a_mid, b, b_mid, mismatches]),
                    np.stack([a_mid, a_end, b_mid, b_end, mismatches]),
                    np.stack([a, a_mid, b_mid, b_end, mismatches + 1]),
                    np.stack([a_mid, a_end, b, b_mid, mismatches + 1])[:, a != b],
                ]
            )
            for start in reversed(range(0, children.shape[1], _PAIRS_PER_BATCH)):
                stack.append(
                    (
                        depth + 1,
                        children[:, start : start + _PAIRS_PER_BATCH].astype(np.int32),
                    )
                )
    return union_find.leaders


class _UnionFind:
    """Disjoint sets of indices, each represented by its smallest index."""

    def __init__(self, size: int) -> None:
        self.leaders = np.arange(size)
        self._run = np.arange(size)

    def spans(
        self, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray
    ) -> np.ndarray:
        """Check whether both ranges already belong to a single set, so the node pair can be pruned."""
        run_ids = self._run
        return (
            (self.leaders[a] == self.leaders[b])
            & (run_ids[a] == run_ids[a_end - 1])
            & (run_ids[b] == run_ids[b_end - 1])
        )

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (disjoint := self.leaders[a] != self.leaders[b]).any():
            a = self.leaders[a[disjoint]]
            b = self.leaders[b[disjoint]]
            np.minimum.at(self.leaders, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.leaders[self.leaders], self.leaders
            ):
                self.leaders = grandparents
            self._run = lengths_to_offsets(self.leaders[1:] != self.leaders[:-1])
