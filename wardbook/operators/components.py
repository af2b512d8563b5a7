"""Connected components using randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.lookup import join_lookup
from wardbook.operators.reshape import explode_structs, build_struct
from wardbook.scratch import materialize, create_scratch_folder

# A star graph contracts in two iterations under a fixed node ordering, whereas reordering would only halve it.
_ITERATIONS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` connected to another node by an edge (``a``, ``b``).

    Each iteration maps every node to the lowest-hash node among itself and its neighbors. This removes
    a constant fraction of the nodes regardless of topology, so a path of n edges takes about
    log2(n) iterations. Neighbors are aggregated without being collected into adjacency lists.
    """
    scratch_dir = create_scratch_folder(edges.sparkSession, "components")
    a, b = F.col("a"), F.col("b")
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges), scratch_dir)
    while not edges.isEmpty():
        seed = F.lit(len(mappings) // _ITERATIONS_PER_ORDERING)
        min_hash_node = F.when(F.xxhash64(seed, a) <= F.xxhash64(seed, b), a).otherwise(
            b
        )
        endpoints = explode_structs(
            edges,
            [],
            [
                build_struct(node=endpoint, component=min_hash_node)
                for endpoint in (a, b)
            ],
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min_by("component", F.xxhash64(seed, "component")).alias("component")
            ),
            scratch_dir,
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges = materialize(
            _normalize_edges(edges.select("new_a", "new_b").toDF("a", "b")), scratch_dir
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = join_lookup(
            mapping, labels.toDF("component", "next"), ["component"], "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("next", "component").alias("component")
        )
    return labels


def label_components(
    members: DataFrame, member_col: str, node: Column, edges: DataFrame
) -> DataFrame:
    """Label each member with its component's ``group_id`` (minimum ``member_col``) and ``group_size``.

    ``node`` maps each member to a graph node; multiple members may share a node.
    """
    joined_df = join_lookup(
        members.select(member_col, node.alias("node")),
        connected_components(edges),
        ["node"],
        "left",
    )
    labeled_df = materialize(
        joined_df.select(member_col, F.coalesce("component", "node").alias("component"))
    )
    groups = labeled_df.groupBy("component").agg(
        F.min(member_col).alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(labeled_df, groups, ["component"]).drop("component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
