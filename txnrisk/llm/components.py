"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, xxhash64

from txnrisk.llm.corpus import compute_num_groups, salted_join, materialize
from txnrisk.session import ship_package

EDGES_PER_GROUP = 1 << 20


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to stars with union-find, linking each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return nodes[is_non_root], nodes[parent][is_non_root]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` holds its endpoints in the long columns ``node`` and ``root``. Root nodes get no output row of their own.
    Each iteration contracts bounded groups of edges into stars and then applies pointer jumping, which halves long
    chains without collecting all edges of a high-degree node in one task.
    """
    ship_package(edges.sparkSession)
    edges = materialize(
        edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
    )
    num_groups = compute_num_groups(edges.sparkSession, edges.count(), EDGES_PER_GROUP)
    edges = edges.withColumn("changed", lit(True))
    while True:
        grouped = edges.withColumn(
            "group", pmod(xxhash64("node"), lit(num_groups))
        ).groupBy("group")
        contracted = materialize(
            grouped.applyInArrow(
                _contract_edges, "node long, root long, changed boolean"
            )
        )
        edges = contracted.drop("changed")
        if not contracted.filter("changed").count():
            return edges
        next_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        edges = salted_join(edges, next_roots, ["root"], ["node"], "left").select(
            "node",
            coalesce("next_root", "root").alias("root"),
            col("next_root").isNotNull().alias("changed"),
        )


def _contract_edges(group: pa.Table) -> pa.Table:
    """Contract a group's edges into stars, setting ``changed`` if any input edge changed or a node had several."""
    nodes = group["node"].to_numpy()
    changed = group["changed"].to_numpy().any() or len(np.unique(nodes)) < len(nodes)
    node, root = to_star_edges(nodes, group["root"].to_numpy())
    return pa.table(
        {"node": node, "root": root, "changed": np.full(len(node), changed)}
    )
