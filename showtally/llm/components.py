"""Connected components via star contraction over bounded groups of edges.

Each iteration applies pointer jumping, which halves path lengths, and then merges the stars that
overlap within a group. A group emits at most one outgoing edge per node, so high-degree nodes do
not skew group sizes.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from showtally.llm.batches import Batches
from showtally.operators.skew import lookup
from showtally.sources.scratch import delete_staged, stage

_STAR_EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, group_edges: int = 250_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest connected id.

    Roots have no row of their own. A task holds about ``group_edges`` edges in memory at a time.
    """
    stars = stage(
        edges.toDF("node", "root").mapInArrow(_contract_batches, _STAR_EDGE_SCHEMA)
    )
    for iteration in count():
        if _are_disjoint_stars(stars):
            return stars
        group = pmod(
            xxhash64("node", lit(iteration)), math.ceil(stars.count() / group_edges)
        )
        parents = stage(stars.groupBy("node").agg(F.min("root")).toDF("root", "above"))
        shortcut_edges = lookup(stars, parents, ["root"], "node", "left").select(
            "node", coalesce("above", "root").alias("root"), group.alias("group")
        )
        merged = stage(
            shortcut_edges.groupBy("group").applyInArrow(_contract, _STAR_EDGE_SCHEMA)
        )
        delete_staged(stars, parents)
        stars = merged


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract(edges: pa.Table) -> pa.Table:
    stars = spanning_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
    return pa.table(list(stars), names=["node", "root"])


def _contract_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from _contract(pa.table(batch)).to_batches()


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a parent."""
    endpoints = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, points, is_root)"
    )
    counts = endpoints.groupBy("node").agg(
        (F.sum("points") + F.max("is_root")).alias("claims")
    )
    return counts.filter("claims > 1").isEmpty()
