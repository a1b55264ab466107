"""Build a cosine nearest-neighbor graph, refined by NN-descent until it meets a recall target.

Neighbor lists are initialized from the leaves of random projection trees. Each round then runs a
local join that compares each point's neighbors with one another, since a neighbor of a neighbor is
likely a neighbor. A link is an edge at or above the similarity threshold, and a list that fills up
with links doubles in capacity. If it is still full of links at maximum capacity, its point is
marked ``crowded``; such points are excluded from the descent and must be counted separately.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from showtally.errors import NotConvergedError
from showtally.llm.batches import (
    Batches,
    iter_struct_groups,
    configure_arrow_batch_size,
    to_list_array,
)
from showtally.llm.components import spanning_stars
from showtally.operators.skew import split_groups
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import delete_staged, stage

_SIGNATURE_BITS = 62
_GROUPS_PER_BATCH = 256
_ROWS_PER_BATCH = 256
# The probe sample size doubles at most this many times. This caps the size of each broadcast, but
# not the number of samples.
_SAMPLE_DOUBLINGS = 3
_GROUND_TRUTH_SCHEMA = "node long, n_true long, n_true_copies long"
_CANDIDATE_EDGE_SCHEMA = "node long, neighbor long, cosine double"
# Sentinel below any cosine, used as the similarity cutoff (``floor``) of a list that is not full.
_NO_MIN_COSINE = -2.0
# Replaces a probability of 0 to avoid log(0).
_EPSILON = 1e-12


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search.

    Neighbor lists start with a capacity of ``neighbors``, which doubles up to ``doublings`` times.
    They are initialized from ``trees`` trees with about ``leaf_size`` points per leaf. Trees are
    added until a pair at the threshold shares a leaf with probability ``min_recall``, regardless of
    tree depth, and after each failed recall check. Recall is measured by comparing ``probes``
    sampled points with all others, sampling more until ``linked_probes`` uncrowded probes have
    links or all points are sampled. The search stops once recall reaches ``min_recall`` and a round
    increases the uncrowded points' link count by a fraction of at most ``min_gain``.
    """

    threshold: float = 0.9
    neighbors: int = 8
    doublings: int = 2
    trees: int = 8
    leaf_size: int = 256
    probes: int = 2000
    min_recall: float = 0.98
    min_gain: float = 0.005
    max_rounds: int = 30
    linked_probes: int = 200

    @property
    def max_neighbors(self) -> int:
        """The maximum capacity of a neighbor list."""
        return self.neighbors << self.doublings


class NeighborGraph(NamedTuple):
    """The result of an NN-descent search.

    ``lists`` holds the neighbor lists, ``connect`` holds edges that preserve the connectivity of
    all observed links, and ``truth`` holds the ground-truth link counts used to estimate recall.
    """

    lists: DataFrame
    connect: DataFrame
    truth: DataFrame


def build_neighbor_graph(points: DataFrame, search: NNDescentConfig) -> NeighborGraph:
    """Build the neighbor graph for a materialized table of points.

    ``node`` ids must be unique, and ``vector`` values must be finite and non-zero.
    Each point is weighted by its ``copies`` in :func:`estimate_link_recall`.
    Neighbor lists are rows of ``node``, ``neighbor``, ``cosine`` and the node's ``crowded`` flag.
    """
    configure_arrow_batch_size(points.sparkSession)
    is_link = col("cosine") >= search.threshold
    ground_truth = _true_link_counts(points, search)
    neighbor_lists = None
    spanning_edges = []
    forests = []
    total_trees = 0
    trees = search.trees
    recall = 0.0
    for iteration in range(search.max_rounds):
        groups = (
            []
            if neighbor_lists is None
            else [_build_neighborhoods(neighbor_lists, search)]
        )
        if trees:
            forests.append(stage(_assign_leaves(points, search, trees, seed=iteration)))
            groups.append(forests[-1].drop("chance"))
        candidates = stage(
            _generate_candidate_edges(
                reduce(DataFrame.unionByName, groups), points, neighbor_lists, search
            )
        )
        spanning_edges.append(
            stage(candidates.filter("cosine IS NULL").drop("cosine").distinct())
        )
        neighbor_lists, previous = (
            stage(_merge_neighbor_lists(neighbor_lists, candidates.dropna(), search)),
            neighbor_lists,
        )
        delete_staged(candidates, *([] if previous is None else [previous]))

        if trees:
            total_trees += trees
            trees_needed = _estimate_additional_trees(
                reduce(DataFrame.union, forests), total_trees, neighbor_lists, search
            )
        recall = _recall(neighbor_lists.filter(is_link), ground_truth, search)
        # Spread the additional trees over half of the remaining rounds to keep each shuffle small.
        trees_per_round = math.ceil(
            trees_needed / max((search.max_rounds - iteration) // 2, 1)
        )
        trees = (
            max(search.trees, trees_per_round)
            if trees_needed or recall < search.min_recall
            else 0
        )
        if (
            iteration
            and not trees
            and _has_converged(neighbor_lists.filter(is_link), search)
        ):
            return NeighborGraph(
                neighbor_lists, reduce(DataFrame.union, spanning_edges), ground_truth
            )
    raise NotConvergedError(f"recall is {recall:.3f} after {search.max_rounds} rounds")


def estimate_link_recall(
    link_counts: DataFrame, graph: NeighborGraph, search: NNDescentConfig
) -> float:
    """Estimate the mean recall of the probes' final ``n_links``, including links to duplicates."""
    recall = coalesce("n_links", lit(0)) / col("n_true_copies")
    return _min_stratum_mean(
        graph.truth.join(link_counts, "node", "left"), recall, search
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in float64, rescaling first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.vecdot(scaled, scaled))[:, None]


def _assign_leaves(
    points: DataFrame, search: NNDescentConfig, trees: int, seed: int
) -> DataFrame:
    """Group points on the same side of a set of random hyperplanes, keyed by ``meeting``.

    Oversized leaves are split by additional hyperplanes, falling back to a hash split.
    ``chance`` is the probability that the point shares its leaf with a neighbor at the threshold.
    """
    depth = (max(points.count() - 1, 0) // search.leaf_size).bit_length()
    signature_fn = partial(_compute_signatures, trees, seed)
    signatures = stage(
        points.mapInArrow(signature_fn, "node long, width long, signatures array<long>")
    )
    tree_signatures = signatures.select(
        "node", "width", posexplode("signatures").alias("tree", "signature")
    )
    leaves = tree_signatures.withColumn(
        "meeting", xxhash64("width", "tree", col("signature") % 2**depth)
    )
    same_side_prob = 1 - math.acos(min(max(search.threshold, -1), 1)) / math.pi
    leaves = leaves.withColumn("chance", lit(same_side_prob**depth))
    for split_bits, bit_collision_prob in (
        (shiftright("signature", depth), same_side_prob),
        (xxhash64("node", "tree", lit(seed)), 0.5),
    ):
        split_leaves = split_groups(
            leaves, ["meeting"], split_bits, 2 * search.leaf_size
        )
        collision_prob = col("chance") * F.pow(bit_collision_prob, log2("parts"))
        updated_columns = {
            "meeting": xxhash64("meeting", "part"),
            "chance": collision_prob,
        }
        leaves = split_leaves.withColumns(updated_columns).drop("part", "parts")
    return leaves.selectExpr(
        "struct(width, meeting AS id) AS meeting", "node", "true AS fresh", "chance"
    )


def _estimate_additional_trees(
    leaves: DataFrame,
    total_trees: int,
    neighbor_lists: DataFrame,
    search: NNDescentConfig,
) -> int:
    """Estimate the extra trees uncrowded points need to reach ``min_recall`` at the threshold."""
    miss_prob = exp(F.sum(log(greatest(1 - col("chance"), lit(_EPSILON)))))
    miss_rate = (
        leaves.groupBy("node")
        .agg(miss_prob.alias("missed"))
        .join(
            neighbor_lists.filter("crowded").select("node").distinct(),
            "node",
            "left_anti",
        )
        .agg(avg("missed"))
        .first()[0]
    )
    max_miss_rate = max(1 - search.min_recall, _EPSILON)
    if miss_rate is None or miss_rate <= max_miss_rate:
        return 0
    return math.ceil(
        total_trees
        * (math.log(max_miss_rate) / min(math.log(miss_rate), -_EPSILON) - 1)
    )


def _has_converged(links: DataFrame, search: NNDescentConfig) -> bool:
    """Check whether the last round's link gain is at most ``min_gain``, ignoring crowded points."""
    counts = dict(links.filter("NOT crowded").groupBy("fresh").count().collect())
    return counts.get(True, 0) <= counts.get(False, 0) * search.min_gain


def _build_neighborhoods(
    neighbor_lists: DataFrame, search: NNDescentConfig
) -> DataFrame:
    """Group each point's forward and reverse neighbors for the local join.

    High-degree nodes keep only their nearest ``max_neighbors`` reverse neighbors.
    """
    reverse_neighbor_window = Window.partitionBy("neighbor").orderBy(
        desc("cosine"), "node"
    )
    return (
        neighbor_lists.filter("NOT crowded")
        .withColumn("place", row_number().over(reverse_neighbor_window))
        .filter(col("place") <= search.max_neighbors)
        .selectExpr("stack(2, node, neighbor, neighbor, node) AS (host, node)", "fresh")
        .groupBy("host", "node")
        .agg(F.min("fresh").alias("fresh"))
        .selectExpr("struct(0L AS width, host AS id) AS meeting", "node", "fresh")
    )


def _generate_candidate_edges(
    groups: DataFrame,
    points: DataFrame,
    neighbor_lists: DataFrame | None,
    search: NNDescentConfig,
) -> DataFrame:
    """Generate edges that would improve a neighbor list.

    Rows with a null ``cosine`` only record connectivity.
    """
    vectors = points.select("node", "vector")
    if neighbor_lists is None:
        vectors = vectors.withColumn("floor", lit(_NO_MIN_COSINE))
    else:
        min_cosines = neighbor_lists.groupBy("node").agg(F.max("floor").alias("floor"))
        vectors = vectors.join(min_cosines, "node", "left").fillna(
            _NO_MIN_COSINE, ["floor"]
        )
    return (
        groups.join(vectors, "node")
        .repartition(get_shuffle_partitions(points.sparkSession), "meeting")
        .groupBy("meeting")
        .agg(collect_list(struct("node", "fresh", "floor", "vector")).alias("guests"))
        .filter("size(guests) > 1 AND array_contains(guests.fresh, true)")
        .select(sort_array("guests").alias("guests"))
        .mapInArrow(partial(_local_join_batches, search), _CANDIDATE_EDGE_SCHEMA)
    )


def _merge_neighbor_lists(
    neighbor_lists: DataFrame | None, candidates: DataFrame, search: NNDescentConfig
) -> DataFrame:
    """Keep each node's top-k edges, doubling k up to ``max_neighbors`` while all k are links."""
    edges = candidates.withColumn("fresh", lit(True))
    if neighbor_lists is not None:
        edges = edges.unionByName(
            neighbor_lists.selectExpr("node", "neighbor", "cosine", "false AS fresh")
        )
    n_links = count_if(col("cosine") >= search.threshold).over(
        Window.partitionBy("node")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "neighbor")
    )
    capacities = [search.neighbors << doubling for doubling in range(search.doublings)]
    capacity_cases = (
        when(col("n_links") < capacity, capacity) for capacity in capacities
    )
    capacity = coalesce(*capacity_cases, lit(search.max_neighbors))
    is_crowded = col("n_links") >= search.max_neighbors
    min_cosine = when(is_crowded, math.inf).when(
        col("place") == capacity, col("cosine")
    )
    return (
        edges.groupBy("node", "neighbor")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumns({"place": rank, "n_links": n_links})
        .filter(col("place") <= capacity)
        .withColumns({"crowded": is_crowded, "floor": min_cosine})
        .drop("place", "n_links")
    )


def _true_link_counts(points: DataFrame, search: NNDescentConfig) -> DataFrame:
    """Sample probes and count their links by brute force, omitting probes with no links.

    ``n_true`` is the number of linked points, and ``n_true_copies`` is the sum of their ``copies``.
    """
    unsampled = points.select("node", "vector", xxhash64("node").alias("lot"))
    sample_counts, n_linked = [], 0
    for sample_index in count():
        sample_size = search.probes << min(sample_index, _SAMPLE_DOUBLINGS)
        probes = unsampled.orderBy("lot").limit(sample_size).toArrow()
        sample_counts.append(_compute_ground_truth(points, probes, search.threshold))
        n_linked += (
            sample_counts[-1].filter(col("n_true") < search.max_neighbors).count()
        )
        if n_linked >= search.linked_probes or probes.num_rows < max(sample_size, 1):
            return reduce(DataFrame.union, sample_counts)
        unsampled = unsampled.filter(col("lot") > probes["lot"][-1].as_py())


def _compute_ground_truth(
    points: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    nodes = probes["node"].to_numpy()
    blocks = _group_by_dimension(probes["vector"].combine_chunks())
    broadcast_probes = points.sparkSession.sparkContext.broadcast(
        {
            unit_vectors.shape[1]: (nodes[rows], unit_vectors)
            for rows, unit_vectors in blocks
        }
    )
    ground_truth = stage(
        points.mapInArrow(
            partial(_count_links, broadcast_probes, threshold), _GROUND_TRUTH_SCHEMA
        )
        .groupBy("node")
        .agg(
            F.sum("n_true").alias("n_true"),
            F.sum("n_true_copies").alias("n_true_copies"),
        )
    )
    broadcast_probes.destroy()
    return ground_truth


def _recall(
    links: DataFrame, ground_truth: DataFrame, search: NNDescentConfig
) -> float:
    """Return the probes' mean recall, capping each true link count at ``max_neighbors``."""
    link_counts = links.join(ground_truth, "node", "left_semi").groupBy("node").count()
    recall = coalesce("count", lit(0)) / least("n_true", lit(search.max_neighbors))
    return _min_stratum_mean(
        ground_truth.join(link_counts, "node", "left"), recall, search
    )


def _min_stratum_mean(
    probes: DataFrame, recall: Column, search: NNDescentConfig
) -> float:
    """Return the mean recall of the crowded or the uncrowded probes, whichever is lower.

    ``probes`` is empty only if every point was sampled and none has a link, so recall is then 1.
    """
    means = probes.groupBy(col("n_true") >= search.max_neighbors).agg(avg(recall))
    return min((mean for _, mean in means.collect()), default=1.0)


def _group_by_dimension(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each distinct vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    blocks = []
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        blocks.append(
            (rows, unit_rows(vectors.take(rows).flatten().to_numpy().reshape(-1, dim)))
        )
    return blocks


def _compute_signatures(trees: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        for rows, unit_vectors in _group_by_dimension(batch["vector"]):
            shape = trees, unit_vectors.shape[1], _SIGNATURE_BITS
            planes = np.random.default_rng(seed).normal(size=shape)
            signatures = [
                (unit_vectors @ tree > 0) @ (1 << np.arange(_SIGNATURE_BITS))
                for tree in planes
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "width": np.full(len(rows), unit_vectors.shape[1]),
                    "signatures": to_list_array(list(np.transpose(signatures))),
                }
            )


def _count_links(probes: Broadcast, threshold: float, batches: Batches) -> Batches:
    for batch in batches:
        for block in pa.table(batch).to_batches(_ROWS_PER_BATCH):
            for rows, unit_vectors in _group_by_dimension(block["vector"]):
                if unit_vectors.shape[1] in probes.value:
                    nodes, probe_vectors = probes.value[unit_vectors.shape[1]]
                    is_not_self = nodes[:, None] != block["node"].to_numpy()[rows]
                    link_mask = (
                        probe_vectors @ unit_vectors.T >= threshold
                    ) & is_not_self
                    link_mask = link_mask[has_links := link_mask.any(axis=1)]
                    yield pa.record_batch(
                        {
                            "node": nodes[has_links],
                            "n_true": link_mask.sum(axis=1),
                            "n_true_copies": link_mask
                            @ block["copies"].to_numpy()[rows],
                        }
                    )


def _local_join_batches(search: NNDescentConfig, batches: Batches) -> Batches:
    for batch in batches:
        for groups in batched(iter_struct_groups(batch["guests"]), _GROUPS_PER_BATCH):
            edges = [
                edge_arrays
                for group in groups
                for edge_arrays in _local_join(group, search)
            ]
            nodes, neighbors, cosines = map(np.concatenate, zip(*edges))
            cosines = pa.array(cosines, mask=np.isnan(cosines))
            yield pa.record_batch(
                {"node": nodes, "neighbor": neighbors, "cosine": cosines}
            )


def _local_join(
    group: dict[str, np.ndarray], search: NNDescentConfig
) -> list[tuple[np.ndarray, ...]]:
    """Return each point's top-k candidate edges and a spanning forest of the group's links."""
    nodes = group["node"]
    is_new = group["fresh"]
    unit_vectors = unit_rows(group["vector"])
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, _NO_MIN_COSINE)
    top_k = np.argsort(-cosines, axis=1)[:, : search.max_neighbors]
    top_cosines = np.take_along_axis(cosines, top_k, axis=1)
    is_eligible = (np.arange(top_k.shape[1]) < search.neighbors) | (
        top_cosines >= search.threshold
    )
    is_improvement = (top_cosines > group["floor"][:, None]) & (
        is_new[:, None] | is_new[top_k]
    )
    rows, ranks = np.nonzero(is_eligible & is_improvement)
    edges = [(nodes[rows], nodes[top_k[rows, ranks]], top_cosines[rows, ranks])]
    if top_cosines[:, 0].max() >= search.threshold:
        left, right = np.nonzero(cosines >= search.threshold)
        leaves, roots = spanning_stars(nodes[left], nodes[right])
        edges.append((leaves, roots, np.full(len(leaves), np.nan)))
    return edges
