"""BK-trees over 64-bit fingerprints, built and searched breadth-first.

A tree is stored as three parallel arrays: the distinct ``fingerprints`` (root first), each node's
``parent`` index, and its Hamming ``distance`` to that parent. Siblings never share a distance.
"""

import numpy as np

_NUM_DISTANCES = 65


def build(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's parent index and distance, as if they were inserted in order."""
    edges = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    nodes = np.zeros_like(pending)
    while len(pending):
        candidate_edges = nodes * _NUM_DISTANCES + _hamming(
            fingerprints[pending], fingerprints[nodes]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        nodes = pending[first_idx][inverse_idx]
        still_pending = nodes != pending
        pending = pending[still_pending]
        nodes = nodes[still_pending]
    return np.divmod(edges, _NUM_DISTANCES)


def search(
    fingerprints: np.ndarray,
    parent: np.ndarray,
    distance: np.ndarray,
    queries: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (query, tree fingerprint) pairs with a Hamming distance of at most ``radius``.

    By the triangle inequality, a subtree can contain a match only if its edge distance is within
    ``radius`` of the query's distance to the parent node. All other subtrees are pruned.
    """
    children = np.full((len(fingerprints), _NUM_DISTANCES + 2 * radius), -1, np.int32)
    children[parent[1:], distance[1:] + radius] = np.arange(1, len(fingerprints))
    edge_offsets = np.arange(2 * radius + 1)
    matched_queries = [queries[:0]]
    matched_fingerprints = [queries[:0]]
    nodes = np.zeros(len(queries), np.int32)
    while len(queries):
        query_distances = _hamming(queries, fingerprints[nodes])
        matched_queries.append(queries[query_distances <= radius])
        matched_fingerprints.append(fingerprints[nodes[query_distances <= radius]])
        candidate_children = children[
            nodes[:, None], query_distances[:, None] + edge_offsets
        ]
        query_idx, edge_idx = np.nonzero(candidate_children >= 0)
        queries = queries[query_idx]
        nodes = candidate_children[query_idx, edge_idx]
    return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
