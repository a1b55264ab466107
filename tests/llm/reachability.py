"""Reference implementation of connected components, using depth-first search."""

from collections import defaultdict


def find_connected_components(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbors, roots = defaultdict(set), {}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots
