"""Tests for connected components against a depth-first search reference."""

import random

from showtally.llm.components import connected_components
from tests.llm.reachability import find_connected_components


def test_chains_hubs_and_self_loops_match_reference_across_edge_groups(spark):
    rng = random.Random(1)
    path = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(path, path[1:]),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)),
        (5000, 5000),
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), group_edges=300
    )
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.items())


def test_empty_input(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
