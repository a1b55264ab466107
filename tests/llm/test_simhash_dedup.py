"""Tests for SimHash, BK-trees and connected components against reference implementations."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from showtally.llm import bk_tree
from showtally.llm.simhash_dedup import (
    drop_near_copies,
    choose_key_blocks,
    find_near_copies,
    simhash,
)
from tests.compare import assert_rows
from tests.llm.helpers import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.llm.reachability import find_connected_components


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("abAÄ \n\x0b\x1c\u00a0", max_size=30))
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


@given(st.lists(st.integers(-200, 200), min_size=1, unique=True), st.integers(0, 4))
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    fingerprints = np.array(values)
    queries = np.arange(-20, 20)
    actual = bk_tree.search(fingerprints, *bk_tree.build(fingerprints), queries, radius)
    expected = [
        (q, f)
        for q in range(-20, 20)
        for f in values
        if hamming_distance(q, f) <= radius
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def generate_near_duplicate_chain(seed: int, n_copies: int) -> list[str]:
    """Generate a chain of near-duplicate texts, each differing from the previous by one word."""
    rng = random.Random(seed)
    words = generate_text(400, seed).split()
    copies = []
    for _ in range(n_copies):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("options", [{"tree_size": 4}, {"key_blocks": 2}])
def test_connected_components_match_brute_force(spark, options):
    texts = (
        generate_near_duplicate_chain(1, 80)
        + generate_near_duplicate_chain(2, 20)
        + ["one text many times"] * 60
    )
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    fingerprints = [
        (row[0], reference_simhash(row[1])) for row in rows if row[0] is not None
    ]
    edges = (
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if hamming_distance(x, y) <= 2
    )
    roots = find_connected_components(edges)
    assert (
        len(set(roots.values()))
        < len({fingerprint for _, fingerprint in fingerprints}) - 10
    )

    corpus = documents(spark, rows)
    components = find_near_copies(corpus, **options)
    assert_rows(
        components,
        [(doc_id, fingerprint, roots[doc_id]) for doc_id, fingerprint in fingerprints],
    )
    deduplicated = drop_near_copies(corpus, components)
    assert deduplicated.columns == corpus.columns
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == sorted(
        set(roots.values())
    )


def test_key_block_count_grows_with_corpus_size_and_radius():
    assert [
        choose_key_blocks(n, 2, 1024) for n in (0, 10**9, 10**11, 10**13)
    ] == [1, 1, 2, 3]
    # At radius 8, three blocks give 165 keys with 5.4 trees each; four give 495 with one tree each.
    assert [choose_key_blocks(10**9, radius, 1024) for radius in (0, 3, 8)] == [1, 2, 4]


def test_empty_corpus(spark):
    assert find_near_copies(documents(spark, [])).isEmpty()
