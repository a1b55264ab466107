"""Tests for top co-listed titles against brute-force co-occurrence counts."""

import random
from collections import Counter, defaultdict

import pyarrow
import pytest

from showtally.operators.co_listing import find_top_co_listed_titles
from tests.compare import assert_rows


def brute_force_co_listing(lists: list[set[int]], k: int) -> list[tuple]:
    co_occurrences = defaultdict(Counter)
    for titles in lists:
        for item in titles:
            co_occurrences[item].update(titles)
    return [
        (item, position, partner, counts[partner], counts[item])
        for item, counts in co_occurrences.items()
        for position, partner in enumerate(
            sorted(
                counts.keys() - {item}, key=lambda partner: (-counts[partner], partner)
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    ("long_list", "max_giants"),
    [(1000, 10), (100, 10), (12, 1000), (12, 3), (1, 1000)],
    ids=["all short", "few giants", "many giants", "giants and tiles", "all giants"],
)
def test_matches_brute_force_across_skew_thresholds(spark, long_list, max_giants):
    rng = random.Random(long_list + max_giants)
    sizes = [190, 150, 150, 60, 40, 30, 20, 15, *rng.choices(range(1, 9), k=60)]
    lists = [set(rng.sample(range(-20, 200), size)) for size in sizes] + [{999}]
    lists.append(lists[1])
    pairs = [
        {"member_id": m, "item_id": item}
        for m, titles in enumerate(lists)
        for item in titles
    ]
    entries = spark.createDataFrame(pyarrow.Table.from_pylist(pairs))
    assert_rows(
        find_top_co_listed_titles(entries, 4, long_list, max_giants),
        brute_force_co_listing(lists, 4),
    )


def test_matches_brute_force_for_many_long_overlapping_lists(spark):
    rng = random.Random(0)
    lists = [set(rng.sample(range(700), 510)) for _ in range(20)]
    pairs = [
        {"member_id": m, "item_id": item}
        for m, titles in enumerate(lists)
        for item in titles
    ]
    entries = spark.createDataFrame(pyarrow.Table.from_pylist(pairs))
    assert_rows(find_top_co_listed_titles(entries, 4), brute_force_co_listing(lists, 4))


def test_avoids_pair_explosion_for_very_long_lists(spark):
    all_items = spark.range(100_000).selectExpr("1L AS member_id", "id AS item_id")
    odd_items = spark.range(1, 100_000, 2).selectExpr(
        "2L AS member_id", "id AS item_id"
    )
    partners = find_top_co_listed_titles(all_items.union(odd_items), 2)
    summary = (
        partners.filter("item_id > 3")
        .groupBy("position", "partner_id", "n_members")
        .count()
    )
    expected = [
        (1, 0, 1, 49_998),
        (2, 1, 1, 49_998),
        (1, 1, 2, 49_998),
        (2, 3, 2, 49_998),
    ]
    assert_rows(summary, expected)
