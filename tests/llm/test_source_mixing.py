"""Tests for source mix targets against hand-computed values, and pivotal sampling guarantees."""

import random
from collections import Counter

import numpy as np
import pytest

from showtally.llm.source_mixing import apply_mix, pivotal_sample, plan_mix
from tests.llm.helpers import EDGE_CASE_ROWS, documents


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = [100, 7, 40, 1, 12, 60]
    shares = [30.0, 6.0, 4.0, 0.5, 0.0, 45.0]
    rng, samples = random.Random(0), []
    for _ in range(20_000):
        rounded, residual_index = pivotal_sample(
            sizes, shares, [rng.random() for _ in sizes]
        )
        assert sum(rounded) == pytest.approx(sum(shares))
        assert all(
            rounded[i] in (0, sizes[i])
            for i in range(len(sizes))
            if i != residual_index
        )
        samples.append(rounded)
    assert np.mean(samples, axis=0) / sizes == pytest.approx(
        np.divide(shares, sizes), abs=0.015
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Weights in code point order are Z 3, a 1, é 2 and null 3; the budget is 1.5 x 200 = 300 words.
    # Z is capped at 20, raising é from 66.7 to 93.3, so it is capped at 80. The other 200 split 1:3.
    sizes = {"Z": 10, "a": 50, "é": 40, None: 100}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(documents(spark, rows), (3, 1, 2), total_share=1.5).collect()
    targets = {row["source"]: row["target"] for row in plan}
    assert targets == pytest.approx({"Z": 20, "a": 50, "é": 80, None: 150})


def test_multilevel_sampling_is_partition_independent_and_within_half_a_document(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(1, 40), rng.choice("aabc")) for n in range(900)]
    weights = {"a": 5.0, "b": 1.0}
    plan, repartitioned_plan = (
        sorted(plan_mix(df, weights, total_share=0.9, fan_in=10).collect())
        for df in (documents(spark, rows), documents(spark, rows[::-1]).repartition(5))
    )
    assert plan == repartitioned_plan
    budget = 0.9 * sum(row["size"] for row in plan)
    for source, share in (("a", 5 / 6), ("b", 1 / 6), ("c", 0)):
        source_rows = [row for row in plan if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - share * budget) <= 20
        assert {row["copies"] for row in source_rows} == {
            "a": {1, 2},
            "b": {0, 1},
            "c": {0},
        }[source]


def test_plans_and_upsamples_edge_case_rows(spark):
    corpus = documents(spark, EDGE_CASE_ROWS)
    plan = plan_mix(corpus, [1], total_share=5)
    assert {row["doc_id"]: (row["size"], row["taken"]) for row in plan.collect()} == {
        -(2**63): (0, 0),
        2**63 - 1: (0, 0),
        900: (0, 0),
        901: (8, 16),
        902: (7, 14),
        903: (60_000, 120_000),
    }
    mixed = apply_mix(corpus, plan)
    assert mixed.columns == corpus.columns
    copy_counts = Counter((row["doc_id"], row["copy"]) for row in mixed.collect())
    assert copy_counts == {
        (901, 0): 2,
        (901, 1): 2,
        (902, 0): 1,
        (902, 1): 1,
        (903, 0): 1,
        (903, 1): 1,
    }


def test_empty_corpus(spark):
    assert plan_mix(documents(spark, []), [1]).isEmpty()
