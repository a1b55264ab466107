"""Tests for taste clustering: parity with a NumPy reference and shuffle size per iteration."""

import random
import re

import numpy as np
import pytest

from showtally.models import tastes
from showtally.sources.scratch import stage, stage_measured
from tests.compare import assert_rows

N_MEMBERS, N_TITLES, N_TASTES = 90, 300, 6


@pytest.fixture(scope="module")
def pairs() -> list[tuple[int, int]]:
    rng = random.Random(1)
    items_by_member = (
        rng.sample(range(n % 3 * 75, n % 3 * 75 + 150), 1 + n) for n in range(N_MEMBERS)
    )
    return [
        (member, item) for member, items in enumerate(items_by_member) for item in items
    ]


@pytest.fixture(scope="module")
def entries(spark, pairs):
    return stage(spark.createDataFrame(pairs, "member_id long, item_id long"))


def test_blockwise_clustering_matches_numpy_reference(
    spark, pairs, entries, monkeypatch
):
    interactions = np.zeros((N_MEMBERS, N_TITLES))
    interactions[tuple(zip(*pairs))] = 1
    hash_exprs = (f"xxhash64(id, 'weight_{taste}')" for taste in range(N_TASTES))
    weights = np.exp(
        np.array(spark.range(N_MEMBERS).selectExpr(*hash_exprs).collect()) / 2.0**62
    )
    fit_scores = [-np.inf]
    while len(fit_scores) < 2 or fit_scores[-1] - fit_scores[-2] > 0.02 * max(
        abs(fit_scores[-1]), 1
    ):
        weights /= weights.sum(axis=1, keepdims=True)
        totals = interactions.T @ weights
        cluster_shares = (totals.sum(axis=0) + 1) / (len(pairs) + N_TASTES)
        leave_one_out_totals = np.maximum(totals - weights[:, None], 0) / cluster_shares
        lifts = (leave_one_out_totals + 3) / (interactions.sum(axis=0)[:, None] + 2)
        weights = np.exp((interactions[..., None] * np.log(lifts)).sum(axis=1))
        fit_scores.append(np.log(weights.mean(axis=1)).sum())

    monkeypatch.setattr(tastes, "_ENTRIES_PER_MEMBER_BLOCK", 700)
    monkeypatch.setattr(tastes, "_ENTRIES_PER_TITLE_BLOCK", 500)
    expected = list(enumerate((weights.argmax(axis=1) + 1).tolist()))
    assert_rows(tastes.cluster_members_by_taste(entries, N_TASTES), expected)


def test_iteration_shuffles_less_than_half_a_weight_vector_per_entry(
    pairs, entries, configure, monkeypatch, capsys
):
    shuffle_bytes = []

    def stage_and_record_shuffle(df, **metrics):
        df.collect()
        df.explain("formatted")
        shuffle_size_pattern = r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)"
        sizes = re.findall(shuffle_size_pattern, capsys.readouterr().out)
        shuffle_bytes.append(
            sum(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)
        )
        return stage_measured(df, **metrics)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tastes, "stage_measured", stage_and_record_shuffle)
    tastes.cluster_members_by_taste(entries, N_TASTES)
    assert 0 < shuffle_bytes[-1] < len(pairs) * N_TASTES * 8 / 2
