"""Tests for exact deduplication against a reference that groups by full text."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length

from showtally.llm import exact_dedup
from showtally.llm.exact_dedup import find_exact_copies
from tests.compare import assert_rows
from tests.llm.helpers import EDGE_CASE_ROWS, documents

ROWS = [
    *(
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 200}")
        for doc_id in range(500)
    ),
    (600, "Hot"),
    (601, "hot "),
    (602, "one id"),
    (602, "hot"),
    *EDGE_CASE_ROWS,
    (904, EDGE_CASE_ROWS[-1][1]),
    (905, EDGE_CASE_ROWS[-1][1][:-1] + "x"),
]


def build_expected_rows(select_id) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        if doc_id is not None:
            ids_by_text[text or ""].append(doc_id)
    return [
        (
            doc_id,
            select_id(ids),
            len(ids),
            doc_id == select_id(ids),
            sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("keep", "choose", "bits"), [("smallest", min, 1), ("largest", max, 2)]
)
def test_duplicate_groups_match_grouping_by_text(spark, keep, choose, bits):
    result_df = find_exact_copies(
        documents(spark, ROWS), keep=keep, bits_per_round=bits
    )
    assert_rows(result_df, build_expected_rows(choose))


def test_hash_collisions_do_not_merge_different_texts(spark):
    def colliding_digest(text):
        return exact_dedup.sha256((length(text) % 2).cast("string"))

    result_df = find_exact_copies(documents(spark, ROWS), digest=colliding_digest)
    assert_rows(result_df.drop("digest"), [row[:4] for row in build_expected_rows(min)])


def test_merges_sorted_runs_with_one_shuffle_per_round(spark):
    df = spark.range(64).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id), 256)) AS digest"
    )
    merged_df = exact_dedup._merge_runs(df, ["digest"], col("doc_id"), bits_per_round=1)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shufflepartitionidpassthrough") == 3
    assert "HashAggregate" not in plan
    digests = [row["digest"] for row in merged_df.collect()]
    assert digests == sorted(digests)


def test_empty_input(spark):
    assert find_exact_copies(documents(spark, [])).isEmpty()
