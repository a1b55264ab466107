"""Tests for salted joins, skewed group splitting and staged table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from showtally.operators.skew import lookup, split_groups
from showtally.sources.scratch import delete_staged, stage
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    """Return 30,000 skewed rows, with keys 0 and -1 each accounting for a third."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE nullif(id % 1000, 5) END AS key"
    )
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("int(id) AS key", "id * 7 AS value")
    assert_rows(
        lookup(rows, lookup_df, ["key"], "id", how), rows.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_keys_across_partitions(spark, rows, configure, uncoalesced):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lookup(rows, spark.range(1000).toDF("key"), ["key"], "id", "left")
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 8_000


def test_only_large_groups_are_split(rows):
    split_df = split_groups(rows.dropna(), ["key"], xxhash64("id"), 1000)
    part_sizes = split_df.groupBy("key", "parts", "part").count().collect()
    assert {(row["key"] <= 0, row["parts"]) for row in part_sizes} == {
        (True, 16),
        (False, 1),
    }
    assert max(row["count"] for row in part_sizes) <= 1000
    assert sum(row["count"] for row in part_sizes) == rows.dropna().count()


def test_only_staged_tables_can_be_deleted(spark):
    staged_df = stage(spark.range(3))
    folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        delete_staged(spark.read.parquet(str(folder)))
    assert folder.exists()
    delete_staged(staged_df)
    assert not folder.exists()
