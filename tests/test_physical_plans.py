"""Test the physical plan properties that queries need to scale on a large cluster."""

import re
from contextlib import closing

import pytest
from pyspark.sql import DataFrame

from showtally.models.fair_scores import PartitionedVotes
from showtally.operators import (
    delivery,
    similar,
    summaries,
    tag_rankings,
    tag_stats,
    titles,
)
from showtally.operators.ordering import apply_with_skew_handling
from showtally.plans.listing import discover_queries
from showtally.schema import AUDIENCE, TITLES
from showtally.sources.delivered_files import describe_splits, open_delivery
from showtally.sources.folders import Folder
from showtally.sources.published import BucketedTable
from showtally.sources.scratch import stage
from showtally.sources.tables import read_catalog_lines, read_titles
from tests import builders

GENRE_COLUMNS = {"genres", "score", *AUDIENCE}
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def executed_plan(explain):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        plan_lines, initial_plan_depth = [], None
        for line in explain(df).splitlines():
            depth = len(line) - len(line.lstrip(" :"))
            if initial_plan_depth is None or depth <= initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                plan_lines.append(line)
        return "\n".join(plan_lines)

    return get_final_plan


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (summaries.score_by_episode_bucket, {"score", "episodes"}),
        (summaries.score_by_source, {"score", "source"}),
        (
            lambda df: tag_rankings.with_composite(tag_stats.tag_stats(df)),
            GENRE_COLUMNS,
        ),
        (lambda df: tag_rankings.rankings(tag_stats.tag_stats(df)), GENRE_COLUMNS),
        (
            lambda df: tag_rankings.rankings(tag_stats.compute_partner_stats(df)),
            GENRE_COLUMNS,
        ),
        (tag_rankings.partners_of_every_genre, GENRE_COLUMNS),
        (tag_rankings.rankings_by_year, {"premiered", *GENRE_COLUMNS}),
    ],
    ids=[
        "lengths",
        "sources",
        "genres",
        "rankings",
        "partners",
        "all partners",
        "years",
    ],
)
def test_report_scans_once_with_column_pruning(
    spark, small_tables, executed_plan, report, columns
):
    plan = executed_plan(report(read_titles(spark, small_tables)))
    [read_schema] = re.findall(r"FileScan.*ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert "partial_sum" in plan
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_top_titles_avoids_global_sort_and_shuffle(spark, small_tables, executed_plan):
    plan = executed_plan(titles.top_titles(read_titles(spark, small_tables)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_titles_per_genre_applies_limit_before_shuffle(
    spark, small_tables, executed_plan
):
    plan = executed_plan(titles.top_titles_per_genre(read_titles(spark, small_tables)))
    assert re.search(
        r"hashpartitioning\(tag#\d+, 8\).*\n.*WindowGroupLimit.*Partial", plan
    )


def test_similar_titles_broadcasts_only_hot_keys(spark, executed_plan, monkeypatch):
    plans = []

    def record_plan_and_stage(df: DataFrame) -> DataFrame:
        plans.append(executed_plan(df))
        return stage(df)

    monkeypatch.setattr(similar, "stage", record_plan_and_stage)
    rows = [
        builders.make_title(n, genres=", ".join("ABCDEFGHIJKL"[n % 4 : n]))
        for n in range(13)
    ]
    plans.append(
        executed_plan(
            similar.find_similar_titles(builders.make_dataframe(spark, TITLES, rows))
        )
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "\n".join(plans))) <= {"_key"}


def test_anchor_genre_filter_is_pushed_down(spark, small_tables, explain):
    plan = explain(tag_stats.compute_partner_stats(read_titles(spark, small_tables)))
    assert "StringContains(genres,Comedy)" in plan


def test_report_on_raw_csv_parses_each_line_once(spark, small_tables, explain):
    lines_df = read_catalog_lines(spark, small_tables)
    catalog_df = delivery.parse_catalog_rows(
        lines_df, stage(delivery.parse_file_headers(lines_df))
    )
    assert explain(summaries.score_by_source(catalog_df)).count("array_join") == 1


@pytest.mark.parametrize(
    "name",
    ["title_metrics", "title_vote_spread", "top_items", "tag_stats", "bind_columns"],
)
def test_generated_code_stays_below_jit_method_size_limit(
    spark, small_tables, configure, explain, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    code = explain(discover_queries()[name](spark, small_tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_header_join_splits_skewed_file_when_broadcast_is_disabled(
    spark, configure, executed_plan
):
    lines_df = stage(
        spark.range(60_000).selectExpr(
            "IF(id % 2 = 0, 0, id % 999) AS file_id",
            "id AS line_no",
            "md5(string(id)) AS line_text",
        )
    )
    headers_df = stage(delivery.parse_file_headers(lines_df))
    assert "BroadcastHashJoin" in executed_plan(
        delivery.filter_data_lines(lines_df, headers_df)
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    assert "skew=true" in executed_plan(
        delivery.filter_data_lines(lines_df, headers_df)
    )
    assert "skew=true" in executed_plan(delivery.audit_lines(lines_df, headers_df))


def test_skewed_group_is_not_shuffled_by_key_alone(spark, configure, executed_plan):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    plan = executed_plan(
        apply_with_skew_handling(
            skewed_df, ["key"], lambda df, sliced: df, crowded_rows=100
        )
    )
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_join_does_not_reshuffle_partitioned_votes(spark, configure, explain):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    votes_df = stage(
        spark.range(40_000).selectExpr("id AS member_id", "id % 2 * id AS item_id")
    )
    with closing(PartitionedVotes(votes_df, "item_id")) as partitioned:
        joined_df = partitioned.join(
            spark.range(40_000).selectExpr("id AS item_id", "1 AS value")
        )
        assert joined_df.count() == 40_000
        assert "Exchange" not in explain(joined_df).partition("InMemoryTableScan")[0]


def test_headers_are_located_without_reading_line_text(spark, small_tables, explain):
    plan = explain(delivery.parse_file_headers(read_catalog_lines(spark, small_tables)))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint>" in plan
    assert re.search(r"Sort .*\n.*Filter .*line_no#\d+L <= Subquery", plan)


def test_bucketed_upsert_does_not_shuffle_existing_rows(
    spark, tmp_path, configure, explain
):
    folder = Folder(spark, f"{tmp_path}/member's table")
    table = BucketedTable(folder, ["id"])
    table.write(table.by_bucket(spark.range(1000)))

    configure({"spark.sql.shuffle.partitions": "13"})
    reopened_table = BucketedTable(folder, ["id"])
    batch_df = spark.range(990, 1010)
    unmatched_df = reopened_table.matched(batch_df, "left_anti")
    plan = explain(unmatched_df)
    assert "Bucketed: true" in plan and "Exchange" not in plan.partition("FileScan")[0]

    merged_df = reopened_table.write(
        reopened_table.by_bucket(batch_df).union(unmatched_df)
    )
    assert sorted(row["id"] for row in merged_df.collect()) == list(range(1010))
    assert len(merged_df.inputFiles()) <= 2 * 8
    assert reopened_table.matched(spark.range(2000), "left_semi").count() == 1010
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_delivered_text_is_neither_copied_nor_sorted(spark, tmp_path, explain):
    (tmp_path / "file").write_text("header\nline\n")
    with open_delivery(spark, str(tmp_path)) as files:
        assert "FileScan text" in explain(files.lines)
        assert "FileScan text" not in explain(files.first_lines)
    lines_df = spark.range(9).selectExpr(
        "id % 2 AS file_id",
        "id % 3 AS split_start",
        "id AS counter",
        "string(id) AS line_text",
    )
    assert "SortAggregate" not in explain(describe_splits(lines_df))
