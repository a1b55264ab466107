"""Test invariants that must hold between results for any input data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from showtally.functions.numbers import lenient_double
from showtally.operators import (
    genres,
    lists,
    summaries,
    tag_rankings,
    tag_stats,
    titles,
)
from showtally.schema import VOTES
from showtally.sources.tables import read_list_events, read_titles
from tests.compare import to_sorted_rows


@pytest.fixture
def catalog(spark, odd_tables):
    return read_titles(spark, odd_tables)


@pytest.mark.parametrize(
    "report",
    [
        titles.top_titles,
        summaries.score_by_episode_bucket,
        summaries.score_by_source,
        tag_stats.tag_stats,
        tag_rankings.partners_of_every_genre,
    ],
)
def test_reports_are_invariant_to_partitioning_and_column_order(
    spark, medium_tables, report
):
    titles_df = read_titles(spark, medium_tables)
    shuffled_df = titles_df.select(*titles_df.columns[::-1]).repartition(13, "name")
    assert to_sorted_rows(report(shuffled_df)) == to_sorted_rows(report(titles_df))


def test_every_rated_row_is_counted_once_in_each_breakdown(catalog):
    breakdown_df = summaries.summarize_by_source_and_length(catalog)
    reports = [
        summaries.score_by_episode_bucket(catalog),
        summaries.score_by_source(catalog),
    ]
    reports += [
        breakdown_df.filter(col("level") == level) for level in ("cell", "total")
    ]
    totals = {report.agg(F.sum("n_items")).first()[0] for report in reports}
    assert totals == {titles.rated(catalog).count()}


def test_co_tag_counts_do_not_exceed_overall_counts(catalog):
    overall_stats = {
        tag: metrics for tag, *metrics in to_sorted_rows(tag_stats.tag_stats(catalog))
    }
    co_tag_stats = {
        tag: metrics
        for tag, *metrics in to_sorted_rows(tag_stats.compute_co_tag_stats(catalog))
    }
    assert all(
        metrics[0] <= overall_stats[tag][0] for tag, metrics in co_tag_stats.items()
    )
    assert co_tag_stats["Comedy"] == pytest.approx(overall_stats["Comedy"])


def test_title_metrics_are_invariant_to_doubling_votes(catalog):
    doubled_df = catalog.withColumns(
        {c: (2 * lenient_double(c)).cast("string") for c in VOTES}
    )
    assert to_sorted_rows(titles.title_metrics(doubled_df)) == to_sorted_rows(
        titles.title_metrics(catalog)
    )


@pytest.mark.parametrize("report", [genres.pair_affinity, titles.top_titles_per_genre])
def test_distinct_title_reports_ignore_duplicate_rows_and_tags(catalog, report):
    duplicated_df = catalog.union(
        catalog.withColumn("genres", concat_ws(", ", "genres", "genres"))
    )
    assert to_sorted_rows(report(duplicated_df)) == to_sorted_rows(report(catalog))


@pytest.mark.parametrize("report", [lists.catalog_figures, lists.status_transitions])
def test_reports_ignore_duplicate_events(spark, odd_tables, report):
    events_df = read_list_events(spark, odd_tables)
    assert to_sorted_rows(report(events_df.union(events_df))) == to_sorted_rows(
        report(events_df)
    )
