"""Test that order-dependent results are unchanged when groups span multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, struct

from showtally.operators import lists, ordering, updates
from showtally.plans import feeds_sql, rankings, rankings_sql, summaries, summaries_sql
from showtally.plans import titles, titles_sql
from showtally.sources.tables import read_list_events, read_title_updates
from tests.compare import assert_matches_sql, assert_rows

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture
def rows(spark):
    """Return skewed data: group 0 has half the rows, so it spans several range partitions."""
    return spark.range(600).selectExpr(
        "IF(id % 2 = 0, 0, id % 41) AS group",
        "id * 37 % 601 AS place",
        "nullif(id % 5, 4) AS value",
    )


def test_running_total_matches_window_sum(rows):
    weight = coalesce("value", lit(0))
    window = Window.partitionBy("group")
    expected = rows.select(
        "*",
        F.sum(weight).over(window.orderBy(desc("place"))) - weight,
        F.sum(weight).over(window),
    )
    actual = ordering.with_running_total(rows, ["group"], [desc("place")], weight)
    assert len(actual.inputFiles()) > 4
    assert_rows(actual, expected)


def test_previous_row_matches_window_lag(rows):
    expected = rows.select(
        "*", lag(struct("value")).over(Window.partitionBy("group").orderBy("place"))
    )
    assert_rows(ordering.with_previous(rows, ["group"], ["place"], ["value"]), expected)


def test_only_skewed_groups_are_split(rows):
    def add_sliced_flag(df, sliced):
        return df.withColumn("sliced", lit(sliced))

    actual = ordering.apply_with_skew_handling(
        rows, ["group"], add_sliced_flag, crowded_rows=50
    )
    assert_rows(actual, rows.withColumn("sliced", col("group") == 0))


def test_score_history_with_skewed_keys(spark, odd_tables):
    history_df = updates.score_history(
        read_title_updates(spark, odd_tables), crowded_rows=3
    )
    assert_matches_sql(history_df, feeds_sql.TITLE_SCORE_HISTORY, odd_tables)


def test_status_transitions_with_skewed_keys(spark, odd_tables):
    transitions_df = lists.status_transitions(
        read_list_events(spark, odd_tables), crowded_rows=5
    )
    assert_matches_sql(transitions_df, feeds_sql.LIST_STATUS_TRANSITIONS, odd_tables)


@pytest.mark.parametrize(
    ("query", "statements"),
    [
        (titles.drop_adjusted_ranking, titles_sql),
        (titles.title_standing_in_genre, titles_sql),
        (summaries.episode_score_curve, summaries_sql),
        (summaries.score_correlations, summaries_sql),
        (rankings.studio_ranking, rankings_sql),
    ],
)
def test_ranks_across_partitions_match_reference_sql(
    spark, odd_tables, query, statements
):
    reference_sql = getattr(statements, query.__name__.upper())
    assert_matches_sql(query(spark, odd_tables), reference_sql, odd_tables)
