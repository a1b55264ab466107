"""Tests for sketch estimates against exact results, on inputs large enough to be approximated."""

import bisect
from collections import defaultdict

import pytest

from showtally.operators import sketches
from showtally.plans import estimates
from showtally.plans import sql_parts as sql
from showtally.schema import AUDIENCE, TITLES
from tests.builders import make_dataframe, make_title
from tests.compare import to_sorted_rows, run_sql

WEEK_START_SQL = "date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE"


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error(spark, tables):
    values = defaultdict(list)
    query = (
        f"SELECT unnest(tags), {' + '.join(AUDIENCE)}, score FROM {sql.TYPED_TITLES}"
    )
    for tag, views, score in to_sorted_rows(run_sql(query, tables)):
        values[tag, "views"].append(views)
        if score:
            values[tag, "score"].append(score)

    actual = to_sorted_rows(estimates.approx_genre_quantiles(spark, tables))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, percentile) for key in values for percentile in (10, 50, 90, 99)
    )
    for tag, measure, percentile, n_items, estimate in actual:
        sorted_values = sorted(values[tag, measure])
        assert n_items == len(sorted_values) and estimate in sorted_values
        assert (
            bisect.bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.002) * n_items + 1
        )
        assert (
            bisect.bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.002) * n_items - 1
        )


def test_quantile_accuracy_for_large_genre(spark):
    titles = spark.range(0, 200_003, 1, 32).selectExpr(
        "'Comedy' AS genres",
        "string(id * 7919 % 200003) AS watching",
        *(f"'' AS {column}" for column in ("score", "completed", "on_hold", "dropped")),
    )
    actual = sketches.estimate_genre_quantiles(titles).collect()
    assert len(actual) == 4
    for row in actual:
        assert row["estimate"] / 200_003 == pytest.approx(row["pct"] / 100, abs=0.002)


def test_reach_approximates_exact_distinct_count(spark, tables):
    query = f"""
        SELECT tag, {WEEK_START_SQL} AS week, count(DISTINCT member_id)
        FROM list_events JOIN {sql.TITLE_TAGS} USING (item_id)
        WHERE member_id IS NOT NULL GROUP BY tag, ROLLUP (week)"""
    exact = {(tag, week): n for tag, week, n in to_sorted_rows(run_sql(query, tables))}
    actual = to_sorted_rows(estimates.approx_genre_reach(spark, tables))
    assert len(actual) == len(exact)
    assert {(tag, week): n for tag, week, n in actual} == pytest.approx(
        exact, rel=0.03, abs=1
    )


def test_reach_accuracy_for_large_genre(spark):
    events = spark.range(600_000).selectExpr(
        "1L AS item_id",
        "id % 400000 AS member_id",
        "timestamp_seconds(id * 2) AS changed_at",
    )
    reach = sketches.estimate_genre_reach(
        events, make_dataframe(spark, TITLES, [make_title(1)])
    )
    assert reach.filter("week_start IS NULL").first()["n_members"] == pytest.approx(
        400_000, 0.03
    )


def test_finds_all_heavy_hitter_titles(spark, tables):
    query = f"""
        SELECT {WEEK_START_SQL} AS week, item_id, (sum(count(*)) OVER (PARTITION BY week))::BIGINT, count(*)
        FROM list_events GROUP BY week, item_id"""
    exact = {row[:3]: row[3] for row in to_sorted_rows(run_sql(query, tables))}
    actual = {
        row[:3]: row[3]
        for row in to_sorted_rows(estimates.approx_busiest_titles(spark, tables))
    }
    assert {key for key, n in exact.items() if n >= 0.005 * key[2]} <= actual.keys()
    for key, estimate in actual.items():
        assert exact[key] >= 0.004 * key[2]
        assert abs(estimate - exact[key]) <= 0.001 * key[2]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2 ELSE id END AS item_id"
    events = spark.range(1_000_000).selectExpr(
        item_id_expr, "timestamp_seconds(0) AS changed_at"
    )
    [(_, item_id, week_events, n_events)] = to_sorted_rows(
        sketches.estimate_most_active_titles(events)
    )
    assert (item_id, week_events) == (-1, 1_000_000)
    assert 5000 <= n_events <= 6000
