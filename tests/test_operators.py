"""Test operators on small inputs against hand-computed values."""

import random
from datetime import date, timedelta

import pytest

from showtally.functions.student import critical_value_sql
from showtally.operators import (
    genres,
    lists,
    quality,
    summaries,
    tag_rankings,
    titles,
    updates,
)
from showtally.operators.airing import build_airing_calendar
from showtally.operators.similar import find_similar_titles
from showtally.operators.tag_stats import compute_score_intervals
from showtally.schema import LIST_EVENTS, TITLE_UPDATES, TITLES
from tests.builders import BASE_TIMESTAMP, event, make_dataframe, make_title, update
from tests.compare import assert_rows


@pytest.fixture
def catalog(spark):
    return lambda *rows: make_dataframe(spark, TITLES, list(rows))


def test_evenly_split_votes_use_upper_median(catalog):
    titles_df = catalog(
        make_title(votes_3="2", votes_7="0", votes_8="2", dropped="100")
    )
    medians_df = titles.title_metrics(titles_df).select(
        "median_index", "median_score", "adjusted_score"
    )
    assert_rows(medians_df, [(7, 8, 3.5)])
    assert_rows(
        titles.compute_vote_spread(titles_df), [(1, 7.0, 4.0, 5.5, 3, 8, 8, 3, 0.0)]
    )


def test_weighted_score_ranks_many_high_votes_above_few_perfect_votes(catalog):
    rows = [(1, "10", "10"), (2, "9", "900"), (2, "1", "5"), (3, "2", "100")]
    ranking_df = titles.get_vote_weighted_top_titles(
        catalog(
            *(
                make_title(item_id, score=score, votes_7=votes)
                for item_id, score, votes in rows
            )
        )
    )
    expected = [(1, 2, 8.8), (2, 1, 800 / 110), (3, 3, 4.5)]
    assert_rows(ranking_df.select("position", "item_id", "weighted_score"), expected)


def test_equal_drop_rates_share_a_rank(catalog):
    counts = [("20", "10"), ("200", "100"), ("11", "0"), ("11", "89"), ("10", "0")]
    rows = (
        make_title(n, completed=completed, dropped=dropped)
        for n, (completed, dropped) in enumerate(counts)
    )
    ranking_df = titles.rank_by_drop_adjusted_score(catalog(*rows)).select(
        "item_id", "adjusted_rank"
    )
    assert_rows(ranking_df, [(2, 1), (0, 2), (1, 2), (3, 4)])


def test_episode_counts_above_200_are_grouped_separately(catalog):
    rows = (
        make_title(episodes=count) for count in ("12", "200", "201", "Unknown", "312.0")
    )
    assert_rows(
        summaries.count_by_clamped_episodes(catalog(*rows)), [(200, 4), (201, 1)]
    )


def test_episode_score_curve_uses_upper_median(catalog):
    rows = (
        make_title(episodes=str(200 + score), score=str(score))
        for score in (1, 2, 4, 9)
    )
    assert_rows(
        summaries.compute_episode_score_curve(catalog(*rows)),
        [(200, 4, 4.0, 1.0, 4.0, 9.0)],
    )


def test_correlation_is_null_for_constant_factor(catalog):
    rows = (make_title(episodes=str(score**2), score=str(score)) for score in (1, 2, 3))
    expected = [("episodes", 3, (48 / 49) ** 0.5, 1.0)]
    expected += [("views", 3, None, None), ("drop_share", 3, None, None)]
    assert_rows(summaries.compute_score_correlations(catalog(*rows)), expected)


def test_confidence_interval_is_null_for_single_score(catalog):
    intervals_df = compute_score_intervals(
        catalog(make_title(score="6"), make_title(score="8", genres="Comedy, Drama"))
    )
    expected = [
        ("Comedy", 2, 7.0, 7 - 12.7062, 7 + 12.7062),
        ("Drama", 1, 8.0, None, None),
    ]
    assert_rows(intervals_df, expected, tolerance=1e-4)


def test_drilldown_stops_when_no_co_occurring_genre_remains(catalog):
    rows = [
        make_title(genres="A, B"),
        make_title(genres="A"),
        make_title(genres="A, C", score="Unknown"),
    ]
    drilldown_df = tag_rankings.drill_down_genres(catalog(*rows)).select(
        "round_no", "tag", "n_items"
    )
    assert_rows(drilldown_df, [(1, "A", 3), (2, "B", 1)])


def test_pair_affinity_merges_genres_of_duplicate_ids(catalog):
    rows = [
        make_title(1, genres="A"),
        make_title(1, genres="B"),
        make_title(2, genres="A"),
        make_title(3, genres="C"),
    ]
    assert_rows(genres.pair_affinity(catalog(*rows)), [("A", "B", 2, 1, 1, 0.5, 1.5)])


def test_frequent_genre_sets_handle_title_with_many_rare_tags(catalog):
    many_tags_title = make_title(
        0, genres=", ".join(["A", "B", *(f"Rare {n}" for n in range(58))])
    )
    rows = (make_title(item_id, genres="B, A") for item_id in range(1, 10))
    actual = genres.frequent_genre_sets(catalog(many_tags_title, *rows)).select(
        "genre_set", "n_titles"
    )
    assert_rows(actual, [("A", 10), ("B", 10), ("A, B", 10)])


def test_duplicate_ids_report_null_and_non_null_as_conflicting(catalog):
    rows = [
        make_title(1),
        make_title(1),
        make_title(2),
        make_title(2, source=None, episodes="12.0"),
        make_title(3),
    ]
    expected = [(1, 2, 1, []), (2, 2, 2, ["episodes", "source"])]
    assert_rows(quality.find_duplicate_ids(catalog(*rows)), expected)


def test_reverting_to_earlier_score_starts_new_period(spark):
    update_rows = [update(1, 1, day=0, score="7"), update(2, 1, day=1, score="7.00")]
    update_rows += [update(3, 1, day=2, score="9"), update(4, 1, day=2, removed=True)]
    update_rows += [update(5, 1, day=3, score="7")]
    days = [BASE_TIMESTAMP + timedelta(days=n) for n in range(4)]
    expected = [
        (1, days[0], days[2], False, 7.0, 2),
        (1, days[2], days[3], True, None, 1),
        (1, days[3], None, False, 7.0, 1),
    ]
    assert_rows(
        updates.score_history(make_dataframe(spark, TITLE_UPDATES, update_rows)),
        expected,
    )


def test_removal_promotes_next_title_in_weekly_ranking(spark, catalog):
    update_rows = [
        update(1, 3, day=6.99, score="1"),
        update(2, 1, day=14, removed=True),
    ]
    titles_df = catalog(make_title(1, score="9"), make_title(2, score="8"))
    ranking_df = updates.get_weekly_top_titles(
        titles_df, make_dataframe(spark, TITLE_UPDATES, update_rows), k=1
    )
    assert_rows(
        ranking_df, [(date(2025, 1, 6), 1, 1, 9.0), (date(2025, 1, 20), 1, 2, 8.0)]
    )


def test_status_transitions_skip_unknown_statuses(spark):
    statuses = ["watching", "Completed", "dropped"]
    events = [event(day, 1, 1, status, day=day) for day, status in enumerate(statuses)]
    transitions_df = lists.status_transitions(
        make_dataframe(spark, LIST_EVENTS, events)
    )
    assert_rows(transitions_df, [("watching", "dropped", 1, 1.0, 2 * 86_400.0)])


def test_drops_at_or_after_final_episode_fall_in_last_decile(spark, catalog):
    drop_events = [
        event(member, member, 1, "dropped") | {"episodes_seen": episodes_seen}
        for member, episodes_seen in enumerate([0, 6, 12, 40, None])
    ]
    drop_off_df = lists.compute_drop_off_points(
        make_dataframe(spark, LIST_EVENTS, drop_events),
        catalog(make_title(episodes="12")),
    )
    assert_rows(drop_off_df, [(1, 0, 1, 0.25), (1, 5, 1, 0.25), (1, 9, 2, 0.5)])


def test_constant_high_activity_is_not_a_spike(spark):
    item_days = (
        [(1, day) for day in (0, 1, 2) for _ in range(20)]
        + [(2, 0)] * 2
        + [(2, 1)] * 10
    )
    item_days.append((3, -60))
    events = [
        event(n, 1, item, "watching", day=day)
        for n, (item, day) in enumerate(item_days)
    ]
    spikes_df = lists.detect_activity_spikes(
        make_dataframe(spark, LIST_EVENTS, events * 2)
    )
    assert_rows(spikes_df, [(2, date(2025, 1, 7), 10, 2.0)])


def test_drop_adjusted_ranking_compares_exact_fractions(catalog):
    counts = [
        (completed, "0")
        for completed in ("11", "10.7", "10.8", "11.2", "11.3", "12.3", "1e30")
    ]
    # The first two ratios are indistinguishable in double precision. The last two both equal 2/3.
    counts += [("4000000001", "1"), ("4000000000", "1"), ("20.2", "10.1"), ("22", "11")]
    rows = (
        make_title(n, completed=completed, dropped=dropped)
        for n, (completed, dropped) in enumerate(counts)
    )
    ranking_df = titles.rank_by_drop_adjusted_score(catalog(*rows)).select(
        "item_id", "adjusted_rank"
    )
    assert_rows(ranking_df, list(enumerate([1] * 7 + [8, 9, 10, 10])))


def test_critical_values_match_t_table(spark):
    t_table = {
        0: None,
        1: 12.7062,
        2: 4.30265,
        5: 2.57058,
        30: 2.04227,
        200: 1.97190,
        1000: 1.96234,
    }
    degrees_df = spark.range(1001).filter(f"id IN {tuple(t_table)}")
    assert_rows(
        degrees_df.selectExpr("id", critical_value_sql("id", 0.95)),
        list(t_table.items()),
        1e-5,
    )


def test_airing_calendar_includes_empty_quarters_and_open_ended_ranges(catalog):
    score_by_aired = {
        "Mar 31, 2000 to Apr 1, 2000": "6",
        "Feb 29, 2000": "8",
        "Oct 1, 2000 to ?": "Unknown",
    }
    score_by_aired["Jan 1, 2001"] = "5"
    invalid = ["Feb 29, 1999", "Apr 03, 1998", "1998", "May 2, 1998 to May 1, 1998"]
    invalid += ["apr 3, 1998", None]
    invalid += ["Apr 3, 1998 to Apr 31, 1998", "Apr 3, 1998\n"]
    rows = [
        make_title(aired=aired, score=score_by_aired.get(aired))
        for aired in (*score_by_aired, *invalid)
    ]
    expected = [
        (2000, 1, 2, 1, 2, 7.0),
        (2000, 2, 0, 1, 1, 6.0),
        (2000, 3, 0, 0, 0, None),
    ]
    expected += [(2000, 4, 1, 0, 1, None), (2001, 1, 1, 1, 2, 5.0)]
    assert_rows(build_airing_calendar(catalog(*rows)), expected)


def test_similar_titles_match_brute_force_search(catalog):
    rng = random.Random(5)
    tag_sets = [
        set(rng.sample("ABCDEFG", rng.choice([0, 1, 1, 2, 3, 4, 6])))
        for _ in range(200)
    ]
    scores = [rng.randrange(4) for _ in tag_sets]
    expected = []
    for item, tags in enumerate(tag_sets):
        candidates = (
            n
            for n, other_tags in enumerate(tag_sets)
            if n != item and tags & other_tags
        )
        ranked = sorted(
            (-len(tags & tag_sets[n]) / len(tags | tag_sets[n]), -scores[n], n)
            for n in candidates
        )
        expected += [
            (
                item,
                position,
                n,
                len(tags & tag_sets[n]),
                -neg_similarity,
                float(scores[n]) or None,
            )
            for position, (neg_similarity, _, n) in enumerate(ranked[:3], 1)
        ]
    rows = (
        make_title(n, genres=", ".join(tags), score=str(scores[n]))
        for n, tags in enumerate(tag_sets)
    )
    assert_rows(find_similar_titles(catalog(*rows), k=3, many_tags=3), expected)
