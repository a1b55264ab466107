"""Test ML models for output guarantees on edge-case data and accuracy on held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from showtally.models.drop_risk import predict_drop_risk
from showtally.models.genre_suggestion import suggest_genres
from showtally.models.recommendations import recommend_titles
from showtally.models.score_effects import predict_scores
from showtally.models.vote_shapes import cluster_vote_distributions
from showtally.plans import models
from showtally.plans import sql_parts as sql
from showtally.schema import LIST_EVENTS, TITLES, VOTES
from showtally.sources.published import read_published
from tests.builders import event, make_dataframe, make_title
from tests.compare import assert_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(tables, medium_tables) -> bool:
    """Return whether accuracy can be checked; the edge-case tables contain only noise."""
    return tables == medium_tables


def test_score_prediction(spark, tables, learnable, tmp_path):
    actual = models.score_prediction(spark, tables, str(tmp_path))
    reference_sql = f"""
        SELECT item_id, IF(score = 0, 'unrated', IF(item_id % 5 = 0, 'test', 'train')),
               nullif(score, 0)
        FROM {sql.TYPED_TITLES}"""
    assert_rows(actual.drop("predicted_score"), run_sql(reference_sql, tables))
    pdf = actual.toPandas()
    assert pdf.predicted_score.between(1, 10).all()

    test_pdf = pdf[pdf.subset == "test"]
    train_mean = pdf[pdf.subset == "train"].score.mean()
    rmses = [
        float(np.sqrt(np.mean((test_pdf.score - x) ** 2)))
        for x in (test_pdf.predicted_score, train_mean)
    ]
    evaluation_df = read_published(spark, str(tmp_path), "score_prediction_evaluation")
    assert_rows(evaluation_df, [(len(test_pdf), *rmses)])
    assert rmses[0] < 0.9 * rmses[1] or not learnable


def test_score_prediction_uses_only_pre_release_features(spark):
    train_rows = [make_title(1, score="9"), make_title(2, score="3", genres="Drama")]
    same_feature_rows = [
        make_title(5, score="1"),
        make_title(10, score="10", completed="9"),
        make_title(3, score=None),
    ]
    actual = predict_scores(
        make_dataframe(spark, TITLES, train_rows + same_feature_rows)
    ).predictions.toPandas()
    train_only = predict_scores(
        make_dataframe(spark, TITLES, train_rows)
    ).predictions.toPandas()
    assert set(actual[actual.item_id != 2].predicted_score) == {
        train_only.predicted_score.max()
    }


def test_score_prediction_is_robust_to_outlier(spark):
    rows = [make_title(1, score="6")] * 99 + [make_title(2, score="1e9")]
    actual = predict_scores(make_dataframe(spark, TITLES, rows)).predictions
    assert_rows(actual.select("predicted_score").distinct(), [(6.04,)])


def test_score_prediction_without_training_rows(spark):
    actual = predict_scores(make_dataframe(spark, TITLES, [make_title(5)])).predictions
    assert_rows(actual, [(5, "test", 7.0, 5.5)])


def test_drop_risk(spark, tables, learnable, tmp_path):
    actual = models.drop_risk_prediction(spark, tables, str(tmp_path))
    reference_sql = f"""
        SELECT member_id, item_id,
               IF(dropped IS NULL, 'open', IF(event_id % 5 = 0, 'test', 'train')), dropped
        FROM (SELECT *, IF(status IN ('dropped', 'completed'), status = 'dropped', NULL) AS dropped
              FROM {sql.CURRENT_ENTRIES} WHERE status IN ('dropped', 'completed', 'watching', 'on_hold'))"""
    assert_rows(actual.drop("risk"), run_sql(reference_sql, tables))
    pdf = actual.toPandas()
    assert pdf.risk.between(0, 1).all()

    test_pdf = pdf[pdf.subset == "test"]
    was_dropped = test_pdf.was_dropped.astype(bool)
    margins = np.subtract.outer(
        test_pdf.risk[was_dropped].values, test_pdf.risk[~was_dropped].values
    )
    auc = (np.sign(margins).mean() + 1) / 2
    evaluation_df = read_published(spark, str(tmp_path), "drop_risk_evaluation")
    assert_rows(evaluation_df, [(len(test_pdf), auc)])
    assert auc > 0.65 or not learnable


def test_drop_risk_does_not_leak_held_out_labels(spark):
    train_rows = [
        event(n, n % 4, n, "dropped" if n % 3 == 0 else "completed")
        for n in range(40)
        if n % 5
    ]

    def predict(held_out_status: str, vote: int):
        held_out = [
            event(100 + 5 * n, 9 - n, n, held_out_status, vote) for n in range(10)
        ]
        held_out = [row for row in held_out if row["member_id"] != row["item_id"] % 4]
        events_df = make_dataframe(spark, LIST_EVENTS, train_rows + held_out)
        return predict_drop_risk(
            events_df, make_dataframe(spark, TITLES, [make_title(1)])
        ).predictions

    assert_rows(
        predict("dropped", 1).drop("was_dropped"),
        predict("completed", 9).drop("was_dropped"),
    )


def test_drop_risk_without_positive_labels(spark):
    events_df = make_dataframe(
        spark, LIST_EVENTS, [event(1, 1, 1, "completed"), event(2, 2, 9, "watching")]
    )
    actual = predict_drop_risk(events_df, make_dataframe(spark, TITLES, [])).predictions
    assert_rows(actual.select("risk"), [(1 / 3,)] * 2)


def test_vote_shape_clusters(spark, tables, learnable):
    sum_exprs = ", ".join(f"sum(greatest({column}, 0)) AS {column}" for column in VOTES)
    votes = run_sql(
        f"SELECT item_id, {sum_exprs} FROM {sql.TYPED_TITLES} GROUP BY ALL", tables
    ).to_pandas()
    votes = (
        votes.set_index("item_id").sort_index().loc[lambda pdf: pdf.sum(axis=1) > 10]
    )
    distributions = votes.div(votes.sum(axis=1), axis=0)

    actual = (
        models.vote_shape_clusters(spark, tables)
        .toPandas()
        .set_index("item_id")
        .sort_index()
    )
    pd.testing.assert_series_equal(actual.n_votes, votes.sum(axis=1), check_names=False)
    assert set(actual.cluster) == set(range(5))
    distances = (
        (distributions - distributions.groupby(actual.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(actual.distance, distances, atol=1e-9)
    assert (
        distances.sum()
        < 0.42 * ((distributions - distributions.mean()) ** 2).values.sum()
        or not learnable
    )


def test_fewer_distinct_distributions_than_clusters(spark):
    rows = [
        make_title(1, votes_7="20"),
        make_title(2, votes_7="40"),
        make_title(3, votes_7="0", votes_1="11"),
    ]
    actual = (
        cluster_vote_distributions(make_dataframe(spark, TITLES, rows))
        .toPandas()
        .set_index("item_id")
    )
    assert actual.cluster[1] == actual.cluster[2] != actual.cluster[3]
    assert not actual.distance.any()


def test_genre_suggestion(spark, tables, learnable, tmp_path):
    tags_by_item = defaultdict(set)
    for item, tags in to_sorted_rows(
        run_sql(f"SELECT item_id, tags FROM {sql.TYPED_TITLES}", tables)
    ):
        tags_by_item[item].update(tags)
    train_tag_counts = Counter(
        tag for item, tags in tags_by_item.items() if item % 5 for tag in tags
    )
    test_items = [item for item, tags in tags_by_item.items() if tags and item % 5 == 0]
    subsets = dict.fromkeys(test_items, "test") | {
        item: "untagged" for item in tags_by_item if not tags_by_item[item]
    }

    actual = models.genre_suggestion(spark, tables, str(tmp_path))
    assert_rows(
        actual.drop("tag"), [(i, p, subsets[i]) for i in subsets for p in (1, 2, 3)]
    )
    pdf = actual.toPandas()
    assert (
        set(pdf.tag) <= train_tag_counts.keys()
        and not pdf.duplicated(["item_id", "tag"]).any()
    )

    top_suggestions = pdf[pdf.position == 1].set_index("item_id").tag
    most_common_tag = train_tag_counts.most_common(1)[0][0]
    hit_rate = np.mean(
        [top_suggestions[item] in tags_by_item[item] for item in test_items]
    )
    baseline_hit_rate = np.mean(
        [most_common_tag in tags_by_item[item] for item in test_items]
    )
    evaluation_df = read_published(spark, str(tmp_path), "genre_suggestion_evaluation")
    assert_rows(evaluation_df, [(len(test_items), hit_rate, baseline_hit_rate)])
    assert hit_rate > baseline_hit_rate + 0.1 or not learnable


def test_genre_suggestion_with_fewer_than_k_genres(spark):
    titles_df = make_dataframe(
        spark, TITLES, [make_title(1), {"item_id": 2}, make_title(5, genres="Unseen")]
    )
    expected = [(2, 1, "untagged", "Comedy"), (5, 1, "test", "Comedy")]
    assert_rows(suggest_genres(titles_df).predictions, expected)


def test_genre_suggestion_merges_features_of_duplicate_ids(spark):
    rows = [make_title(5 * n + 1, name="Plain") for n in range(100)]
    rows += [make_title(5 * n + 2, name="Robot", genres="Mecha") for n in range(40)]
    rows += [
        make_title(5, name="Robot", genres=None),
        make_title(5, name="A much longer name", genres=None),
    ]
    actual = suggest_genres(make_dataframe(spark, TITLES, rows), k=2).predictions
    assert_rows(actual.where("tag = 'Mecha'").select("position"), [(1,)])


def test_recommendations(spark, tables, learnable, tmp_path):
    reference_sql = f"""
        SELECT member_id, item_id, event_id % 5 = 0 FROM {sql.CURRENT_ENTRIES}
        WHERE status IN ('watching', 'completed')"""
    entries = to_sorted_rows(run_sql(reference_sql, tables))
    held_out = {(member, item) for member, item, is_held_out in entries if is_held_out}
    train_items = defaultdict(set)
    for member, item, is_held_out in entries:
        if not is_held_out:
            train_items[member].add(item)
    item_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline_recs = {
        m: [item for item in popular_items if item not in seen][:10]
        for m, seen in train_items.items()
    }

    actual = to_sorted_rows(models.title_recommendations(spark, tables, str(tmp_path)))
    pairs = {(member, item) for member, _, item in actual}
    assert sorted(row[:2] for row in actual) == sorted(
        (member, index + 1)
        for member, items in baseline_recs.items()
        for index in range(len(items))
    )
    assert len(pairs) == len(actual)
    assert all(
        item in item_counts and item not in train_items[member]
        for member, item in pairs
    )

    hits = len(pairs & held_out)
    baseline_hits = sum(
        (m, item) in held_out for m, items in baseline_recs.items() for item in items
    )
    evaluation_df = read_published(spark, str(tmp_path), "recommendation_evaluation")
    assert_rows(evaluation_df, [(len(held_out), hits, baseline_hits)])
    assert hits > 1.3 * baseline_hits or not learnable


def test_recommends_all_unseen_titles_when_fewer_than_k_remain(spark):
    rows = [event(5 * item + 1, 1, item, "completed") for item in range(2500)]
    rows += [event(2, 2, 9001, "watching"), event(3, 3, 9002, "watching")]
    actual = recommend_titles(make_dataframe(spark, LIST_EVENTS, rows)).predictions
    assert_rows(actual.where("member_id = 1"), [(1, 1, 9001), (1, 2, 9002)])
    assert actual.count() == 22
