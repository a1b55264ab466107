"""Test models that have a unique solution against dense reference solutions on the raw rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from showtally.errors import NotConvergedError
from showtally.models import genre_graph, score_effects
from showtally.models.linear_system import conjugate_gradient
from showtally.plans import models
from showtally.plans import sql_parts as sql
from showtally.schema import TITLES
from tests.builders import make_dataframe, make_title
from tests.compare import assert_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def fit_ridge(feature_sets: list[set], targets: list[float], unpenalized=None) -> dict:
    """Fit ridge regression on a dense design matrix with an L2 penalty of 10."""
    names = list(set().union(*feature_sets))
    design = np.array([[name in row for name in names] for row in feature_sets], float)
    penalty = np.diag([0 if name == unpenalized else 10**0.5 for name in names])
    weights = np.linalg.lstsq(
        np.vstack([design, penalty]), [*targets, *[0] * len(names)]
    )[0]
    return dict(zip(names, weights))


def test_factor_effects(spark, tables):
    reference_sql = (
        f"SELECT bucket::VARCHAR, source, tags, score FROM {sql.RATED_TITLES}"
    )
    rated = to_sorted_rows(run_sql(reference_sql, tables))
    features = [
        {
            "baseline",
            ("bucket", bucket),
            ("source", source),
            *(("tag", tag) for tag in tags),
        }
        for bucket, source, tags, _ in rated
    ]
    effects = fit_ridge(features, [row[-1] for row in rated], unpenalized="baseline")
    baseline = effects.pop("baseline")
    counts = Counter(level for row in features for level in row)
    expected = [
        (*level, counts[level], baseline, baseline + x) for level, x in effects.items()
    ]
    assert_rows(models.score_factor_effects(spark, tables), expected)


def test_voter_adjusted_scores(spark, tables):
    reference_sql = f"""
        SELECT member_id, item_id, vote FROM {sql.CURRENT_ENTRIES}
        WHERE vote BETWEEN 1 AND 10 AND status IS DISTINCT FROM 'removed'"""
    votes = to_sorted_rows(run_sql(reference_sql, tables))
    mean = np.mean([vote for _, _, vote in votes])
    features = [{("member", member), item} for member, item, _ in votes]
    biases = fit_ridge(features, [vote - mean for _, _, vote in votes])
    by_title = defaultdict(list)
    for _, item, vote in votes:
        by_title[item].append(vote)
    expected = [
        (item, len(ratings), np.mean(ratings), mean + biases[item])
        for item, ratings in by_title.items()
    ]
    assert_rows(models.voter_adjusted_scores(spark, tables), expected, tolerance=2e-5)


def test_closeness_matches_random_walk_with_restart(spark, tables):
    pairs = to_sorted_rows(run_sql(f"FROM {sql.TITLE_TAGS}", tables))
    items, tags = (sorted(set(column)) for column in zip(*pairs))
    incidence = np.zeros((len(tags), len(items)))
    for item, tag in pairs:
        incidence[tags.index(tag), items.index(item)] = 1
    restart = np.eye(len(tags))[tags.index("Comedy")]
    tag_probs = restart
    for _ in range(300):
        title_probs = (tag_probs / incidence.sum(axis=1)) @ incidence
        tag_probs = 0.15 * restart + 0.85 * incidence @ (
            title_probs / incidence.sum(axis=0)
        )
    expected = [
        (tag, int(row.sum()), x) for tag, row, x in zip(tags, incidence, tag_probs) if x
    ]
    assert_rows(models.genre_closeness_to_comedy(spark, tables), expected)


def test_closeness_to_missing_genre_is_empty(spark):
    assert genre_graph.closeness(
        make_dataframe(spark, TITLES, [make_title(genres="Drama, Music")])
    ).isEmpty()


@pytest.mark.parametrize("model", [genre_graph.closeness, score_effects.factor_effects])
def test_distributed_solver_matches_dense_solver(spark, model):
    genre_scores = {
        "Comedy, A": "6",
        "A, B": "9",
        "B, C": "7.5",
        "Comedy": "5",
        "Island, Far": "8",
    }
    titles_df = make_dataframe(
        spark,
        TITLES,
        [
            make_title(n, genres=g, score=s)
            for n, (g, s) in enumerate(genre_scores.items())
        ],
    )
    assert_rows(model(titles_df, dense_unknowns=0), model(titles_df), tolerance=1e-6)


def test_conjugate_gradient_raises_when_not_converged(spark):
    def multiply_off_diagonal(vector):
        return vector.withColumn("key", 1 - col("key"))

    # A system of two coupled unknowns needs two iterations to converge.
    system_df = spark.range(2).selectExpr(
        "id AS key", "2D AS diagonal", "double(id) AS target"
    )
    with pytest.raises(NotConvergedError):
        conjugate_gradient(system_df, multiply_off_diagonal, lit(1e-9), max_steps=1)
    solution_df = conjugate_gradient(
        system_df, multiply_off_diagonal, lit(1e-9), max_steps=2
    )
    assert_rows(solution_df.select("key", "solution"), [(0, -1 / 3), (1, 2 / 3)])


def test_detects_planted_communities(spark):
    genre_lists = (
        ["A1, A2, A3"] * 9 + ["A1"] + ["B1, B2, B3"] * 9 + ["B2, B2", "B2", "A1, B3"]
    )
    genre_lists += ["A2, Rare"] * 3 + [
        "Rare, Rarer",
        "Alone",
        "Isle, Islet",
        "Isle",
        "Unknown",
    ]
    titles_df = make_dataframe(
        spark,
        TITLES,
        [make_title(n, genres=genres) for n, genres in enumerate(genre_lists)],
    )
    by_tag = {
        row["tag"]: row for row in genre_graph.detect_communities(titles_df).collect()
    }

    communities = defaultdict(set)
    for tag, row in by_tag.items():
        communities[row["community"]].add(tag)
    assert communities.pop("B2") == {"B1", "B2", "B3"}
    assert communities.pop("Isle") == {"Isle", "Islet"}
    assert communities.pop("Alone") == {"Alone"}
    assert {"A1", "A2", "A3"} <= communities["A2"]
    assert by_tag["Rarer"]["community"] == by_tag["Rare"]["community"]
    assert by_tag["B1"]["inside_share"] == 1 and by_tag["Alone"]["inside_share"] is None
    assert by_tag["B3"]["inside_share"] == pytest.approx(6 / 6.5)


def test_detects_communities_with_over_1000_genres(spark):
    communities = [
        ", ".join(f"{community} {n}" for n in range(4)) for community in range(300)
    ]
    bridges = [f"{community} 0, {(community + 1) % 300} 1" for community in range(300)]
    # A bridge edge has weight 0.5; the null model expects 301 x 301 / 90,300 (about 1) between
    # two communities.
    rows = [
        make_title(n, genres=genres)
        for n, genres in enumerate(communities * 100 + bridges)
    ]
    actual = genre_graph.detect_communities(make_dataframe(spark, TITLES, rows)).select(
        "tag", "community"
    )
    expected = [
        (f"{community} {n}", f"{community} 0")
        for community in range(300)
        for n in range(4)
    ]
    assert_rows(actual, expected)


def test_predictions_with_thousands_of_studios(spark):
    # A studio's effect is its two rows' total deviation from the mean of 7, over (2 + penalty).
    rows = [
        make_title(1, studios=f"S{n}", score=str(4 + n % 2 * 6)) for n in range(2500)
    ] * 2
    actual = score_effects.predict_scores(
        make_dataframe(spark, TITLES, rows)
    ).predictions
    min_max_df = actual.groupBy("score").agg(
        F.min("predicted_score"), F.max("predicted_score")
    )
    assert_rows(min_max_df, [(4.0, 6.5, 6.5), (10.0, 7.5, 7.5)], tolerance=1e-3)
