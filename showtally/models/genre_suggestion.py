"""Suggest genres for a title from its names, production companies and categorical attributes.

A feature (the ``clue`` column) is a word, company or category. Each feature that co-occurs with a
genre significantly more often than chance raises that genre's log odds, as in naive Bayes. Since
features never lower the odds, a genre with no supporting features can reach a title's top k only
if it is among the most frequent genres, so other unsupported genres are not scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from showtally.functions.means import deterministic_sum
from showtally.functions.tags import known_tags
from showtally.models.holdout import EvaluationResult, is_held_out
from showtally.operators.genres import collect_title_tags
from showtally.operators.ranking import top_k
from showtally.operators.skew import lookup
from showtally.sources.scratch import stage, stage_measured

_NAME_COLUMNS = ("name", "english_name")
_COMPANY_COLUMNS = ("studios", "producers")
_CATEGORICAL_COLUMNS = ("source", "media_type", "age_rating")

# A feature is used for a genre only if the pair meets these minimums: co-occurrence count, z-score
# relative to chance, and increase in the genre's share of titles.
_MIN_COOCCURRENCES = 3
_MIN_Z_SCORE = 3
_MIN_SHARE_GAINED = 0.05
# Pseudo-count of titles that smooths P(genre | feature) toward the genre's prior.
_PRIOR_TITLES = 10


def suggest_genres(titles: DataFrame, k: int = 3) -> EvaluationResult:
    """Predict the ``k`` most likely genres for every untagged or held-out title.

    The evaluation reports the top-1 hit rate on held-out titles, alongside a baseline that always
    predicts the most frequent genre.
    """
    examples, (n_train,) = stage_measured(
        _build_examples(titles), n_train=expr("count_if(subset = 'train')")
    )
    training = examples.filter("subset = 'train'")
    to_score = examples.filter("subset != 'train'")
    priors = stage(
        training.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg((count("*") / (n_train + 1)).alias("prior"))
    )
    top_tags = priors.orderBy(desc("prior"), "tag").limit(k)

    feature_lift = stage(_compute_feature_lift(training, priors))
    matches = lookup(
        to_score.withColumn("clue", explode("clues")), feature_lift, ["clue"], "item_id"
    )
    fallback = to_score.withColumn(
        "common", top_tags.agg(collect_list(struct("*"))).scalar()
    )
    scores = (
        matches.unionByName(
            fallback.select("*", inline("common")), allowMissingColumns=True
        )
        .groupBy(
            "item_id",
            "subset",
            "tag",
            array_contains("tags", col("tag")).alias("is_own"),
        )
        .agg(
            (F.max(_log_odds("prior")) + zeroifnull(deterministic_sum("lift"))).alias(
                "log_odds"
            )
        )
    )
    ranked = stage(top_k(scores, k, [desc("log_odds"), "tag"], by=["item_id"]))

    has_top_tag = array_contains("tags", top_tags.limit(1).select("tag").scalar()).cast(
        "int"
    )
    baseline = (
        to_score.filter("subset = 'test'")
        .select(has_top_tag.alias("hit"))
        .agg(avg("hit"))
    )
    evaluation = (
        ranked.filter("position = 1 AND subset = 'test'")
        .selectExpr("count(*) AS n_test", "avg(int(is_own)) AS hit_rate")
        .withColumn("commonest_tag_hit_rate", baseline.scalar())
    )
    return EvaluationResult(
        ranked.select("item_id", "position", "subset", "tag"), evaluation
    )


def _build_examples(titles: DataFrame) -> DataFrame:
    """Build one example per ``item_id``, merging the tags and features of all its rows."""
    subset = (
        when(size("tags") == 0, "untagged")
        .when(is_held_out("item_id"), "test")
        .otherwise("train")
    )
    merged_features = expr("array_distinct(flatten(collect_set(clues)))").alias("clues")
    return collect_title_tags(
        titles.withColumn("clues", _hashed_features()), merged_features
    ).withColumn("subset", subset)


def _hashed_features() -> Column:
    """Return a row's distinct features, each hashed from its namespace and value."""

    def hash_values(namespace: str, values: Column) -> Column:
        return transform(values, lambda value: xxhash64(lit(namespace), value))

    words = regexp_extract_all(lower(concat_ws(" ", *_NAME_COLUMNS)), lit(r"\p{L}+"), 0)
    companies = (hash_values(column, known_tags(column)) for column in _COMPANY_COLUMNS)
    categories = (hash_values(column, array(column)) for column in _CATEGORICAL_COLUMNS)
    return array_distinct(concat(hash_values("word", words), *companies, *categories))


def _compute_feature_lift(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Return significant feature-genre pairs with the ``lift`` in the genre's log odds."""
    # Also pair each feature with a null tag to count the titles that have the feature.
    co_occurrences = (
        training.selectExpr("explode(clues) AS clue", "tags")
        .selectExpr("clue", "explode(concat(tags, array(NULL))) AS tag")
        .groupBy("clue", "tag")
        .agg(count("*").alias("n_met"))
        .filter(col("n_met") >= _MIN_COOCCURRENCES)
        .withColumn("n_seen", expr("max(n_met) OVER (PARTITION BY clue)"))
    )
    n_both, n_titles, prior = map(col, ("n_met", "n_seen", "prior"))
    return (
        co_occurrences.join(priors, "tag")
        .withColumn(
            "share", (n_both + _PRIOR_TITLES * prior) / (n_titles + _PRIOR_TITLES)
        )
        .filter(
            n_both
            >= n_titles * prior + _MIN_Z_SCORE * sqrt(n_titles * prior * (1 - prior))
        )
        .filter(col("share") >= prior + _MIN_SHARE_GAINED)
        .select(
            "clue",
            "tag",
            "prior",
            (_log_odds("share") - _log_odds("prior")).alias("lift"),
        )
    )


def _log_odds(probability_column: str) -> Column:
    return expr(f"ln({probability_column} / (1 - {probability_column}))")
