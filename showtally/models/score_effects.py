"""Model a title's score as an intercept plus one effect per feature.

The effects are fitted by ridge regression (least squares with an L2 penalty). Features are binary,
so the Gram matrix consists of pairwise co-occurrence counts, which are computed in a single
aggregation over the catalog.
"""

import statistics

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sqrt,
    transform,
    when,
)

from showtally.functions.dates import premiere_year
from showtally.functions.means import deterministic_sum
from showtally.functions.tags import tag_set
from showtally.models.holdout import EvaluationResult, is_held_out
from showtally.models.linear_system import MAX_DENSE_UNKNOWNS, solve
from showtally.operators.skew import lookup
from showtally.operators.summaries import with_bucket
from showtally.operators.titles import rated, with_rating
from showtally.schema import RATINGS
from showtally.sources.scratch import stage, stage_measured

PENALTY = 10.0

# The iterative solver stops when every feature's mean residual is within this tolerance.
_EFFECT_TOLERANCE = 1e-11
_PREDICTION_TOLERANCE = 0.001

# The intercept, present in every row. Other features are encoded as "factor=level", or as "factor"
# for a null level.
_BASELINE = "baseline"


def factor_effects(
    titles: DataFrame,
    penalty: float = PENALTY,
    dense_unknowns: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Estimate the score effect of each length bucket, source and genre, holding the rest fixed."""
    features = concat(
        _encode_categorical_features(bucket="bucket", source="source"),
        _encode_tag_features("tag", "genres"),
    )
    training = with_bucket(rated(titles)).select(features.alias("traits"), "score")
    effects = _fit_ridge_effects(training, penalty, _EFFECT_TOLERANCE, dense_unknowns)
    is_baseline = col("trait") == _BASELINE
    return (
        effects.filter(~is_baseline)
        .withColumn("baseline", effects.filter(is_baseline).select("effect").scalar())
        .selectExpr(
            "substring_index(trait, '=', 1) AS factor",
            "substring(trait, nullifzero(instr(trait, '=')) + 1) AS level",
            "n_items",
            "baseline",
            "baseline + effect AS level_score",
        )
    )


def predict_scores(titles: DataFrame, penalty: float = PENALTY) -> EvaluationResult:
    """Predict each row's score from features known before release.

    Always fits with distributed conjugate gradient, so the tolerance is the same at any input size.
    The evaluation reports RMSE on the held-out rows, along with the RMSE of always predicting the
    mean training score.
    """
    year = premiere_year("premiered")
    features = concat(
        _encode_categorical_features(
            bucket="bucket", source="source", kind="media_type", year=year
        ),
        _encode_tag_features("tag", "genres"),
        _encode_tag_features("studio", "studios"),
    )
    subset = (
        when(col("score").isNull(), "unrated")
        .when(is_held_out("item_id"), "test")
        .otherwise("train")
    )
    # Rows have no natural key. Materialize the surrogate key before use so that it stays stable.
    dataset, metrics = stage_measured(
        with_bucket(with_rating(titles)).select(
            monotonically_increasing_id().alias("row_id"),
            "item_id",
            subset.alias("subset"),
            "score",
            features.alias("traits"),
        ),
        mean_score=expr("avg(IF(subset = 'train', score, NULL))"),
    )
    training = dataset.filter("subset = 'train'").withColumn(
        "score", _clamp_score(col("score"))
    )
    effects = _fit_ridge_effects(
        training, penalty, _PREDICTION_TOLERANCE, dense_unknowns=0
    )

    is_baseline = col("trait") == _BASELINE
    baseline_row = effects.filter(is_baseline).first()
    baseline = baseline_row["effect"] if baseline_row else statistics.fmean(RATINGS)
    raw_prediction = baseline + coalesce(deterministic_sum("effect"), lit(0.0))
    row_features = dataset.withColumn("trait", explode("traits")).filter(~is_baseline)
    predictions = stage(
        lookup(row_features, effects, ["trait"], "row_id", "left")
        .groupBy("row_id", "item_id", "subset", "score")
        .agg(_clamp_score(raw_prediction).alias("predicted_score"))
        .drop("row_id")
    )
    evaluation = predictions.filter("subset = 'test'").agg(
        count("*").alias("n_test"),
        _rmse(col("predicted_score")).alias("rmse"),
        _rmse(lit(metrics["mean_score"])).alias("mean_score_rmse"),
    )
    return EvaluationResult(predictions, evaluation)


def _fit_ridge_effects(
    training: DataFrame, penalty: float, tolerance: float, dense_unknowns: int
) -> DataFrame:
    """Regress ``score`` on ``traits`` and return the ``effect`` and ``n_items`` of each ``trait``.

    All rows must list their features in the same order, so that each pair has one grouping key.
    """
    is_penalized = (col("key") == col("other_key")) & (col("key") != _BASELINE)
    normal_equations = (
        training.select("*", posexplode_outer("traits").alias("index", "key"))
        .withColumn("other_key", expr("explode(slice(traits, 1, index + 1))"))
        .groupBy("key", "other_key")
        .agg(count("*").alias("n_items"), F.sum("score").alias("target"))
        .withColumn(
            "coefficient", col("n_items") + when(is_penalized, penalty).otherwise(0.0)
        )
    )
    solution = solve(normal_equations, tolerance * col("diagonal"), dense_unknowns)
    return solution.selectExpr("key AS trait", "n_items", "solution AS effect")


def _encode_categorical_features(**levels: Column | str) -> Column:
    features = (concat_ws("=", lit(factor), level) for factor, level in levels.items())
    return array(lit(_BASELINE), *features)


def _encode_tag_features(factor: str, column: str) -> Column:
    return transform(tag_set(column), lambda tag: concat(lit(f"{factor}="), tag))


def _clamp_score(score: Column) -> Column:
    return least(lit(RATINGS[-1]), greatest(lit(RATINGS[0]), score))


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("score"), 2)))
