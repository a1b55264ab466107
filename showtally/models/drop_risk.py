"""Predict the probability that a member drops a title they have started."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr, lit, log, when

from showtally.functions.numbers import decimal_or_null
from showtally.models.holdout import EvaluationResult, is_held_out
from showtally.operators.lists import ENTRY_KEY, get_current_entries
from showtally.operators.ordering import with_running_total
from showtally.operators.skew import lookup
from showtally.schema import RATINGS
from showtally.sources.scratch import stage, stage_all, stage_measured

# Pseudo-count that smooths drop rates based on few outcomes toward the overall rate.
_PRIOR_OUTCOMES = 5.0
# Valid ranges for the published title statistics used as features. Other values are ignored.
_VALID_RANGES = {
    "score": (RATINGS[0], RATINGS[-1]),
    "episodes": (0, 1e6),
    "dropped": (0, 1e15),
    "completed": (0, 1e15),
}


def predict_drop_risk(events: DataFrame, titles: DataFrame) -> EvaluationResult:
    """Predict ``risk`` for every started entry with a logistic regression fitted on finished ones.

    The features are the training drop rates of the member and of the title's other members, plus
    the title's published drop rate, score and episode count. The evaluation reports ROC AUC on
    the held-out entries.
    """
    entries, metrics = stage_measured(
        _started_entries(events), n_known=count("outcome"), n_dropped=F.sum("outcome")
    )
    n_train = metrics["n_known"]
    n_dropped = metrics["n_dropped"] or 0
    overall_rate = (n_dropped + 1) / (n_train + 2)

    if 0 < n_dropped < n_train:
        examples = stage(_with_features(entries, titles, overall_rate))
        examples = examples.withColumn("features", array_to_vector(col("features")))
        regression = LogisticRegression(
            labelCol="outcome", regParam=1e-3, tol=1e-4, maxIter=50
        )
        scored = regression.fit(examples.filter("subset = 'train'")).transform(examples)
        scored = scored.withColumn("risk", vector_to_array(col("probability"))[1])
    else:
        scored = entries.withColumn("risk", lit(overall_rate))
    predictions = scored.select(*ENTRY_KEY, "subset", "was_dropped", "risk")
    return EvaluationResult(
        predictions, _area_under_curve(predictions.filter("subset = 'test'"))
    )


def _started_entries(events: DataFrame) -> DataFrame:
    """Return started entries with their subset. ``outcome`` is 1 or 0 in training, else null."""
    was_dropped = expr(
        "CASE status WHEN 'dropped' THEN true WHEN 'completed' THEN false END"
    )
    subset = (
        when(col("was_dropped").isNull(), "open")
        .when(is_held_out("event_id"), "test")
        .otherwise("train")
    )
    return (
        get_current_entries(events, ["status"])
        .filter("status IN ('dropped', 'completed', 'watching', 'on_hold')")
        .withColumn("was_dropped", was_dropped)
        .select(*ENTRY_KEY, subset.alias("subset"), "was_dropped")
        .withColumn("outcome", expr("IF(subset = 'train', int(was_dropped), NULL)"))
    )


def _with_features(
    entries: DataFrame, titles: DataFrame, overall_rate: float
) -> DataFrame:
    def log_odds(dropped: str, completed: str) -> Column:
        prior_dropped = _PRIOR_OUTCOMES * overall_rate
        prior_completed = _PRIOR_OUTCOMES * (1 - overall_rate)
        return log(
            (expr(dropped) + prior_dropped) / (expr(completed) + prior_completed)
        )

    def leave_one_out_log_odds(key: str) -> Column:
        # Exclude a training entry's own outcome to prevent target leakage.
        return log_odds(
            f"{key}_drops - int(outcome <=> 1)", f"{key}_ends - int(outcome <=> 0)"
        )

    member_stats, title_stats = stage_all(
        _outcome_counts(entries, "member_id"),
        _outcome_counts(entries, "item_id").join(
            _aggregate_title_stats(titles), "item_id", "left"
        ),
    )
    features = array(
        *map(leave_one_out_log_odds, ENTRY_KEY),
        coalesce(log_odds("dropped", "completed"), log_odds("0D", "0D")),
        expr("coalesce(score, 0D)"),
        expr("double(score IS NULL)"),
        expr("log1p(greatest(episodes, 0))"),
    )
    enriched = stage(lookup(entries, title_stats, ["item_id"], "member_id"))
    enriched = lookup(enriched, member_stats, ["member_id"], "item_id")
    return enriched.select(*entries.columns, features.alias("features"))


def _outcome_counts(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(
        expr("count_if(outcome = 1)").alias(f"{key}_drops"),
        expr("count_if(outcome = 0)").alias(f"{key}_ends"),
    )


def _aggregate_title_stats(titles: DataFrame) -> DataFrame:
    """Average each title statistic per ``item_id``, ignoring out-of-range values."""
    means = (
        avg(when(col(column).between(*bounds), col(column))).alias(column)
        for column, bounds in _VALID_RANGES.items()
    )
    parsed = titles.withColumns(
        {column: decimal_or_null(column) for column in _VALID_RANGES}
    )
    return parsed.groupBy("item_id").agg(*means)


def _area_under_curve(test_predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC with dropped entries as the positive class; ties count as half."""
    risk_counts = test_predictions.groupBy("risk").agg(
        expr("double(count_if(was_dropped)) AS dropped"),
        expr("double(count_if(NOT was_dropped)) AS completed"),
    )
    risk_counts = with_running_total(risk_counts, [], ["risk"], col("completed"))
    negatives_below = col("total_before") + col("completed") / 2
    return risk_counts.withColumn("beaten", negatives_below).selectExpr(
        "bigint(coalesce(sum(dropped + completed), 0D)) AS n_test",
        "try_divide(sum(dropped * beaten), sum(dropped) * sum(completed)) AS area_under_roc",
    )
