"""Personalized title recommendations based on popularity within each member's taste cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    zeroifnull,
)

from showtally.models.holdout import EvaluationResult, is_held_out
from showtally.models.tastes import cluster_members_by_taste
from showtally.operators.lists import ENTRY_KEY, get_current_entries
from showtally.operators.ordering import with_running_total
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.operators.skew import lookup
from showtally.sources.scratch import stage, stage_measured

# Smooth each cluster's ranking toward the global ranking by adding this many average members.
_PRIOR_MEMBERS = 50
# Taste cluster IDs start at 1, which leaves 0 for the global ranking.
_GLOBAL_GROUP_ID = 0


def recommend_titles(
    events: DataFrame, k: int = DEFAULT_TOP_K, n_tastes: int = 16
) -> EvaluationResult:
    """Recommend the top ``k`` titles that each member is not watching and has not completed.

    Titles are ranked by popularity within the member's taste cluster. Globally popular titles are
    also candidates, so a member gets fewer than ``k`` only if they have listed nearly everything.
    The evaluation reports hits on the held-out entries for both the recommendations and a global
    popularity baseline.
    """
    watched_entries = get_current_entries(events, ["status"]).filter(
        "status IN ('watching', 'completed')"
    )
    entries = stage(
        watched_entries.select(*ENTRY_KEY, is_held_out("event_id").alias("held_out"))
    )
    training = entries.filter("NOT held_out").drop("held_out")

    # A ranking of this depth is guaranteed to contain ``k`` titles the member has not listed.
    depths = training.groupBy("member_id").agg((count("*") + k).alias("depth"))
    members, (n_members, max_depth) = stage_measured(
        depths.join(cluster_members_by_taste(training, n_tastes), "member_id"),
        n_members=count("*"),
        depth=zeroifnull(F.max("depth")),
    )
    clustered_entries = stage(training.join(members.hint("merge"), "member_id"))
    rankings = _rank_titles_by_group(clustered_entries, n_members, n_tastes, max_depth)
    # Build two lists per member: one from their taste cluster and one from the global baseline.
    expanded_entries = clustered_entries.withColumn(
        "taste", explode(array("taste", lit(_GLOBAL_GROUP_ID)))
    )
    recommendations = _top_unlisted_titles(expanded_entries, rankings, k)
    is_personalized = col("taste") != _GLOBAL_GROUP_ID

    held_out = entries.filter("held_out")
    hits = recommendations.join(held_out, list(ENTRY_KEY), "left_semi").agg(
        count_if(is_personalized).alias("hits"),
        count_if(~is_personalized).alias("most_listed_hits"),
    )
    evaluation = hits.select(held_out.agg(count("*")).scalar().alias("n_held_out"), "*")
    return EvaluationResult(
        recommendations.filter(is_personalized).drop("taste"), evaluation
    )


def _rank_titles_by_group(
    clustered_entries: DataFrame, n_members: int, n_tastes: int, depth: int
) -> DataFrame:
    """Return the top ``depth`` titles globally and per taste cluster, ranked in ``place``."""
    counts = clustered_entries.groupBy("item_id", "taste").count()
    prior_expr = f"sum(count) OVER (PARTITION BY item_id) * {_PRIOR_MEMBERS} / {max(n_members, 1)}"
    scores = counts.withColumn("prior", expr(prior_expr)).selectExpr(
        "item_id",
        f"stack(2, taste, count + prior, {_GLOBAL_GROUP_ID}L, prior) AS (taste, appeal)",
    )
    # The global top titles are candidates in every cluster, even if none of its members list them.
    tastes_expr = f"IF(taste = {_GLOBAL_GROUP_ID}, sequence({_GLOBAL_GROUP_ID}L, {n_tastes}L), array(taste))"
    candidates = _select_top_titles(scores.distinct(), depth).withColumn(
        "taste", explode(expr(tastes_expr))
    )
    return _select_top_titles(
        candidates.groupBy("taste", "item_id").agg(F.max("appeal").alias("appeal")),
        depth,
    )


def _select_top_titles(scores: DataFrame, depth: int) -> DataFrame:
    running_counts = with_running_total(
        scores, ["taste"], [desc("appeal"), "item_id"], lit(1)
    )
    ranked = running_counts.selectExpr(
        "taste", "total_before + 1 AS place", "item_id", "appeal"
    )
    return stage(ranked.filter(col("place") <= depth))


def _top_unlisted_titles(entries: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` titles the member has not listed, per member and taste cluster."""
    listed_ranks = stage(
        lookup(entries, rankings, ["taste", "item_id"], "member_id", "left")
        .groupBy("member_id", "taste")
        .agg(expr("collect_list(IF(place <= depth, place, NULL)) AS taken"))
    )
    unlisted_ranks_expr = (
        f"slice(array_except(sequence(1L, size(taken) + {k}), taken), 1, {k})"
    )
    unlisted_ranks = listed_ranks.selectExpr(
        "member_id", "taste", f"posexplode({unlisted_ranks_expr}) AS (index, place)"
    )
    recommendations = lookup(
        unlisted_ranks, rankings, ["taste", "place"], "member_id", "left"
    ).selectExpr("member_id", "index + 1 AS position", "item_id", "taste")
    # Filter after staging, since an inner join would let Spark broadcast the per-member ranks.
    return stage(recommendations).filter("item_id IS NOT NULL")
