"""Catalog history derived from the title update feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr, lag, lead

from showtally.functions.dates import week_start
from showtally.operators.ordering import (
    SKEWED_GROUP_ROWS,
    with_running_total,
    apply_with_skew_handling,
    with_previous,
)
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.operators.titles import (
    COMPLETED_THRESHOLD,
    filter_ranking_eligible,
    with_numeric_columns,
    with_rating,
)
from showtally.operators.versions import get_latest_rows
from showtally.sources.scratch import stage

# Sort key for a title's updates; greater values are more recent.
UPDATE_ORDER = ("captured_at", "update_id")


def score_history(
    updates: DataFrame, crowded_rows: int = SKEWED_GROUP_ROWS
) -> DataFrame:
    """Build each title's SCD Type 2 score history, with ``[valid_from, valid_to)`` periods.

    Removed and unrated are distinct states, both with a null score.
    """
    captures = with_rating(updates).selectExpr(
        "item_id", *UPDATE_ORDER, "removed", "IF(removed, NULL, score) AS score"
    )
    return apply_with_skew_handling(
        captures, ["item_id"], _build_validity_periods, crowded_rows
    )


def get_weekly_top_titles(
    titles: DataFrame,
    updates: DataFrame,
    k: int = DEFAULT_TOP_K,
    completed_above: float = COMPLETED_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` titles as of the end of each week that has an update.

    Weekly catalog snapshots are never materialized. Each title version is valid for a range of
    weeks, and only the top ``k`` versions per range can rank, so only those are exploded by week.
    """
    columns = ("item_id", "score", "completed")
    since = week_start("captured_at").alias("since")
    captures = updates.select(*columns, "removed", *UPDATE_ORDER, since)
    title_window = Window.partitionBy("item_id").orderBy("since")
    weekly_versions = stage(
        get_latest_rows(captures, ["item_id", "since"], UPDATE_ORDER).select(
            *columns,
            "removed",
            "since",
            lead("since").over(title_window).alias("until"),
            lag("since").over(title_window).isNull().alias("is_first"),
        )
    )
    first_captures = weekly_versions.filter("is_first").selectExpr(
        "item_id", "since AS until"
    )
    initial_versions = titles.select(*columns).join(first_captures, "item_id", "left")
    versions = weekly_versions.filter("NOT removed").unionByName(
        initial_versions, allowMissingColumns=True
    )

    order = [desc("score"), "item_id"]
    eligible = with_numeric_columns(
        filter_ranking_eligible(versions, completed_above), "score"
    )
    weeks = weekly_versions.agg(collect_set("since")).scalar()
    valid_weeks_sql = "filter(weeks, w -> (since IS NULL OR since <= w) AND (until IS NULL OR w < until))"
    candidates = (
        top_k(eligible, k, order, by=["since", "until"])
        .withColumn("weeks", weeks)
        .selectExpr(f"explode({valid_weeks_sql}) AS week_start", "item_id", "score")
    )
    ranked = top_k(candidates, k, order, by=["week_start"])
    return ranked.select("week_start", "position", "item_id", "score")


def _build_validity_periods(captures: DataFrame, sliced: bool) -> DataFrame:
    keys = ["item_id"]
    order = ["captured_at"]
    state_columns = ["removed", "score"]
    deduplicated = get_latest_rows(captures, [*keys, *order], ["update_id"])
    change_flags = with_previous(
        deduplicated, keys, order, state_columns, sliced=sliced
    ).selectExpr(
        *keys,
        *order,
        *state_columns,
        "int(NOT previous <=> struct(removed, score)) AS opens",
    )
    periods = (
        with_running_total(change_flags, keys, order, col("opens"), sliced=sliced)
        .groupBy(*keys, *state_columns, expr("total_before + opens").alias("period"))
        .agg(F.min("captured_at").alias("valid_from"), count("*").alias("n_captures"))
    )
    periods_with_next = with_previous(
        periods, keys, [desc("period")], ["valid_from"], sliced=sliced
    )
    return periods_with_next.selectExpr(
        *keys,
        "valid_from",
        "previous.valid_from AS valid_to",
        *state_columns,
        "n_captures",
    )
