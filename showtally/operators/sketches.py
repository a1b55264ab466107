"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from showtally.functions.dates import week_start
from showtally.functions.numbers import row_sum
from showtally.functions.tags import known_tags
from showtally.operators.genres import collect_title_tags
from showtally.operators.titles import with_numeric_columns, with_rating
from showtally.schema import AUDIENCE


def estimate_genre_quantiles(
    titles: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of audience size and of rated titles' scores for each genre.

    Each estimate is an observed value whose rank is within ``rank_error * n`` of the exact rank,
    where ``n`` is the number of values.
    """
    measures = with_numeric_columns(with_rating(titles), *AUDIENCE).withColumn(
        "views", row_sum(AUDIENCE)
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = (
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_items"),
            percentile_approx(measure, quantiles, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for measure in ("views", "score")
    )
    return (
        measures.select(explode(known_tags("genres")).alias("tag"), "views", "score")
        .groupBy("tag")
        .agg(array(*sketches).alias("sketches"))
        .select("tag", inline("sketches"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", lit(list(percentiles))[col("index")])
        .select("tag", "measure", "pct", "n_items", "estimate")
    )


def estimate_genre_reach(
    events: DataFrame, titles: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct active members per genre, both weekly and overall (null ``week_start``).

    HyperLogLog sketches with 14-bit precision have a standard error of 0.8%. Sketches are built per
    title and week before the tag join, so a trending title does not skew it. All estimates are
    derived from unions of those sketches.
    """
    title_sketches = (
        events.filter("member_id IS NOT NULL")
        .groupBy("item_id", week_start("changed_at").alias("week_start"))
        .agg(hll_sketch_agg("member_id", precision_bits).alias("members"))
    )
    genre_sketches = (
        title_sketches.join(collect_title_tags(titles), "item_id")
        .select(explode("tags").alias("tag"), "week_start", "members")
        .groupBy("tag", "week_start")
        .agg(hll_union_agg("members").alias("members"))
    )
    return genre_sketches.groupingSets(
        [("tag", "week_start"), ("tag",)], "tag", "week_start"
    ).agg(hll_sketch_estimate(hll_union_agg("members")).alias("n_members"))


def estimate_most_active_titles(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find weekly heavy hitters: titles with at least ``min_share`` of the week's events.

    No title with a true share below ``min_share - max_error`` is returned. A weekly frequent-items
    sketch replaces exact counts per title and week. It never undercounts, and overestimates a
    title's share by at most 3.5 divided by the number of tracked items.
    """
    max_results = int(1 / (min_share - max_error)) + 1
    max_items_tracked = max(int(3.5 / max_error) + 1, max_results)
    return (
        events.groupBy(week_start("changed_at").alias("week_start"))
        .agg(
            count("*").alias("week_events"),
            expr(f"approx_top_k(item_id, {max_results}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .selectExpr(
            "week_start", "week_events", "inline(leaders) AS (item_id, n_events)"
        )
        .filter(expr("n_events / week_events") >= min_share)
        .select("week_start", "item_id", "week_events", "n_events")
    )
