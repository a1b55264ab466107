"""Score statistics by episode count, source material and audience.

Only rated rows are included: a score that parses to 0 is excluded from both the count and the mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from showtally.functions.episodes import BUCKET_EDGES, episode_bucket
from showtally.functions.means import SCORE_TOTALS, mean_score, score_totals
from showtally.functions.numbers import lenient_int, row_sum
from showtally.functions.ratings import drop_share
from showtally.functions.tags import known_tags
from showtally.operators.ordering import with_running_total, with_rank_counts
from showtally.operators.titles import rated, with_numeric_columns, with_rating
from showtally.operators.totals import sum_by_key
from showtally.schema import AUDIENCE, COUNTERS
from showtally.sources.scratch import stage

# Episode count threshold for long-running titles.
LONG_RUNNER_EPISODES = 200

_CORRELATED_FACTORS = ("episodes", "views", "drop_share")


def with_bucket(titles: DataFrame, edges: Sequence[int] = BUCKET_EDGES) -> DataFrame:
    """Parse ``episodes`` and add its ``bucket``. Unknown counts fall into the lowest bucket."""
    return with_numeric_columns(titles, "episodes").withColumn(
        "bucket", episode_bucket("episodes", edges)
    )


def aggregate_bucket_totals(
    titles: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Aggregate score totals for each episode bucket that has rated rows."""
    return _aggregate_rated_totals(with_bucket(titles, edges), "bucket")


def build_bucket_report(
    totals: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Return counts and means from :func:`aggregate_bucket_totals`, including empty buckets."""
    empty_buckets = totals.sparkSession.range(0, len(edges) + 1, 1, 1).select(
        col("id").cast("int").alias("bucket"), *(lit(0).alias(c) for c in SCORE_TOTALS)
    )
    return sum_by_key(["bucket"], totals, empty_buckets).select(
        "bucket", *_count_and_mean()
    )


def score_by_episode_bucket(
    titles: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Compute the rated row count and mean score for each episode bucket."""
    return build_bucket_report(aggregate_bucket_totals(titles, edges), edges)


def aggregate_source_totals(titles: DataFrame) -> DataFrame:
    """Aggregate score totals by raw source value. Unknown and null each form their own group."""
    return _aggregate_rated_totals(titles, "source")


def build_source_report(totals: DataFrame) -> DataFrame:
    """Return counts and means from :func:`aggregate_source_totals`."""
    return totals.select("source", *_count_and_mean())


def score_by_source(titles: DataFrame) -> DataFrame:
    """Compute the rated row count and mean score for each source material."""
    return build_source_report(aggregate_source_totals(titles))


def count_by_clamped_episodes(
    titles: DataFrame, min_episodes: int = LONG_RUNNER_EPISODES
) -> DataFrame:
    """Count rows, rated or not, by episode count clamped to at least ``min_episodes``."""
    episode_key = greatest(lenient_int("episodes"), lit(min_episodes)).alias(
        "episode_key"
    )
    return titles.groupBy(episode_key).agg(count("*").alias("n_items"))


def compute_episode_score_curve(
    titles: DataFrame, max_episodes: int = LONG_RUNNER_EPISODES
) -> DataFrame:
    """Compute score mean, range and upper median by episode count, capped at ``max_episodes``.

    The median is exact. It is derived from a score histogram to avoid collecting any group.
    """
    episode_key = least(lenient_int("episodes"), lit(max_episodes)).alias("episode_key")
    histogram = _aggregate_rated_totals(titles, episode_key, "score")
    score_stats = (
        with_running_total(histogram, ["episode_key"], ["score"], col("n_scored"))
        .groupBy("episode_key")
        .agg(
            *(F.sum(column).alias(column) for column in SCORE_TOTALS),
            F.min("score").alias("min_score"),
            expr("max(score) FILTER (WHERE total_before <= total DIV 2)").alias(
                "median_score"
            ),
            F.max("score").alias("max_score"),
        )
    )
    return score_stats.select(
        "episode_key", *_count_and_mean(), "min_score", "median_score", "max_score"
    )


def summarize_by_source_and_length(
    titles: DataFrame, edges: Sequence[int] = BUCKET_EDGES
) -> DataFrame:
    """Compute count and mean score by source and episode bucket, with subtotals and grand total."""
    totals = _aggregate_rated_totals(with_bucket(titles, edges), "source", "bucket")
    level = lit(["cell", "source", "bucket", "total"])[grouping_id()].alias("level")
    cube = totals.cube("source", "bucket").agg(
        level, *(F.sum(c).alias(c) for c in SCORE_TOTALS)
    )
    return cube.select("level", "source", "bucket", *_count_and_mean())


def genre_scores_by_source(titles: DataFrame) -> DataFrame:
    """Compute each source's count, share and mean score within a genre, plus the genre's mean."""
    source_stats = (
        rated(titles)
        .select(explode(known_tags("genres")).alias("tag"), "source", "score")
        .groupBy("tag", "source")
        .agg(*score_totals())
        .select("*", *_count_and_mean())
    )
    genre_window = Window.partitionBy("tag")
    return source_stats.withColumns(
        {column: F.sum(column).over(genre_window) for column in SCORE_TOTALS}
    ).select(
        "tag",
        "source",
        "n_items",
        "avg_score",
        (col("n_items") / col("n_scored")).alias("share"),
        mean_score().alias("tag_avg_score"),
    )


def compute_score_correlations(titles: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of score with episodes, views and drop share."""
    factors = with_numeric_columns(rated(titles), "episodes", *COUNTERS).select(
        "score",
        expr("IF(episodes > 0, double(episodes), NULL)").alias("episodes"),
        row_sum(AUDIENCE).alias("views"),
        when(row_sum(COUNTERS) > 0, drop_share()).alias("drop_share"),
    )
    observations = stage(
        factors.unpivot("score", _CORRELATED_FACTORS, "factor", "value").dropna()
    )
    value_cols = ("value", "score")
    mean_ranks = (
        f"{c}_standing.below + ({c}_standing.equal + 1) / 2 AS {c}_rank"
        for c in value_cols
    )
    ranked = with_rank_counts(observations, value_cols, by=["factor"]).selectExpr(
        "factor", *value_cols, *mean_ranks
    )
    all_factors = titles.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(_CORRELATED_FACTORS))).alias("factor")
    )
    return (
        ranked.unionByName(all_factors, allowMissingColumns=True)
        .groupBy("factor")
        .agg(
            count("value").alias("n_items"),
            _correlation("value", "score").alias("pearson"),
            _correlation("value_rank", "score_rank").alias("spearman"),
        )
    )


def _aggregate_rated_totals(titles: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate score totals for groups with rated rows. Pre-filtering would parse scores twice."""
    return (
        with_rating(titles).groupBy(*keys).agg(*score_totals()).filter("n_scored > 0")
    )


def _count_and_mean() -> tuple[Column, Column]:
    return col("n_scored").alias("n_items"), mean_score().alias("avg_score")


def _correlation(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of raising an error when either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
