"""Queries that summarize and rank genres and studios by title count, views and score."""

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs import reports
from showtally.operators import tag_rankings, tag_stats
from showtally.operators.tag_stats import DEFAULT_ANCHOR_GENRE
from showtally.sources.tables import read_titles


def genre_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish each genre's title count, average views, average score and composite score."""
    return reports.publish_genre_stats(
        read_titles(spark, data_dir), output, strict=strict
    )


def genre_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the top ten genres by each of score, title count, views and composite score."""
    return reports.publish_genre_rankings(
        read_titles(spark, data_dir), output, strict=strict
    )


def comedy_partner_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the top ten genres that co-occur with Comedy, by each of the four measures."""
    return reports.publish_partner_rankings(
        read_titles(spark, data_dir), output, strict=strict
    )


def genre_stats_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre statistics for all titles and for Comedy titles, labeled by scope."""
    return tag_stats.compute_stats_by_scope(
        read_titles(spark, data_dir), {"all": None, "comedy": DEFAULT_ANCHOR_GENRE}
    )


def genre_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence intervals for mean genre scores, as rare genres often lead by chance."""
    return tag_stats.compute_score_intervals(read_titles(spark, data_dir))


def leading_genre_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top co-occurring genres for the highest-ranked genre."""
    return tag_rankings.leading_genre_partners(read_titles(spark, data_dir))


def partners_of_every_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring genres for each genre."""
    return tag_rankings.partners_of_every_genre(read_titles(spark, data_dir))


def genre_rankings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres for each premiere year."""
    return tag_rankings.rankings_by_year(read_titles(spark, data_dir))


def genre_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five genres, adding the top co-occurring genre at each step."""
    return tag_rankings.drill_down_genres(read_titles(spark, data_dir))


def studio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all studios by composite score. A co-production counts fully for each studio."""
    studio_stats = tag_stats.tag_stats(read_titles(spark, data_dir), "studios")
    return tag_rankings.rank_all_tags(studio_stats).withColumnRenamed("tag", "studio")
