"""Queries that analyze how scores vary with title attributes."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import airing, summaries
from showtally.sources.published import publish
from showtally.sources.tables import read_titles


def score_by_episode_bucket(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the average score for each of the five episode buckets."""
    report = summaries.score_by_episode_bucket(read_titles(spark, data_dir))
    return publish(report, output, "episode_buckets")


def score_by_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the average score for each source material."""
    return publish(
        summaries.score_by_source(read_titles(spark, data_dir)), output, "sources"
    )


def clamped_episode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by episode count, with one group for all titles of up to 200 episodes."""
    return summaries.count_by_clamped_episodes(read_titles(spark, data_dir))


def episode_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for plotting score against episode count."""
    return summaries.compute_episode_score_curve(read_titles(spark, data_dir))


def source_length_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score by source and episode bucket, to separate their effects."""
    return summaries.summarize_by_source_and_length(read_titles(spark, data_dir))


def genre_scores_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each genre by source, comparing each source's score with the genre average."""
    return summaries.genre_scores_by_source(read_titles(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations of score with episodes, views and drop rate."""
    return summaries.compute_score_correlations(read_titles(spark, data_dir))


def airing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly counts of starting, ending and airing titles, with the average score."""
    return airing.build_airing_calendar(read_titles(spark, data_dir))
