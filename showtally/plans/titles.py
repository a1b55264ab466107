"""Queries for title-level metrics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import strict, titles
from showtally.operators.similar import find_similar_titles as closest_in_genres
from showtally.sources.published import publish
from showtally.sources.tables import read_titles


def top_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten titles by score among those with more than ten completions."""
    return publish(
        titles.top_titles(read_titles(spark, data_dir)), output, "top_titles"
    )


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the catalog's numeric columns, defaulting unparseable values to 0."""
    return titles.build_typed_catalog(read_titles(spark, data_dir))


def title_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's score, median vote, counters and drop-adjusted score."""
    return titles.title_metrics(read_titles(spark, data_dir))


def tagged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's genres and the number of members who started it."""
    return strict.tagged_titles(read_titles(spark, data_dir))


def title_vote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each title's vote distribution to identify polarizing titles."""
    return titles.compute_vote_spread(read_titles(spark, data_dir))


def vote_weighted_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top titles by Bayesian average, so titles with few votes cannot dominate."""
    return titles.get_vote_weighted_top_titles(read_titles(spark, data_dir))


def drop_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's rank change when the drop-adjusted score replaces the published one."""
    return titles.rank_by_drop_adjusted_score(read_titles(spark, data_dir))


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by score in each genre."""
    return titles.top_titles_per_genre(read_titles(spark, data_dir))


def title_standing_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated title within each of its genres."""
    return titles.rank_within_genre(read_titles(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by genre, even if it has no views yet."""
    return closest_in_genres(read_titles(spark, data_dir))
