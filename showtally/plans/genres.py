"""Queries on genre vocabulary and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import genres
from showtally.sources.tables import read_titles


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw genre value, to help identify misspellings."""
    return genres.vocabulary(read_titles(spark, data_dir))


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift of each genre pair."""
    return genres.pair_affinity(read_titles(spark, data_dir))


def genre_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count and mean score of each exact genre combination."""
    return genres.genre_set_stats(read_titles(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre itemsets with at least ten titles and 0.5% support, and their mean scores."""
    return genres.frequent_genre_sets(read_titles(spark, data_dir))


def genre_pooled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's ratings from its titles' pooled votes rather than per-title scores."""
    return genres.compute_pooled_ratings(read_titles(spark, data_dir))
