"""Approximate queries that use fixed-size sketches with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import sketches
from showtally.sources.tables import read_list_events, read_titles


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view and score quantiles per genre, since a few popular titles skew the means."""
    return sketches.estimate_genre_quantiles(read_titles(spark, data_dir))


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct member count for each genre, per week and overall."""
    return sketches.estimate_genre_reach(
        read_list_events(spark, data_dir), read_titles(spark, data_dir)
    )


def approx_busiest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters: titles with at least 0.5% of a week's list events."""
    return sketches.estimate_most_active_titles(read_list_events(spark, data_dir))
