"""Data quality queries for the catalog."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import quality, strict
from showtally.sources.tables import read_titles


def catalog_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's values to expose issues that lenient parsing would hide."""
    return quality.profile_fields(read_titles(spark, data_dir))


def repeated_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate title ids, which the reports overcount, and their conflicting columns."""
    return quality.find_duplicate_ids(read_titles(spark, data_dir))


def strict_number_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed numeric values that would fail the genre reports in strict mode."""
    return strict.find_numeric_violations(read_titles(spark, data_dir))
