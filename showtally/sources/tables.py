"""Read the four source tables from ``<data_dir>/<name>.parquet`` with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from showtally import schema


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalog, parsed into string columns but not cleaned."""
    return spark.read.schema(schema.TITLES).parquet(f"{data_dir}/titles.parquet")


def read_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered CSV files, archived as numbered physical lines."""
    return spark.read.schema(schema.CATALOG_LINES).parquet(
        f"{data_dir}/catalog_lines.parquet"
    )


def read_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog updates. Each row is a full snapshot of one title."""
    return spark.read.schema(schema.TITLE_UPDATES).parquet(
        f"{data_dir}/title_updates.parquet"
    )


def read_list_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read members' watch list change events. Each holds the full new state of one entry."""
    return spark.read.schema(schema.LIST_EVENTS).parquet(
        f"{data_dir}/list_events.parquet"
    )
