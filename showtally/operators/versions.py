"""Deduplication for feeds in which the latest row per key supersedes earlier rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*")
