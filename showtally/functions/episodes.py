"""Bucketing of titles by episode count."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Inclusive lower bounds of the second through fifth episode-count buckets.
BUCKET_EDGES = (7, 16, 29, 61)


def episode_bucket(episodes: str, edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Return the 0-based bucket of a numeric episode count: the number of edges at or below it."""
    return expr(
        " + ".join(["0", *(f"int(`{episodes}` >= {edge:d})" for edge in edges)])
    )
