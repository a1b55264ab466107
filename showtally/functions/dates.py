"""Date expressions. Days and weeks are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, when

_SECONDS_PER_DAY = 24 * 60 * 60
_SEASON_AND_YEAR = r"\A(?:Winter|Spring|Summer|Fall) [0-9]{4}\z"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = f"floor(unix_seconds(`{timestamp}`) / {_SECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(int({epoch_days}))")


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return trunc(utc_date(timestamp), "week")


def premiere_year(premiered: str) -> Column:
    """Extract the year from an exact season-and-year string such as ``Fall 2013``, else null."""
    return when(
        col(premiered).rlike(_SEASON_AND_YEAR), expr(f"int(right(`{premiered}`, 4))")
    )
