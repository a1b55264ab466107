"""Helpers for aggregate tables made up of key columns followed by additive measures."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import negative


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by ``keys`` and sum all other columns."""
    unioned = reduce(DataFrame.unionByName, dfs)
    sums = (
        F.sum(column).alias(column) for column in unioned.columns if column not in keys
    )
    return unioned.groupBy(*keys).agg(*sums)


def negated(keys: Sequence[str], totals: DataFrame) -> DataFrame:
    """Negate all non-key columns, so that adding the result subtracts the original totals."""
    return totals.withColumns({c: negative(c) for c in totals.columns if c not in keys})
