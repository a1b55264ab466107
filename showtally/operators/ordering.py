"""Running totals, ranks and lagged values that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition the
rows into slices, apply the window within each slice, and propagate results across slice boundaries
using a table with one row per group and slice. Grouping columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from showtally.operators.skew import lookup
from showtally.sources.scratch import stage

SortOrder = Sequence[Column | str]

# Approximate row count at which a group is treated as skewed and split across tasks.
SKEWED_GROUP_ROWS = 50_000
_SAMPLED_ROWS_PER_SKEWED_GROUP = 100
# Only the largest groups get skew handling. No group beyond this cap can exceed 1/100,000 of rows.
_MAX_SKEWED_GROUPS = 100_000


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    *,
    sliced: bool = True,
) -> DataFrame:
    """Add ``total_before``, the exclusive running sum of ``weight``, and the group's ``total``.

    ``order_by`` must be unique within a group. Pass ``sliced=False`` if all groups are small.
    """
    if sliced:
        df, sliced = _slice(df, by, order_by)
    if not sliced:
        return df.withColumns(
            {
                "total_before": _sum_before(weight, by, order_by),
                "total": F.sum(weight).over(Window.partitionBy(*by)),
            }
        )
    slice_key = [*by, "_slice"]
    slice_totals = df.groupBy(*slice_key).agg(F.sum(weight).alias("_weight"))
    offsets = with_running_total(
        slice_totals, by, ["_slice"], col("_weight"), sliced=False
    )
    return (
        df.join(offsets, slice_key)
        .withColumn(
            "total_before",
            col("total_before") + _sum_before(weight, slice_key, order_by),
        )
        .drop("_slice", "_weight")
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    lag_cols: Sequence[str],
    *,
    sliced: bool = True,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``lag_cols``; null on a group's first row.

    ``order_by`` must be unique within a group. Pass ``sliced=False`` if all groups are small.
    """
    lag_struct = struct(*lag_cols)
    if sliced:
        df, sliced = _slice(df, by, order_by)
    if not sliced:
        window = Window.partitionBy(*by).orderBy(*order_by)
        return df.withColumn("previous", lag(lag_struct).over(window))
    slice_key = [*by, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    group_window = Window.partitionBy(*by).orderBy("_slice")
    boundaries = (
        df.withColumn("_closes_slice", lead("_slice").over(slice_window).isNull())
        .filter("_closes_slice")
        .select(*slice_key, lag(lag_struct).over(group_window).alias("previous"))
    )
    return (
        df.join(boundaries, slice_key)
        .withColumn(
            "previous", coalesce(lag(lag_struct).over(slice_window), "previous")
        )
        .drop("_slice")
    )


def with_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``position``, a global 1-based row number. ``order_by`` must be unique."""
    running_counts = with_running_total(df, [], order_by, lit(1))
    return running_counts.select(
        *df.columns, (col("total_before") + 1).alias("position")
    )


def with_rank_counts(
    df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each value column, add counts of the group's rows with a lower, equal or higher value.

    The counts are the ``below``, ``equal`` and ``above`` fields of ``<column>_standing``. Null
    values are not counted and get a null struct. Only distinct values are sorted, so ties add no
    sorting cost. ``df`` is scanned several times.
    """
    group_cols = [*by, "_column"]
    value_counts = (
        df.unpivot(list(by), list(value_cols), "_column", "_value")
        .filter("_value IS NOT NULL")
        .groupBy(*group_cols, "_value")
        .agg(count("*").alias("equal"))
    )
    rank_expr = (
        "struct(total_before AS below, equal, total - total_before - equal AS above)"
    )
    totals = with_running_total(value_counts, group_cols, ["_value"], col("equal"))
    rank_counts = stage(
        totals.selectExpr(*group_cols, "_value", f"{rank_expr} AS _standing")
    )
    salt_source = struct(*df.columns)
    for column in value_cols:
        column_ranks = rank_counts.filter(col("_column") == column).drop("_column")
        column_ranks = column_ranks.toDF(*by, column, f"{column}_standing")
        df = lookup(df, column_ranks, [*by, column], salt_source, "left")
    return df


def apply_with_skew_handling(
    df: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    crowded_rows: int = SKEWED_GROUP_ROWS,
) -> DataFrame:
    """Apply ``transform(df, sliced)`` to all groups, enabling slicing only for skewed ones.

    Non-skewed groups are shuffled once, regardless of how many windows ``transform`` uses. Skewed
    groups are detected by sampling, which affects only the execution plan, never the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_GROUP / crowded_rows)
    sizes = df.select(*by).sample(fraction, seed=0).groupBy(*by).count()
    large_groups = sizes.filter(col("count") >= crowded_rows * fraction).orderBy(
        desc("count")
    )
    skewed_keys = broadcast(stage(large_groups.limit(_MAX_SKEWED_GROUPS).drop("count")))
    if skewed_keys.isEmpty():
        return transform(df.repartition(*by), False)
    non_skewed = df.join(skewed_keys, list(by), "left_anti").repartition(*by)
    return transform(non_skewed, False).unionByName(
        transform(df.join(skewed_keys, list(by), "left_semi"), True)
    )


def _slice(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> tuple[DataFrame, bool]:
    """Range-partition ``df`` and return it with a flag for whether it spans multiple partitions.

    If it does, ``_slice`` holds the partition id. Spark samples to choose range boundaries, so the
    result is materialized before use to keep the ids stable.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    staged = stage(partitioned)
    return (
        (staged, True)
        if len(staged.inputFiles()) > 1
        else (staged.drop("_slice"), False)
    )


def _sum_before(weight: Column, by: Sequence[str], order_by: SortOrder) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
