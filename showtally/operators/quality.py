"""Data quality checks for the catalog: column profiling and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from showtally.functions.numbers import decimal_or_null
from showtally.schema import MISSING_VALUE
from showtally.sources.scratch import stage

_VALUE_KINDS = ("null", "unknown", "numeric", "other")


def profile_fields(titles: DataFrame) -> DataFrame:
    """Profile each text column: null, unknown, numeric, other and distinct counts, and max length.

    Values are grouped before classification, so each distinct value is parsed once per column.
    """
    fields = _text_columns(titles)
    kind = (
        when(col("value").isNull(), "null")
        .when(col("value") == MISSING_VALUE, "unknown")
        .when(decimal_or_null("value").isNotNull(), "numeric")
        .otherwise("other")
    )
    value_counts = (
        titles.unpivot([], fields, "field", "value").groupBy("field", "value").count()
    )
    all_fields = titles.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(fields)).alias("field")
    )
    return (
        value_counts.withColumn("kind", kind)
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *(
                expr(f"sum(IF(kind = '{kind}', count, 0)) AS n_{kind}")
                for kind in _VALUE_KINDS
            ),
            count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
        )
    )


def find_duplicate_ids(titles: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct row count and differing columns.

    Duplicate ids are identified first, so only their rows are compared column by column.
    """
    duplicate_ids = stage(
        titles.groupBy("item_id").count().filter("count > 1").drop("count")
    )
    # Grouping directly on the join key would pin each id to one task and block skew join splitting.
    row_struct = struct(*titles.columns).alias("row")
    grouped = titles.join(duplicate_ids, "item_id", "left_semi").groupBy(row_struct)
    versions = grouped.count().select("row.*", "count")
    differing_cols = array(*map(_name_if_differing, sorted(_text_columns(titles))))
    return versions.groupBy("item_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        array_compact(differing_cols).alias("differing"),
    )


def _text_columns(titles: DataFrame) -> list[str]:
    return [column for column in titles.columns if column != "item_id"]


def _name_if_differing(column: str) -> Column:
    differs = (
        f"min(`{column}`) != max(`{column}`) OR count(`{column}`) NOT IN (0, count(*))"
    )
    return when(expr(differs), column)
