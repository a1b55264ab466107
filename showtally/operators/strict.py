"""Strict parsing and validation of the score and audience counters for the genre reports.

Lenient parsing would turn a counter such as ``1,234`` into 0 and silently lower a genre's mean
audience. The genre reports reject such rows instead, and can list the rejected rows.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    lit,
    size,
    when,
)

from showtally.functions import numbers
from showtally.functions.tags import known_tags, split_tags
from showtally.schema import AUDIENCE


def filter_valid_rows(titles: DataFrame) -> DataFrame:
    """Keep rows with valid numbers, adding ``views`` and parsing ``score`` to a number or null."""
    return titles.filter(reduce(and_, _build_numeric_checks().values())).withColumns(
        {"score": numbers.strict_score("score"), "views": numbers.strict_views()}
    )


def rejected_rows(titles: DataFrame, tag_column: str = "genres") -> DataFrame:
    """Return raw tagged rows with malformed numbers, listing the invalid columns in ``bad_fields``.

    Rows without known tags are skipped because they never appear in a genre report.
    """
    checks = _build_numeric_checks()
    failures = array(
        *(when(~is_valid, lit(field)) for field, is_valid in checks.items())
    )
    rejected = titles.filter(
        ~reduce(and_, checks.values()) & (size(known_tags(tag_column)) > 0)
    )
    return rejected.withColumn("bad_fields", array_compact(failures))


def find_numeric_violations(titles: DataFrame) -> DataFrame:
    """Count rejected rows by id, field and malformed value."""
    fields = ["score", *AUDIENCE]
    return (
        rejected_rows(titles)
        .unpivot(["item_id", "bad_fields"], fields, "field", "raw_value")
        .filter(array_contains("bad_fields", col("field")))
        .groupBy("item_id", "field", "raw_value")
        .agg(count("*").alias("n_rows"))
    )


def tagged_titles(titles: DataFrame) -> DataFrame:
    """Return each row's raw tags and its ``views``, which is null if any counter is malformed."""
    has_valid_counters = reduce(and_, map(numbers.is_strict_counter, AUDIENCE))
    views = when(has_valid_counters, numbers.strict_views().try_cast("bigint")).alias(
        "views"
    )
    return titles.select("item_id", "score", split_tags("genres").alias("tags"), views)


def _build_numeric_checks() -> dict[str, Column]:
    counter_checks = {
        counter: numbers.is_strict_counter(counter) for counter in AUDIENCE
    }
    return {"score": numbers.is_strict_score("score"), **counter_checks}
