"""Expressions for delimited tag lists, such as the genres or studios of a title."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    expr,
    sort_array,
)

from showtally.schema import MISSING_VALUE

# Tags are delimited by ", ", which text normalization turns into "/ ".
_SEPARATOR = "[,/] "


def split_tags(column: str) -> Column:
    """Split a list into non-empty, unmodified tags, keeping duplicates. Null yields ``[]``."""
    return expr(f"array_remove(split(coalesce(`{column}`, ''), '{_SEPARATOR}'), '')")


def known_tags(column: str) -> Column:
    """Return :func:`split_tags` without the missing-value sentinel."""
    return array_remove(split_tags(column), MISSING_VALUE)


def tag_set(column: str) -> Column:
    """Return the distinct known tags of a list, sorted by code point."""
    return sort_array(array_distinct(known_tags(column)))


def format_tags(tags_col: str) -> Column:
    """Join an array of tags into a comma-separated string."""
    return array_join(tags_col, ", ")


def elements_after(array_col: str, index_col: str) -> Column:
    """Return the array elements after the given 0-based index."""
    return expr(f"slice(`{array_col}`, `{index_col}` + 2, size(`{array_col}`))")
