"""Numeric parsing of catalog text. Invalid values become 0 (lenient) or are rejected (strict).

Spark's casts accept more than the catalog's number formats do, such as ``1d``, ``NaN`` or a padded
episode count, so a regex guards every cast. These expressions never raise on malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from showtally.schema import AUDIENCE, MISSING_VALUE

_INTEGER = r"\A[+-]?[0-9]++\z"
_PADDED_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_PADDED_DECIMAL = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def _guarded_cast(column: str, pattern: str, sql_type: str) -> str:
    return (
        f"IF(`{column}` RLIKE r'{pattern}', try_cast(`{column}` AS {sql_type}), NULL)"
    )


def _finite_decimal(column: str) -> str:
    # Modulo infinity leaves a finite value unchanged and turns an overflowed one into NaN,
    # which avoids parsing the text a second time.
    value = _guarded_cast(column, _PADDED_DECIMAL, "DOUBLE")
    return f"nanvl({value} % double('Infinity'), NULL)"


def decimal_or_null(column: str) -> Column:
    """Parse a finite, optionally padded decimal number; return null for any other text."""
    return expr(_finite_decimal(column))


def lenient_double(column: str) -> Column:
    """Parse a finite, optionally padded decimal number; return 0 for null or any other text."""
    return expr(f"coalesce({_finite_decimal(column)}, 0D)")


def lenient_int(column: str) -> Column:
    """Parse an unpadded 32-bit integer; return 0 for anything else, including ``12.0``."""
    return expr(f"coalesce({_guarded_cast(column, _INTEGER, 'INT')}, 0)")


def id_or_null(column: str) -> Column:
    """Parse an unpadded 64-bit integer; return null for any other text."""
    return expr(_guarded_cast(column, _INTEGER, "BIGINT"))


def is_strict_counter(column: str) -> Column:
    """Check whether a counter is null or an optionally padded 64-bit integer."""
    value = _guarded_cast(column, _PADDED_INTEGER, "BIGINT")
    return expr(f"`{column}` IS NULL OR {value} IS NOT NULL")


def is_strict_score(column: str) -> Column:
    """Check whether a score is null, the missing-value sentinel, or a finite decimal number."""
    value = _finite_decimal(column)
    return expr(
        f"`{column}` IS NULL OR `{column}` = '{MISSING_VALUE}' OR {value} IS NOT NULL"
    )


def strict_score(column: str) -> Column:
    """Parse a score that passed :func:`is_strict_score`. Here 0 is a valid score, not missing."""
    return expr(f"try_cast(nullif(`{column}`, '{MISSING_VALUE}') AS DOUBLE)")


def strict_views() -> Column:
    """Sum audience counters that passed :func:`is_strict_counter`, treating nulls as 0.

    The result is a decimal because a sum of 64-bit integers can overflow BIGINT.
    """
    terms = (
        f"CAST(coalesce(try_cast({c} AS BIGINT), 0) AS DECIMAL(19, 0))"
        for c in AUDIENCE
    )
    return expr(" + ".join(terms))


def row_sum(columns: tuple[str, ...]) -> Column:
    """Return the row-wise sum of numeric columns."""
    return expr(" + ".join(f"`{column}`" for column in columns))
