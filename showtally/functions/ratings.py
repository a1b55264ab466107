"""Metrics derived from a row's numeric vote columns and audience counters.

The histogram is evaluated with a flat CASE over its ten columns. Higher-order array functions would
be shorter, but Spark interprets them instead of using code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, coalesce, expr, greatest, lit

from showtally.schema import COUNTERS, RATINGS, VOTES

_TOTAL_VOTES = f"({' + '.join(VOTES)})"
_NOT_DROPPED_COUNT = "(watching + completed + on_hold + plan_to_watch)"


def vote_histogram() -> Column:
    """Return the vote counts as an array ordered by rating."""
    return array(*VOTES)


def vote_quantile(share: float) -> Column:
    """Return the lowest rating whose cumulative vote share strictly exceeds ``share``, else null.

    An even split therefore returns the higher rating, unlike Spark's percentile functions.
    """
    cases = (
        f"WHEN {' + '.join(VOTES[:rating])} > {_TOTAL_VOTES} * {share}D THEN {rating}"
        for rating in RATINGS
    )
    return expr(f"CASE {' '.join(cases)} END")


def median_index() -> Column:
    """Return the 0-based histogram bin of the median vote, or 0 if there are no votes."""
    return coalesce(vote_quantile(0.5) - 1, lit(0))


def mean_vote() -> Column:
    """Return the mean rating, or null if there are no votes."""
    weighted_sum = " + ".join(
        f"{rating} * {votes}" for rating, votes in zip(RATINGS, VOTES)
    )
    return expr(f"try_divide({weighted_sum}, {_TOTAL_VOTES})")


def commonest_vote() -> Column:
    """Return the mode of the votes, breaking ties by lowest rating."""
    return array_position(vote_histogram(), greatest(*VOTES)).cast("int")


def drop_adjusted_score(score_col: str) -> Column:
    """Scale a score by the fraction of members listing the title who did not drop it."""
    return expr(
        f"try_divide(`{score_col}` * {_NOT_DROPPED_COUNT}, {_NOT_DROPPED_COUNT} + dropped)"
    )


def drop_adjusted_sort_key(score_col: str) -> Column:
    """Return a sort key for :func:`drop_adjusted_score` of an integer score, with exact ties.

    The key is the quotient to 36 decimal places, from long division of the counters scaled by 10^6.
    Equal fractions tie and distinct ones differ. Counters with more than six decimal places, or of
    10^11 and above, fall back to floating-point division.
    """
    decimals = {name: f"try_cast({name} AS DECIMAL(17, 6))" for name in COUNTERS}
    scaled = {name: f"bigint({value} * 1000000)" for name, value in decimals.items()}
    total = f"nullif({' + '.join(scaled.values())}, 0)"
    dividend = (
        f"CAST(`{score_col}` * ({total} - {scaled['dropped']}) AS DECIMAL(19, 0))"
    )
    quotient_parts = []
    for _ in range(3):
        quotient_parts.append(f"{dividend} DIV {total}")
        dividend = f"(CAST({dividend} % {total} AS DECIMAL(18, 0)) * {10**18}BD)"
    approx = f"(`{score_col}` * try_divide({_NOT_DROPPED_COUNT}, {_NOT_DROPPED_COUNT} + dropped))"
    is_exact = " AND ".join(
        f"double({value}) = {name}" for name, value in decimals.items()
    )
    format_key = "named_struct('whole', double({}), 'high', {}, 'low', {})".format
    fallback_key = format_key(
        f"{approx} - {approx} % 1", f"try_cast({approx} % 1 * 1e18 AS BIGINT)", "0L"
    )
    return expr(
        f"""CASE WHEN {approx} IS NULL THEN NULL
        WHEN {is_exact} AND {total} IS NOT NULL THEN {format_key(*quotient_parts)} ELSE {fallback_key} END"""
    )


def drop_share() -> Column:
    """Return the fraction of members listing the title who dropped it."""
    return expr(f"try_divide(dropped, {_NOT_DROPPED_COUNT} + dropped)")


def valid_vote(column: str) -> Column:
    """Return a member's vote if it is within the rating scale, else null."""
    return expr(
        f"IF(`{column}` BETWEEN {RATINGS[0]} AND {RATINGS[-1]}, `{column}`, NULL)"
    )
