"""Deterministic means, independent of row order and partitioning.

Floating-point sums of values such as 7.45 depend on the order of addition, which breaks ties
nondeterministically and lets running totals drift. Scores are therefore summed in fixed-point units
of 1/10000 ("ticks"), which doubles add exactly for about 10^11 titles per group without overflow.
Scores with no exact fixed-point representation go into a separate floating-point sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TOTALS = ("n_scored", "score_ticks", "score_rest")

_SCORE_SCALE_FACTOR = "10000D"
_MAX_FIXED_POINT_SCORE = "1000000D"


def score_contributions(score_col: str = "score") -> dict[str, Column]:
    """Return a numeric score's contribution to each of ``SCORE_TOTALS``. Nulls contribute 0."""
    scaled = f"rint(`{score_col}` * {_SCORE_SCALE_FACTOR})"
    is_exact = f"abs(`{score_col}`) <= {_MAX_FIXED_POINT_SCORE} AND {scaled} / {_SCORE_SCALE_FACTOR} = `{score_col}`"
    return {
        "n_scored": F.expr(f"bigint(`{score_col}` IS NOT NULL)"),
        "score_ticks": F.expr(f"IF({is_exact}, {scaled}, 0D)"),
        "score_rest": F.expr(f"IF(NOT ({is_exact}), `{score_col}`, 0D)"),
    }


def score_totals(score_col: str = "score") -> list[Column]:
    """Return the ``SCORE_TOTALS`` aggregates. Partial totals can be added and subtracted."""
    return [
        F.sum(expr).alias(name) for name, expr in score_contributions(score_col).items()
    ]


def mean_score() -> Column:
    """Compute the mean score from a row's ``SCORE_TOTALS``, or null if there are no scores."""
    return F.expr(
        f"try_divide(score_ticks, n_scored * {_SCORE_SCALE_FACTOR}) + try_divide(score_rest, n_scored)"
    )


def deterministic_sum(column: str) -> Column:
    """Sum small values, rounding each to 12 decimal places so the result is order-independent."""
    return F.expr(f"sum(rint(`{column}` * 1e12)) / 1e12")


def truncated_mean(total_col: str, count_col: str) -> Column:
    """Divide a decimal total by a positive count, truncating toward 0; null on BIGINT overflow."""
    return F.expr(
        f"try_cast((`{total_col}` - `{total_col}` % `{count_col}`) / `{count_col}` AS BIGINT)"
    )
