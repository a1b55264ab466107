"""Item count, view and score statistics for genres and other tags.

Tags are not deduplicated, so a tag listed twice in a row counts twice. A missing score is excluded
from the mean score only; the row still contributes to the item count and views. Partial aggregation
reduces each task to one row per tag before the shuffle, so frequent tags do not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    lit,
    stddev,
    when,
)

from showtally.functions import means
from showtally.functions.student import critical_value_sql
from showtally.functions.tags import known_tags, tag_set
from showtally.operators.strict import filter_valid_rows
from showtally.operators.totals import sum_by_key

# The genre whose partners (co-occurring genres) are ranked in the standard reports.
DEFAULT_ANCHOR_GENRE = "Comedy"

TAG_TOTALS = ("n_items", "views", *means.SCORE_TOTALS)


def filter_by_tag(titles: DataFrame, tag: str) -> DataFrame:
    """Return rows whose genre list contains an exact match for ``tag``."""
    return titles.filter(_has_tag(tag))


def compute_row_contributions(
    titles: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Compute each valid row's contribution to the totals of its tags."""
    contributions = {"n_items": lit(1), **means.score_contributions()}
    return (
        filter_valid_rows(titles)
        .withColumns(contributions)
        .select(*passthrough_columns, *TAG_TOTALS)
    )


def sum_per_tag(
    contributions: DataFrame, tag_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the output of :func:`compute_row_contributions` per known tag."""
    tag = explode(known_tags(tag_column)).alias("tag")
    return sum_by_key([*by, "tag"], contributions.select(*by, tag, *TAG_TOTALS))


def aggregate_tag_totals(
    titles: DataFrame, tag_column: str = "genres", by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``TAG_TOTALS`` over valid rows, grouped by tag and any ``by`` columns."""
    return sum_per_tag(
        compute_row_contributions(titles, tag_column, *by), tag_column, by
    )


def build_tag_report(totals: DataFrame) -> DataFrame:
    """Derive item count, truncated mean views and mean score from :func:`aggregate_tag_totals`."""
    return totals.select(
        *(column for column in totals.columns if column not in TAG_TOTALS),
        "n_items",
        means.truncated_mean("views", "n_items").alias("avg_views"),
        means.mean_score().alias("avg_score"),
    )


def tag_stats(
    titles: DataFrame, tag_column: str = "genres", by: Sequence[str] = ()
) -> DataFrame:
    """Compute item count, truncated mean views and mean score for each known tag."""
    return build_tag_report(aggregate_tag_totals(titles, tag_column, by))


def compute_co_tag_stats(
    titles: DataFrame, anchor: str = DEFAULT_ANCHOR_GENRE
) -> DataFrame:
    """Compute :func:`tag_stats` over rows tagged with ``anchor``, including the anchor's stats."""
    return tag_stats(filter_by_tag(titles, anchor))


def is_eligible_partner(*anchors: str | Column) -> Column:
    """Return a predicate matching tags that are not in ``anchors`` and have a mean score."""
    return ~col("tag").isin(*anchors) & col("avg_score").isNotNull()


def compute_partner_stats(
    titles: DataFrame, anchor: str = DEFAULT_ANCHOR_GENRE
) -> DataFrame:
    """Compute stats for each partner of ``anchor`` over the rows where they co-occur."""
    return compute_co_tag_stats(titles, anchor).filter(is_eligible_partner(anchor))


def compute_all_partner_stats(titles: DataFrame) -> DataFrame:
    """Return :func:`compute_partner_stats` for every ``anchor`` genre, in one scan with no join."""
    anchor_rows = compute_row_contributions(titles, "genres").withColumn(
        "anchor", explode(tag_set("genres"))
    )
    stats = build_tag_report(sum_per_tag(anchor_rows, "genres", ["anchor"]))
    return stats.filter(is_eligible_partner(col("anchor")))


def compute_stats_by_scope(
    titles: DataFrame, anchors: Mapping[str, str | None]
) -> DataFrame:
    """Compute :func:`tag_stats` for several named scopes in one scan.

    A scope covers the rows tagged with its anchor, or all rows if the anchor is None.
    """
    scopes = array(
        *(
            lit(scope) if anchor is None else when(_has_tag(anchor), lit(scope))
            for scope, anchor in anchors.items()
        )
    )
    scope_rows = compute_row_contributions(titles, "genres").withColumn(
        "scope", explode(scopes)
    )
    return build_tag_report(
        sum_per_tag(scope_rows.dropna(subset="scope"), "genres", ["scope"])
    )


def union_stats(stats: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named stats DataFrames, storing each name in ``label_column``."""
    labeled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in stats.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def compute_score_intervals(titles: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each genre's mean score and its Student's t confidence interval.

    The bounds are null for genres with fewer than two scores.
    """
    scores = filter_valid_rows(titles).select(
        explode(known_tags("genres")).alias("tag"), "score"
    )
    score_stats = scores.groupBy("tag").agg(
        *means.score_totals(), stddev("score").alias("deviation")
    )
    critical_value = critical_value_sql("n_scored - 1", confidence)
    margin = expr(f"{critical_value} * deviation / sqrt(n_scored)")
    return score_stats.filter("n_scored > 0").select(
        "tag",
        "n_scored",
        means.mean_score().alias("avg_score"),
        (means.mean_score() - margin).alias("lower_score"),
        (means.mean_score() + margin).alias("upper_score"),
    )


def _has_tag(tag: str) -> Column:
    # The substring predicate is pushed down to the scan, so most rows skip the split.
    return col("genres").contains(tag) & array_contains(known_tags("genres"), tag)
