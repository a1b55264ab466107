"""Rankings of genres and other tags by score, item count, views, and a composite of all three."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from showtally.functions.dates import premiere_year
from showtally.operators.ordering import with_row_number
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.operators.tag_stats import (
    compute_all_partner_stats,
    is_eligible_partner,
    compute_row_contributions,
    compute_partner_stats,
    sum_per_tag,
    build_tag_report,
    tag_stats,
    filter_by_tag,
)
from showtally.operators.totals import sum_by_key
from showtally.sources.scratch import stage

# Maps each ranking measure to its sort column.
MEASURES = {
    "score": "avg_score",
    "count": "n_items",
    "views": "avg_views",
    "composite": "composite",
}

METRIC_COLUMNS = ("n_items", "avg_views", "avg_score", "composite")

# Round composite scores to this precision when sorting so floating-point noise cannot break ties.
_COMPOSITE_DECIMALS = 12


class CompositeWeights(NamedTuple):
    """Composite score weights for normalized item count, normalized views and mean score."""

    size: float = 10.0
    audience: float = 10.0
    score: float = 1.0


def compute_tag_maxima(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the maximum item count and maximum mean views, globally or per ``by`` group."""
    # Referencing the score keeps this plan identical to the stats plan up to the shuffle,
    # so a query that needs both reuses the exchange and scans the catalog once.
    max_struct = F.max(struct("n_items", "avg_score"))
    return stats.groupBy(*by).agg(
        max_struct["n_items"].alias("max_items"), F.max("avg_views").alias("max_views")
    )


def with_composite(
    stats: DataFrame,
    by: Sequence[str] = (),
    weights: CompositeWeights = CompositeWeights(),
) -> DataFrame:
    """Add ``max_items``, ``max_views`` and the composite score, per ``by`` group if given.

    Item count and views are normalized by their maxima; the mean score is not normalized. The
    composite is null if a tag has no score or either maximum is 0.
    """
    maxima = compute_tag_maxima(stats, by)
    if by:
        stats_with_maxima = stats.join(maxima, list(by))
    else:
        stats_with_maxima = stats.withColumn(
            "maxima", maxima.select(struct("*")).scalar()
        )
        stats_with_maxima = stats_with_maxima.select(*stats.columns, "maxima.*")
    composite = (
        try_divide(weights.size * col("n_items"), "max_items")
        + try_divide(weights.audience * col("avg_views"), "max_views")
        + weights.score * col("avg_score")
    )
    return stats_with_maxima.withColumn("composite", composite)


def get_top_tags(
    stats: DataFrame,
    measure: str,
    k: int = DEFAULT_TOP_K,
    by: Sequence[str] = (),
    *,
    nulls_first: bool = False,
) -> DataFrame:
    """Return the top ``k`` tags by one of ``MEASURES``, breaking ties by ascending tag.

    Tags with a null measure sort last unless ``nulls_first`` is set.
    """
    if measure == "composite" and measure not in stats.columns:
        stats = with_composite(stats, by)
    descending = desc_nulls_first if nulls_first else desc_nulls_last
    ranked = top_k(stats, k, [descending(_sort_key(measure)), "tag"], by)
    return ranked.select(
        *by, "position", "tag", *(c for c in METRIC_COLUMNS if c in stats.columns)
    )


def rankings(
    stats: DataFrame, k: int = DEFAULT_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`get_top_tags` for all ``MEASURES`` in one pass, labeled by ``measure``."""
    if "composite" not in stats.columns:
        stats = with_composite(stats, by)
    exploded = stats.withColumn("measure", explode(lit(list(MEASURES))))
    order = [
        when(col("measure") == measure, _sort_key(measure)).desc()
        for measure in MEASURES
    ]
    ranked = top_k(exploded, k, [*order, "tag"], by=[*by, "measure"])
    return ranked.select(*by, "measure", "position", "tag", *METRIC_COLUMNS)


def rankings_by_year(titles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` genres by composite score for each premiere year."""
    titles_with_year = titles.withColumn("premiere_year", premiere_year("premiered"))
    stats = tag_stats(
        titles_with_year.dropna(subset="premiere_year"), by=["premiere_year"]
    )
    return get_top_tags(stats, "composite", k, by=["premiere_year"])


def rank_all_tags(stats: DataFrame) -> DataFrame:
    """Rank all tags by composite score, for tags whose cardinality grows with the catalog."""
    scored = with_composite(stats).select("tag", *METRIC_COLUMNS)
    ranked = with_row_number(scored, [_sort_key("composite").desc(), "tag"])
    return ranked.select("tag", "position", *METRIC_COLUMNS)


def leading_genre_partners(titles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` partners of the genre with the highest composite score."""
    top_genre = get_top_tags(tag_stats(titles), "composite", 1).first()
    anchor = top_genre["tag"] if top_genre else ""
    partners = get_top_tags(compute_partner_stats(titles, anchor), "composite", k)
    return partners.select(lit(anchor).alias("anchor"), "*")


def partners_of_every_genre(titles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` partners of each genre by composite score."""
    return get_top_tags(
        compute_all_partner_stats(titles), "composite", k, by=["anchor"]
    )


def drill_down_genres(titles: DataFrame, depth: int = 5) -> DataFrame:
    """Greedily select the top genre, then the top partner of all genres selected so far.

    Runs up to ``depth`` rounds. The catalog is scanned once, and each round uses totals
    pre-aggregated by distinct genre list.
    """
    genre_list_totals = stage(
        sum_by_key(["genres"], compute_row_contributions(titles, "genres"))
    )
    selected: dict[str, list] = {
        column: [] for column in ("round_no", "tag", *METRIC_COLUMNS)
    }
    for round_no in range(1, depth + 1):
        stats = build_tag_report(sum_per_tag(genre_list_totals, "genres"))
        top_genre = get_top_tags(
            stats.filter(is_eligible_partner(*selected["tag"])), "composite", 1
        ).first()
        if top_genre is None:
            break
        for column, values in selected.items():
            values.append(round_no if column == "round_no" else top_genre[column])
        genre_list_totals = filter_by_tag(genre_list_totals, top_genre["tag"])
    return titles.sparkSession.createDataFrame(
        pyarrow.table(selected),
        "round_no int, tag string, "
        "n_items long, avg_views long, avg_score double, composite double",
    )


def _sort_key(measure: str) -> Column:
    column = MEASURES[measure]
    return (
        F.round(column, _COMPOSITE_DECIMALS) if measure == "composite" else col(column)
    )
