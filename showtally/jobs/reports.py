"""Publish the standard reports.

There are eleven: top titles, score by episode bucket, score by source material, four rankings of
all genres, and four rankings of the anchor genre's partners (the genres that co-occur with it).
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from showtally.jobs.load import load_files
from showtally.jobs.rejects import publish_with_rejects
from showtally.operators import summaries, tag_rankings, tag_stats, titles
from showtally.operators.ranking import DEFAULT_TOP_K
from showtally.operators.strict import rejected_rows
from showtally.operators.tag_rankings import MEASURES
from showtally.operators.tag_stats import DEFAULT_ANCHOR_GENRE
from showtally.schema import GENRE_COLUMNS
from showtally.sources.scratch import stage

# The columns needed to trace a rejected row to its source and diagnose it.
_REJECTED_ROW_COLUMNS = ("file_id", "line_no", "item_id", *GENRE_COLUMNS)

_SUMMARY_COLUMN_ALIASES = {
    "name": "label",
    "bucket": "label",
    "source": "label",
    "tag": "label",
    "avg_score": "score",
}
_SUMMARY_COLUMNS = (
    "report",
    "position",
    "label",
    "score",
    "n_items",
    "avg_views",
    "composite",
    "median_index",
    "adjusted_score",
)


def load_and_publish_reports(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    verbatim: bool = False,
    anchor: str = DEFAULT_ANCHOR_GENRE,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Load a CSV file or directory, then run :func:`publish_reports` on the resulting catalog.

    All reports read the same catalog version, the one published by this load. Strict mode fails
    before replacing any results if a file, line or row was rejected.
    """
    catalog = load_files(
        spark, source, output, strict=strict, verbatim=verbatim, bad_rows=malformed_rows
    )
    return publish_reports(catalog, output, strict=strict, anchor=anchor, k=k)


def publish_reports(
    catalog: DataFrame,
    output: str | None,
    *,
    strict: bool = False,
    anchor: str = DEFAULT_ANCHOR_GENRE,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Publish all reports and ``rejected_rows`` under ``output``; return the reports by name."""
    stats = tag_stats.compute_stats_by_scope(
        catalog, {"genres": None, "partners": anchor}
    )
    eligible_stats = stats.filter(
        (col("scope") == "genres") | tag_stats.is_eligible_partner(anchor)
    )
    rankings = stage(tag_rankings.rankings(eligible_stats, k, by=["scope"]))
    reports = {
        "top_titles": titles.top_titles(catalog, k),
        "episode_buckets": summaries.score_by_episode_bucket(catalog),
        "sources": summaries.score_by_source(catalog),
    }
    for scope in ("genres", "partners"):
        reports |= _split_by_measure(
            scope, rankings.filter(col("scope") == scope).drop("scope")
        )
    rejects = {"rejected_rows": malformed_rows(catalog)}
    return publish_with_rejects(reports, rejects, output, strict=strict)


def publish_genre_stats(
    catalog: DataFrame, output: str | None, *, strict: bool = False
) -> DataFrame:
    """Publish ``genre_stats`` and the ``rejected_rows`` it excludes; return ``genre_stats``."""
    tables = {"genre_stats": tag_rankings.with_composite(tag_stats.tag_stats(catalog))}
    rejects = {"rejected_rows": malformed_rows(catalog)}
    return publish_with_rejects(tables, rejects, output, strict=strict)["genre_stats"]


def publish_genre_rankings(
    catalog: DataFrame,
    output: str | None,
    *,
    strict: bool = False,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish ``genres_by_<measure>`` and ``rejected_rows``; return the rankings as one table."""
    rankings = stage(tag_rankings.rankings(tag_stats.tag_stats(catalog), k))
    rejects = {"rejected_rows": malformed_rows(catalog)}
    publish_with_rejects(
        _split_by_measure("genres", rankings), rejects, output, strict=strict
    )
    return rankings


def publish_partner_rankings(
    catalog: DataFrame,
    output: str | None,
    *,
    strict: bool = False,
    anchor: str = DEFAULT_ANCHOR_GENRE,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish ``partners_by_<measure>`` and ``rejected_partner_rows``; return the rankings."""
    rankings = stage(
        tag_rankings.rankings(tag_stats.compute_partner_stats(catalog, anchor), k)
    )
    rejects = {
        "rejected_partner_rows": malformed_rows(
            tag_stats.filter_by_tag(catalog, anchor)
        )
    }
    publish_with_rejects(
        _split_by_measure("partners", rankings), rejects, output, strict=strict
    )
    return rankings


def digest(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all eleven reports into one summary table, filling missing columns with null."""
    labeled_dfs = (
        report.withColumnsRenamed(_SUMMARY_COLUMN_ALIASES).withColumns(
            {"report": lit(name), "label": expr("string(label)")}
        )
        for name, report in reports.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(*_SUMMARY_COLUMNS)


def malformed_rows(catalog: DataFrame) -> DataFrame:
    """Return rows rejected by the genre reports, with the columns needed to trace and fix them."""
    return rejected_rows(
        catalog.select(*(c for c in _REJECTED_ROW_COLUMNS if c in catalog.columns))
    )


def _split_by_measure(scope: str, rankings: DataFrame) -> dict[str, DataFrame]:
    return {f"{scope}_by_{m}": rankings.filter(col("measure") == m) for m in MEASURES}
