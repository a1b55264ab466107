"""Standalone queries for each step of the standard reports, to trace how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showtally.functions import tags
from showtally.jobs.load import load_files
from showtally.jobs.rejects import publish_with_rejects
from showtally.jobs.reports import digest, malformed_rows, publish_reports
from showtally.operators import delivery, genres, summaries, tag_rankings, titles
from showtally.operators import tag_stats as stats
from showtally.operators.strict import filter_valid_rows, tagged_titles
from showtally.schema import AUDIENCE, COUNTERS, CSV_HEADERS, MISSING_VALUE
from showtally.sources.delivered_files import write_delivery
from showtally.sources.scratch import create_scratch_folder, stage
from showtally.sources.tables import read_catalog_lines, read_titles

_LIST_COLUMNS = ("genres", "studios", "producers", "licensors")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the CSV files from the archived lines and load the catalog from them."""
    scratch_dir = create_scratch_folder(spark, "delivery")
    csv_dir = scratch_dir.child("files").path
    output = scratch_dir.child("output").path
    write_delivery(read_catalog_lines(spark, data_dir), csv_dir)
    return load_files(spark, csv_dir, output).select(*CSV_HEADERS)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV lines, excluding headers, blank lines and unparseable lines."""
    lines = read_catalog_lines(spark, data_dir)
    return delivery.filter_data_lines(
        lines, stage(delivery.parse_file_headers(lines))
    ).select(*lines.columns)


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map CSV records to all 35 catalog columns, regardless of each file's column order."""
    lines = read_catalog_lines(spark, data_dir)
    return delivery.parse_catalog_rows(lines, stage(delivery.parse_file_headers(lines)))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the text normalization used during CSV ingestion to the stored catalog."""
    return titles.normalize_text(read_titles(spark, data_dir))


def report_sink(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish all eleven reports on the stored catalog, and return them in one table."""
    return digest(publish_reports(read_titles(spark, data_dir), output, strict=strict))


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and counters coerced to doubles, as used by the title reports."""
    return titles.build_typed_catalog(read_titles(spark, data_dir)).select(
        "item_id", "score", *COUNTERS
    )


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episode counts coerced to integers, as used by the episode bucket report."""
    return titles.build_typed_catalog(read_titles(spark, data_dir)).select(
        "item_id", "episodes"
    )


def cast_strict(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish scores and counters as parsed for the genre reports, along with the rejected rows.

    In strict mode, the run fails on any tagged row with a malformed number.
    """
    catalog = read_titles(spark, data_dir)
    counters = (col(counter).cast("long") for counter in AUDIENCE)
    tables = {
        "strict_numbers": filter_valid_rows(catalog).select(
            "item_id", "score", *counters
        )
    }
    rejects = {"rejected_rows": malformed_rows(catalog)}
    return publish_with_rejects(tables, rejects, output, strict=strict)[
        "strict_numbers"
    ]


def item_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-row metrics used to rank titles."""
    return titles.title_metrics(read_titles(spark, data_dir)).drop(
        "median_score", "adjusted_score"
    )


def tagged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the genre reports: each row's tags and unparsed numeric columns."""
    tags_col = tags.split_tags("genres").alias("tags")
    return read_titles(spark, data_dir).select("item_id", "score", tags_col, *AUDIENCE)


def filter_min_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with enough completions to qualify for the title ranking."""
    eligible_titles = titles.filter_ranking_eligible(read_titles(spark, data_dir))
    return titles.with_numeric_columns(eligible_titles, "completed").select(
        "item_id", "name", "completed"
    )


def filter_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated rows used by the episode bucket and source reports."""
    return titles.rated(read_titles(spark, data_dir)).select("item_id", "name", "score")


def filter_has_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows tagged with the anchor genre."""
    anchor_titles = stats.filter_by_tag(
        read_titles(spark, data_dir), stats.DEFAULT_ANCHOR_GENRE
    )
    return anchor_titles.select("item_id", "name", "genres")


def filter_partner_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for the co-occurring genres eligible for the partner rankings."""
    return stats.compute_partner_stats(read_titles(spark, data_dir))


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's vote counts in rating order."""
    return titles.build_typed_catalog(read_titles(spark, data_dir)).select(
        "item_id", "votes"
    )


def histogram_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's median vote as both a histogram index and a rating."""
    metrics = titles.title_metrics(read_titles(spark, data_dir))
    return metrics.select("item_id", "median_index", "median_score")


def drop_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's median index discounted by the title's drop rate."""
    return titles.title_metrics(read_titles(spark, data_dir)).select(
        "item_id", "adjusted_score"
    )


def episode_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to a bucket by episode count."""
    return summaries.with_bucket(
        read_titles(spark, data_dir).select("item_id", "episodes")
    )


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw genre string and its parsed tag array."""
    tags_col = tags.split_tags("genres").alias("tags")
    return read_titles(spark, data_dir).select("item_id", "genres", tags_col)


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per genre occurrence."""
    return genres.explode_genres(read_titles(spark, data_dir))


def audience_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of members who started each title."""
    return tagged_titles(read_titles(spark, data_dir)).select("item_id", "views")


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres in the catalog."""
    return explode_tags(spark, data_dir).select("tag").distinct()


def known_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres, excluding the missing-value placeholder."""
    return distinct_tags(spark, data_dir).filter(col("tag") != MISSING_VALUE)


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count, average views and average score per genre."""
    return stats.tag_stats(read_titles(spark, data_dir))


def co_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-genre statistics over the titles tagged with the anchor genre."""
    return stats.compute_co_tag_stats(read_titles(spark, data_dir))


def union_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the genre, studio, producer and licensor statistics into one table."""
    catalog = read_titles(spark, data_dir)
    return stats.union_stats(
        {c: stats.tag_stats(catalog, c) for c in _LIST_COLUMNS}, "kind"
    )


def tag_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum title count and average views, used to normalize the composite score."""
    return tag_rankings.compute_tag_maxima(tag_stats(spark, data_dir))


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's composite score."""
    return tag_rankings.with_composite(tag_stats(spark, data_dir)).select(
        "tag", "composite"
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top titles report without publishing it."""
    return titles.top_titles(read_titles(spark, data_dir))


def top_tags_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by average score."""
    return tag_rankings.get_top_tags(tag_stats(spark, data_dir), "score")


def top_tags_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by title count."""
    return tag_rankings.get_top_tags(tag_stats(spark, data_dir), "count")


def top_tags_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by average views."""
    return tag_rankings.get_top_tags(tag_stats(spark, data_dir), "views")


def top_tags_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by composite score."""
    return tag_rankings.get_top_tags(tag_stats(spark, data_dir), "composite")


def top_co_tags_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor genre's top ten co-occurring genres by average score."""
    return tag_rankings.get_top_tags(filter_partner_tags(spark, data_dir), "score")


def top_co_tags_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor genre's top ten co-occurring genres by shared title count."""
    return tag_rankings.get_top_tags(filter_partner_tags(spark, data_dir), "count")


def top_co_tags_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor genre's top ten co-occurring genres by average views."""
    return tag_rankings.get_top_tags(filter_partner_tags(spark, data_dir), "views")


def top_co_tags_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor genre's top ten co-occurring genres by composite score."""
    return tag_rankings.get_top_tags(filter_partner_tags(spark, data_dir), "composite")
