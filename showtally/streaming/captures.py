"""Streaming jobs on title captures: full snapshots that each replace a title's earlier state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showtally.functions.means import score_contributions, score_totals
from showtally.functions.numbers import lenient_double
from showtally.operators import summaries, tag_stats
from showtally.operators.titles import rated, with_metrics
from showtally.operators.totals import sum_by_key
from showtally.operators.updates import UPDATE_ORDER
from showtally.schema import (
    COUNTERS,
    GENRE_COLUMNS,
    REPORT_COLUMNS,
    TITLE_UPDATES,
    VOTES,
)
from showtally.streaming.current import RetractionJob, UpsertJob
from showtally.streaming.job import INITIAL_VERSION

_CAPTURE_COLUMNS = ("item_id", *UPDATE_ORDER, "removed")


class _CaptureJob(UpsertJob):
    schema = TITLE_UPDATES
    row_key = ("item_id",)
    order = UPDATE_ORDER


class CatalogUpsert(_CaptureJob):
    """Upserts captures into the catalog. ``titles`` seeds the table on the first run only.

    Titles that were never captured keep their original rows, with a null ``update_id``.
    """

    columns = (*_CAPTURE_COLUMNS, *REPORT_COLUMNS)
    table_name = "catalog"

    def __init__(self, spark: SparkSession, output: str, titles: DataFrame):
        super().__init__(spark, output)
        self._start_from(
            titles.selectExpr("item_id", "bigint(NULL) AS update_id", *REPORT_COLUMNS)
        )

    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        return _filter_not_removed(latest_df).select(
            "item_id", "update_id", *REPORT_COLUMNS
        )


class CurrentTitles(_CaptureJob):
    """Maintains each captured title's current score, median and drop-adjusted score."""

    columns = (*_CAPTURE_COLUMNS, "name", "score", *COUNTERS, *VOTES)
    table_name = "current_titles"

    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        return with_metrics(_filter_not_removed(latest_df)).select(
            "item_id",
            "update_id",
            "captured_at",
            "name",
            "score",
            "median_index",
            "adjusted_score",
        )


class EpisodeBucketScores(RetractionJob, _CaptureJob):
    """Maintains the report of scores by episode count bucket for the captured titles."""

    columns = (*_CAPTURE_COLUMNS, "score", "episodes")
    table_name = "titles"
    name = "episode_buckets"
    keys = ("bucket", "odd_score")
    count_column = "n_scored"

    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        return _filter_not_removed(latest_df).select("item_id", "score", "episodes")

    def totals(self, df: DataFrame) -> DataFrame:
        scored_df = summaries.with_bucket(rated(_with_inexact_score(df)))
        return scored_df.groupBy(*self.keys).agg(*score_totals()).drop("score_rest")

    def report(self, totals: DataFrame) -> DataFrame:
        return summaries.build_bucket_report(_sum_inexact_scores(totals, "bucket"))


class GenreStatsRefresh(RetractionJob, _CaptureJob):
    """Maintains the genre summary for the full catalog, seeded from ``titles``."""

    columns = (*_CAPTURE_COLUMNS, *GENRE_COLUMNS)
    table_name = "titles"
    name = "genre_stats"
    keys = ("tag", "odd_score")
    count_column = "n_items"

    def __init__(self, spark: SparkSession, output: str, titles: DataFrame):
        super().__init__(spark, output)
        self._start_from(titles.select("item_id", *GENRE_COLUMNS))
        if not self._totals.versions:
            self._add([self.totals(self._table.read())], INITIAL_VERSION)
        self._publish(INITIAL_VERSION)

    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        return _filter_not_removed(latest_df).select("item_id", *GENRE_COLUMNS)

    def totals(self, df: DataFrame) -> DataFrame:
        return tag_stats.aggregate_tag_totals(
            _with_inexact_score(df), by=["odd_score"]
        ).drop("score_rest")

    def report(self, totals: DataFrame) -> DataFrame:
        return tag_stats.build_tag_report(_sum_inexact_scores(totals, "tag"))


def _filter_not_removed(captures: DataFrame) -> DataFrame:
    return captures.filter("NOT removed")


def _with_inexact_score(titles: DataFrame) -> DataFrame:
    """Add ``odd_score``: the score if it cannot be retracted exactly from a sum, otherwise 0.

    These scores are counted per distinct value instead of summed.
    """
    parsed_df = titles.withColumn("odd_score", lenient_double("score"))
    return parsed_df.withColumn(
        "odd_score", score_contributions("odd_score")["score_rest"]
    )


def _sum_inexact_scores(totals: DataFrame, key: str) -> DataFrame:
    weighted_totals = totals.withColumn(
        "score_rest", col("odd_score") * col("n_scored")
    )
    return sum_by_key([key], weighted_totals.drop("odd_score"))
