"""Queries that replay a stored table through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from showtally.sources.scratch import create_scratch_folder
from showtally.sources.tables import (
    read_catalog_lines,
    read_list_events,
    read_title_updates,
    read_titles,
)
from showtally.streaming import activity, captures, deliveries
from showtally.streaming.replay import replay_catalog_lines, replay_feed, replay_titles


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all title updates into the catalog in micro-batches and return the result."""
    job = captures.CatalogUpsert(
        spark, _create_temp_output(spark), read_titles(spark, data_dir)
    )
    return replay_feed(job, read_title_updates(spark, data_dir))


def genre_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update genre statistics as titles are added, rescored, retagged and removed."""
    job = captures.GenreStatsRefresh(
        spark, _create_temp_output(spark), read_titles(spark, data_dir)
    )
    return replay_feed(job, read_title_updates(spark, data_dir))


def stream_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score, median and drop-adjusted score per title in the update feed."""
    job = captures.CurrentTitles(spark, _create_temp_output(spark))
    return replay_feed(job, read_title_updates(spark, data_dir))


def stream_episode_bucket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the average score per episode bucket as titles change or are removed."""
    job = captures.EpisodeBucketScores(spark, _create_temp_output(spark))
    return replay_feed(job, read_title_updates(spark, data_dir))


def stream_csv_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the average score per source material as CSV files land in a directory."""
    job = deliveries.CsvSourceScores(spark, _create_temp_output(spark))
    return replay_catalog_lines(job, read_catalog_lines(spark, data_dir))


def stream_genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten genres by composite score as catalog rows arrive."""
    job = deliveries.GenreLeaderboard(spark, _create_temp_output(spark))
    return replay_titles(job, read_titles(spark, data_dir))


def stream_title_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each title's median and drop-adjusted score as members edit their lists."""
    job = activity.TitleMedians(spark, _create_temp_output(spark))
    return replay_feed(job, read_list_events(spark, data_dir))


def stream_daily_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily list activity per genre, updating the results as late events arrive."""
    job = activity.DailyGenreActivity(
        spark, _create_temp_output(spark), read_titles(spark, data_dir)
    )
    return replay_feed(job, read_list_events(spark, data_dir))


def _create_temp_output(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream").path
