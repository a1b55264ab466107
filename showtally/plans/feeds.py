"""Batch queries on the title update and list event feeds."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import co_listing, lists, updates
from showtally.sources.published import publish
from showtally.sources.tables import read_list_events, read_title_updates, read_titles


def title_score_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each title's score history as validity periods."""
    history = updates.score_history(read_title_updates(spark, data_dir))
    return publish(history, output, "score_history")


def weekly_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles as of the end of each week."""
    titles = read_titles(spark, data_dir)
    captures = read_title_updates(spark, data_dir)
    return updates.get_weekly_top_titles(titles, captures)


def catalog_figures_from_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish counters, votes and mean scores aggregated from members' list events."""
    metrics = lists.catalog_figures(read_list_events(spark, data_dir))
    return publish(metrics, output, "catalog_figures")


def list_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of each list status transition."""
    return lists.status_transitions(read_list_events(spark, data_dir))


def drop_off_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of viewing progress for dropped titles, by episode count bucket."""
    return lists.compute_drop_off_points(
        read_list_events(spark, data_dir), read_titles(spark, data_dir)
    )


def title_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a title's list activity was at least five times its baseline."""
    return lists.detect_activity_spikes(read_list_events(spark, data_dir))


def co_completed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return the ten other titles most often completed by the same members."""
    return co_listing.find_co_completed_titles(read_list_events(spark, data_dir))
