"""Streaming jobs that consume members' watch list change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from showtally.functions.dates import utc_date
from showtally.functions.numbers import row_sum
from showtally.operators import lists
from showtally.operators.genres import collect_title_tags
from showtally.operators.lists import ENTRY_KEY, EVENT_ORDER
from showtally.operators.titles import with_median
from showtally.schema import LIST_EVENTS, VOTES
from showtally.sources.scratch import stage
from showtally.streaming.current import RetractionJob
from showtally.streaming.job import SummaryJob


class TitleMedians(RetractionJob):
    """Maintains each title's median and drop-adjusted score over the current list entries."""

    schema = LIST_EVENTS
    columns = (*ENTRY_KEY, *EVENT_ORDER, "status", "vote")
    table_name = "entries"
    row_key = ENTRY_KEY
    order = EVENT_ORDER
    name = "title_medians"
    keys = ("item_id",)
    count_column = "n_entries"

    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.select(*ENTRY_KEY, "status", "vote")

    def totals(self, df: DataFrame) -> DataFrame:
        return lists.aggregate_entry_totals(df)

    def report(self, totals: DataFrame) -> DataFrame:
        metrics = with_median(totals).withColumn("n_votes", row_sum(VOTES))
        return metrics.select(
            "item_id", "n_entries", "n_votes", "median_index", "adjusted_score"
        )


class DailyGenreActivity(SummaryJob):
    """Maintains daily event, completion and drop counts and the mean vote for each genre.

    A late event updates the totals for its event date. Spark's state store retains every event ID,
    so redelivered events are deduplicated no matter how late they arrive.
    """

    schema = LIST_EVENTS
    columns = ("event_id", "changed_at", "item_id", "status", "vote")
    stateful = True
    name = "daily_genre_activity"
    keys = ("activity_date", "tag")
    count_column = "n_events"

    def __init__(self, spark: SparkSession, output: str, titles: DataFrame):
        super().__init__(spark, output)
        self._tags = stage(collect_title_tags(titles))

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return super().source(reader, inbox).dropDuplicates(["event_id"])

    def differences(self, batch_df: DataFrame, version: int) -> list[DataFrame]:
        events = batch_df.withColumn("activity_date", utc_date("changed_at"))
        return [lists.aggregate_activity_totals(events, self._tags)]

    def report(self, totals: DataFrame) -> DataFrame:
        return lists.build_activity_report(totals)
