"""Streaming jobs that consume append-only catalog rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from showtally.operators import delivery, summaries, tag_rankings, tag_stats
from showtally.operators.ranking import DEFAULT_TOP_K
from showtally.schema import GENRE_COLUMNS, TITLES
from showtally.sources.delivered_files import with_split_metadata, with_line_order
from showtally.sources.published import PublishedTable
from showtally.streaming.job import StreamJob, SummaryJob


class CsvSourceScores(SummaryJob):
    """Maintains the report of scores by source from CSV files arriving in the input folder.

    Each file is parsed using its own header. Unparseable files are listed in ``rejected_files``.
    """

    name = "sources"
    keys = ("source",)
    count_column = "n_scored"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._headers = PublishedTable(self.output.child("batch_headers"))
        self._rejected = PublishedTable(self.output.child("rejected_files"))

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return with_split_metadata(reader.text(inbox, lineSep="\n"))

    def differences(self, batch_df: DataFrame, version: int) -> list[DataFrame]:
        if not self._headers.has_reached(version):
            self._headers.replace(
                delivery.parse_file_headers(with_line_order(batch_df)), version
            )
        headers = self._headers.read()
        self._note_rejected(delivery.rejected_files(headers), version)
        return [
            summaries.aggregate_source_totals(
                delivery.parse_catalog_rows(batch_df, headers)
            )
        ]

    def report(self, totals: DataFrame) -> DataFrame:
        return summaries.build_source_report(totals)

    def _note_rejected(self, rejected_df: DataFrame, version: int) -> None:
        if not self._rejected.versions:
            self._rejected.write(rejected_df, version)
        elif not self._rejected.has_reached(version) and not rejected_df.isEmpty():
            self._rejected.replace(self._rejected.read().union(rejected_df), version)


class GenreLeaderboard(StreamJob):
    """Maintains the ``leaderboard`` table of the top ``k`` genres by composite score.

    There are no retractions, so Spark's state store holds the totals, one row per tag. Every batch
    commits every state partition, so the partition count is sized for the tags, not the catalog.
    """

    schema = TITLES
    columns = GENRE_COLUMNS
    output_mode = "complete"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int = DEFAULT_TOP_K,
        state_partitions: int = 8,
    ):
        super().__init__(spark.newSession(), output)
        self.spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
        self.k = k
        self._leaderboard = PublishedTable(self.output.child("leaderboard"))

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        return tag_stats.tag_stats(super().source(reader, inbox))

    def has_reached(self, version: int) -> bool:
        return self._leaderboard.has_reached(version)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self.has_reached(version):
            self._leaderboard.replace(
                tag_rankings.get_top_tags(batch_df, "composite", self.k), version
            )

    def result(self) -> DataFrame:
        return self._leaderboard.read()
