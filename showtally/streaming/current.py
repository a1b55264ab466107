"""Streaming upsert jobs for change feeds, where a newer row replaces earlier rows with its key.

Spark's state store retains the latest row for every key, including tombstones, and each batch
contains that row for every affected key. A stale row therefore cannot overwrite newer data or
restore a deleted key, and with no watermark, late data is never dropped. The current rows are
published as a Parquet table after each batch. It is bucketed by key, so only the batch is shuffled.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from showtally.operators.totals import negated
from showtally.operators.versions import get_latest_rows
from showtally.sources.published import BucketedTable
from showtally.streaming.job import INITIAL_VERSION, StreamJob, SummaryJob


class UpsertJob(StreamJob):
    """Maintains the table ``table_name`` with the latest row per ``row_key``, by ``order``."""

    table_name: str
    row_key: tuple[str, ...]
    order: tuple[str, ...]
    output_mode = "update"
    stateful = True

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = BucketedTable(self.output.child(self.table_name), self.row_key)

    @abstractmethod
    def table_rows(self, latest_df: DataFrame) -> DataFrame:
        """Return the rows to upsert. Input keys omitted from the result are deleted."""

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        changes = super().source(reader, inbox).dropna(subset=list(self.row_key))
        return get_latest_rows(changes, self.row_key, self.order)

    def has_reached(self, version: int) -> bool:
        return self._table.has_reached(version)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self._table.has_reached(version):
            upserts = self._table.by_bucket(self.table_rows(batch_df))
            self._table.replace(
                upserts.unionByName(self._stored(batch_df, "left_anti")), version
            )

    def result(self) -> DataFrame:
        return self._table.read()

    def _start_from(self, initial_df: DataFrame) -> None:
        """Seed the table with its initial rows, unless it already exists."""
        if not self._table.versions:
            self._table.write(self._table.by_bucket(initial_df), INITIAL_VERSION)

    def _stored(self, batch_df: DataFrame, how: str) -> DataFrame:
        if not self._table.versions:
            return self.table_rows(batch_df).limit(0)
        return self._table.matched(batch_df, how)


class RetractionJob(SummaryJob, UpsertJob):
    """An upsert job that also maintains a report, retracting the contributions of replaced rows."""

    @abstractmethod
    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate table rows into totals that can be retracted exactly."""

    def differences(self, batch_df: DataFrame, version: int) -> list[DataFrame]:
        retracted_totals = self.totals(self._stored(batch_df, "left_semi"))
        return [
            self.totals(self.table_rows(batch_df)),
            negated(self.keys, retracted_totals),
        ]

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Update the totals first, while the table still contains the rows to retract.
        SummaryJob.apply(self, batch_df, version)
        UpsertJob.apply(self, batch_df, version)
