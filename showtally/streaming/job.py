"""Base classes for streaming jobs with a file source, a checkpoint and exactly-once batches.

Spark's checkpoint records which files belong to each batch, and Spark replays a batch if the job
stopped before committing it. Batch ``n`` writes version ``n + 1`` of the job's tables and skips
tables that already have that version, so reprocessing a batch is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from showtally.operators.totals import sum_by_key
from showtally.sources.folders import Folder
from showtally.sources.published import PublishedTable
from showtally.sources.scratch import delete_staged, stage

# The version of a table before the first batch.
INITIAL_VERSION = 0

CHECKPOINT = "checkpoint"

# By default Spark ignores files last modified over a week before the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """A job that processes files arriving in a folder and maintains its tables under ``output``."""

    schema: StructType
    # The columns to read. Spark cannot push column pruning from foreachBatch down to the scan.
    columns: tuple[str, ...]
    output_mode = "append"
    # Whether the source uses Spark's state store.
    stateful = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = Folder(spark, output)

    def source(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Build the input stream for :meth:`apply`, by default reading Parquet with ``schema``."""
        return reader.schema(self.schema).parquet(inbox).select(*self.columns)

    @abstractmethod
    def has_reached(self, version: int) -> bool:
        """Return whether all of the job's tables are at ``version`` or later."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply a batch, updating all of the job's tables to ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        inbox: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. Without ``every``, it processes available files and stops."""
        # Without the checkpoint, batch IDs would restart at 0 and be skipped as already applied.
        if self.has_reached(INITIAL_VERSION + 1) and not self.output.holds(CHECKPOINT):
            raise FileNotFoundError(
                f"{self.output.path} has lost its checkpoint; use a new folder"
            )
        rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._stream(inbox, **rate_limit)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.child(CHECKPOINT).path)
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox: str, *, files_per_batch: int | None = None) -> None:
        """Process all available files. Afterwards :meth:`result` can be read."""
        self.start(inbox, files_per_batch=files_per_batch).awaitTermination()
        if not self.has_reached(INITIAL_VERSION):
            self.apply(
                self.spark.createDataFrame([], self._stream(inbox).schema),
                INITIAL_VERSION,
            )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consuming a batch commits its state, so even a replayed batch is consumed exactly once.
        input_df = stage(batch_df) if self.stateful else batch_df
        self.apply(input_df, batch_id + 1)
        if self.stateful:
            delete_staged(input_df)

    def _stream(self, inbox: str, **options: int) -> DataFrame:
        return self.source(
            self.spark.readStream.options(**_FILE_SOURCE_OPTIONS, **options), inbox
        )


class SummaryJob(StreamJob):
    """A job that maintains running totals per ``keys`` and republishes the report ``name``."""

    name: str
    keys: tuple[str, ...]
    # A key is dropped from the totals when this count reaches 0.
    count_column: str

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._totals = PublishedTable(self.output.child("totals"))
        self._report = PublishedTable(self.output.child(self.name))

    @abstractmethod
    def differences(self, batch_df: DataFrame, version: int) -> list[DataFrame]:
        """Return a batch's deltas to the totals. Negative deltas retract earlier contributions."""

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Build the report from the running totals."""

    def has_reached(self, version: int) -> bool:
        return self._report.has_reached(version)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self._totals.has_reached(version):
            self._add(self.differences(batch_df, version), version)
        self._publish(version)

    def result(self) -> DataFrame:
        return self._report.read()

    def _add(self, deltas: list[DataFrame], version: int) -> None:
        previous_totals = [self._totals.read()] if self._totals.versions else []
        totals = sum_by_key(self.keys, *previous_totals, *deltas)
        self._totals.replace(totals.filter(col(self.count_column) > 0), version)

    def _publish(self, version: int) -> None:
        if not self.has_reached(version):
            self._report.replace(self.report(self._totals.read()), version)
