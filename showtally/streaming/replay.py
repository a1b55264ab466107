"""Replay an archived table through a streaming job in batches, to backfill or audit its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    pmod,
    struct,
    unix_seconds,
    width_bucket,
    xxhash64,
)

from showtally.sources.delivered_files import write_delivery
from showtally.sources.scratch import create_scratch_folder
from showtally.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_feed(
    job: StreamJob, feed: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a feed in ``received_at`` order, split into equal time intervals."""
    arrival_time = unix_seconds("received_at")
    bounds = feed.agg(
        struct(F.min(arrival_time).alias("first"), F.max(arrival_time).alias("last"))
    ).scalar()
    batch_id = width_bucket(
        arrival_time, bounds["first"], bounds["last"] + 1, num_batches
    )
    return _replay_batches(
        job, feed.select(*job.columns, batch_id.alias("batch")), _write_parquet
    )


def replay_titles(
    job: StreamJob, titles: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay catalog rows, batched by a hash of ``item_id`` since they have no arrival order."""
    batch_id = _hash_bucket("item_id", num_batches)
    return _replay_batches(
        job, titles.select(*job.columns, batch_id.alias("batch")), _write_parquet
    )


def replay_catalog_lines(
    job: StreamJob, lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived lines as their original CSV files."""
    batched_lines = lines.withColumn("batch", _hash_bucket("file_id", num_batches))
    return _replay_batches(job, batched_lines, partial(write_delivery, by=("batch",)))


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("batch").parquet(path)


def _replay_batches(
    job: StreamJob, rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
) -> DataFrame:
    """Write all batches in one pass, then move them into the job's input folder one at a time."""
    scratch_folder = create_scratch_folder(rows.sparkSession, "replay")
    pending_folder = scratch_folder.child("waiting")
    inbox = scratch_folder.child("inbox").create()
    write_fn(rows, pending_folder.path)
    batch_folders = sorted(
        pending_folder.children(),
        key=lambda folder: int(folder.name.removeprefix("batch=")),
    )
    if not batch_folders:
        job.catch_up(inbox.path)
        return job.result()
    query = job.start(inbox.path, every="0 seconds")
    try:
        for folder in batch_folders:
            folder.move_to(inbox.child(folder.name))
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
