"""Convert delivered CSV files to and from a table of ``(file_id, line_no, line_text)``.

For files on disk, ``file_id`` is the file's URI.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    format_string,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from showtally.session import fixed_file_splits
from showtally.sources.scratch import delete_staged, stage

_SPLIT_KEY = ["file_id", "split_start"]


class Delivery(NamedTuple):
    """The numbered ``lines`` of a set of files, plus a small table of their ``first_lines``."""

    lines: DataFrame
    first_lines: DataFrame


@contextmanager
def open_delivery(spark: SparkSession, path: str) -> Iterator[Delivery]:
    """Read a CSV file, or a folder recursively. The result is valid only inside the context.

    Large files are split across tasks. A lightweight first pass records the line count and first
    line of each split. Later scans offset each line's position by the line counts of the preceding
    splits, so lines are numbered without being copied or sorted.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    indexed_lines = with_split_metadata(text_df).withColumn(
        "counter", monotonically_increasing_id()
    )
    with fixed_file_splits(spark):
        splits = stage(describe_splits(indexed_lines))
        lines = indexed_lines.join(splits.drop("first_line"), _SPLIT_KEY, "left")
        first_splits = splits.filter("lines_before = 0")
        try:
            yield Delivery(
                lines.select("file_id", _line_number().alias("line_no"), "line_text"),
                first_splits.selectExpr(
                    "file_id", "1L AS line_no", "first_line AS line_text"
                ),
            )
        finally:
            delete_staged(splits)


def describe_splits(indexed_lines: DataFrame) -> DataFrame:
    """Compute ``first_line``, ``first_counter``, ``n_lines`` and ``lines_before`` per split."""
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    # collect_set makes Spark use object hash aggregation instead of sorting all the text.
    splits = indexed_lines.groupBy(*_SPLIT_KEY).agg(
        collect_set("split_start").alias("starts"),
        min_by("line_text", "counter").alias("first_line"),
        F.min("counter").alias("first_counter"),
        count("*").alias("n_lines"),
    )
    return splits.withColumn(
        "lines_before", F.sum("n_lines").over(cumulative_window) - col("n_lines")
    )


def _line_number() -> Column:
    line_in_split = col("counter") - col("first_counter") + 1
    error = raise_error(format_string("%s changed while it was being read", "file_id"))
    is_in_range = line_in_split.between(1, col("n_lines"))
    return when(is_in_range, col("lines_before") + line_in_split).otherwise(error)


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split start offset to each line of a batch or streaming text scan.

    The scan must use LF as its only line separator. A single trailing CR is stripped.
    """
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` as a sort key, for callers that need line order but not line numbers."""
    return lines.withColumn(
        "line_no", struct("split_start", monotonically_increasing_id())
    )


def write_delivery(
    lines: DataFrame,
    path: str,
    *,
    by: tuple[str, ...] = (),
    lines_per_file: int = 1_000_000,
) -> None:
    """Restore archived lines as CSV files in a new folder, partitioned by the ``by`` columns.

    Each file is written by a single task, so long files are split into parts that repeat the header.
    """
    headers = lines.groupBy("file_id").agg(
        F.min(struct("line_no", "line_text")).alias("header")
    )
    parts = lines.join(stage(headers), "file_id").withColumn(
        "part", expr(f"(line_no - header.line_no) DIV {lines_per_file}")
    )
    partition_cols = [*by, "file_id", "part"]
    part_headers = (
        parts.filter("part > 0").select(*partition_cols, "header.*").distinct()
    )
    (
        parts.select(*partition_cols, "line_no", "line_text")
        .union(part_headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(path, lineSep="\r\n")
    )
