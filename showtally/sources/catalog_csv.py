"""Lossless import and export of the catalog as quoted CSV files with its original headers."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    col,
    format_string,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from showtally.errors import RejectedInputError
from showtally.functions.numbers import id_or_null
from showtally.schema import CSV_HEADERS, REQUIRED_COLUMNS

# Embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalog_csv(
    titles: DataFrame, path: str, rows_per_file: int = 500_000
) -> None:
    """Write the catalog to a new folder. Empty strings and nulls both become empty fields.

    Multiline CSV files are not splittable, so the number of rows per file is capped.
    """
    renamed_df = titles.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values())
    writer = renamed_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, lineSep="\n", emptyValue="")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_catalog_csv` in a single pass, using the declared schema.

    Headers are validated during the scan. A mismatch fails the job with the file path and the
    missing columns. Use :func:`read_catalog_csv` for files with a different column layout.
    """
    schema = StructType([StructField(column, StringType()) for column in CSV_HEADERS])
    reader = spark.read.options(**_CSV_OPTIONS)
    raw_df = reader.csv(path, schema, header=False, multiLine=True, lineSep="\n")
    expected_header = lit(list(CSV_HEADERS.values()))
    fields = array(*CSV_HEADERS)
    error_message = format_string(
        "%s has an unexpected header; missing columns: [%s]",
        col("_metadata.file_path"),
        array_join(array_except(expected_header, fields), ", "),
    )
    is_data_row = (
        when(id_or_null("item_id").isNotNull(), True)
        .when(
            isnull("item_id")
            & ~arrays_overlap(fields, expected_header).eqNullSafe(True),
            True,
        )
        .when(fields == expected_header, False)
        .otherwise(raise_error(error_message))
    )
    return raw_df.filter(is_data_row).withColumn("item_id", id_or_null("item_id"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share one header, in any column order, without cleaning their text.

    Missing optional columns are filled with nulls, and repeated header rows are dropped. Raises
    :class:`RejectedInputError` if a file lacks a required column or the headers differ.
    """
    header_line = _read_common_header(spark, path)
    headers = _fields(header_line)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        StructType([StructField(header, StringType()) for header in headers]),
        multiLine=True,
        lineSep="\r\n" if header_line.endswith("\r") else "\n",
    )
    select_exprs = (
        f"`{header}` AS {column}" if header in headers else f"string(NULL) AS {column}"
        for column, header in CSV_HEADERS.items()
    )
    records = raw_df.selectExpr(*select_exprs).filter(
        ~col("item_id").eqNullSafe(CSV_HEADERS["item_id"])
    )
    return records.withColumn("item_id", id_or_null("item_id"))


def _read_common_header(spark: SparkSession, path: str) -> str:
    lines = spark.read.text(path, lineSep="\n").filter("_metadata.file_block_start = 0")
    first_lines = (
        lines.select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("line"))
    )
    # More than one distinct header is already an error, so a small sample is enough to report it.
    headers = (
        first_lines.groupBy("line").agg(F.min("file_path").alias("file")).take(100)
    )
    for line, file in headers:
        missing = [
            CSV_HEADERS[c]
            for c in REQUIRED_COLUMNS
            if CSV_HEADERS[c] not in _fields(line)
        ]
        if missing:
            raise RejectedInputError(
                f"{file} lacks required columns: {', '.join(missing)}"
            )
    if len(headers) > 1:
        raise RejectedInputError(
            f"headers differ between {headers[0].file} and {headers[1].file}"
        )
    return headers[0].line if headers else ",".join(CSV_HEADERS.values())


def _fields(header_line: str) -> list[str]:
    return next(csv.reader([header_line]), [])
