"""Queries on CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs.load import load_lines
from showtally.jobs.reports import digest, malformed_rows, publish_reports
from showtally.operators import delivery
from showtally.schema import REQUIRED_COLUMNS
from showtally.sources.catalog_csv import read_exported_csv, write_catalog_csv
from showtally.sources.scratch import create_scratch_folder, stage
from showtally.sources.tables import read_catalog_lines, read_titles


def catalog_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the archived delivery, publish all eleven reports, and return them in one table.

    See :func:`showtally.jobs.reports.load_and_publish_reports` for CSV files on disk.
    """
    lines = read_catalog_lines(spark, data_dir)
    catalog = load_lines(lines, output, strict=strict, bad_rows=malformed_rows)
    return digest(publish_reports(catalog, output, strict=strict))


def catalog_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the archived delivery as one catalog table, and return its required columns.

    See :func:`showtally.jobs.load.load_files` for CSV files on disk.
    """
    catalog = load_lines(read_catalog_lines(spark, data_dir), output, strict=strict)
    return catalog.select("file_id", "line_no", *REQUIRED_COLUMNS)


def csv_header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map expected columns to their positions in each file, to help diagnose rejected files."""
    return delivery.map_headers_to_columns(
        delivery.parse_file_headers(read_catalog_lines(spark, data_dir))
    )


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by category for reconciliation."""
    lines = read_catalog_lines(spark, data_dir)
    return delivery.audit_lines(lines, stage(delivery.parse_file_headers(lines)))


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to quoted CSV files and read it back."""
    path = create_scratch_folder(spark, "export").child("catalog").path
    write_catalog_csv(read_titles(spark, data_dir), path)
    return read_exported_csv(spark, path)
