"""Load a batch of CSV files into the catalog table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs.rejects import publish_with_rejects
from showtally.operators import delivery
from showtally.sources.catalog_csv import read_catalog_csv
from showtally.sources.delivered_files import open_delivery
from showtally.sources.scratch import stage

RowCheck = Callable[[DataFrame], DataFrame]


def load_files(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    verbatim: bool = False,
    bad_rows: RowCheck | None = None,
) -> DataFrame:
    """Load a CSV file or a directory of CSV files, as described in :func:`load_lines`.

    With ``verbatim``, text is not normalized and values may span lines, but all files must have
    the same header.
    """
    if verbatim:
        return _publish(read_catalog_csv(spark, source), {}, output, strict, bad_rows)
    with open_delivery(spark, source) as files:
        headers = delivery.parse_file_headers(files.first_lines)
        return _publish(*_parse(files.lines, headers), output, strict, bad_rows)


def load_lines(
    lines: DataFrame,
    output: str | None,
    *,
    strict: bool = False,
    bad_rows: RowCheck | None = None,
) -> DataFrame:
    """Parse CSV lines, publish them as the ``catalog`` table under ``output`` and return it.

    Invalid input is quarantined in the ``rejected_files`` and ``unreadable_lines`` tables.
    Strict mode fails if either is non-empty or if ``bad_rows`` returns any rows for the new
    catalog, leaving the previously published catalog unchanged.
    """
    return _publish(
        *_parse(lines, delivery.parse_file_headers(lines)), output, strict, bad_rows
    )


def _parse(
    lines: DataFrame, headers: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the parsed catalog rows and the reject tables keyed by name."""
    headers = stage(headers)
    rejects = {
        "rejected_files": delivery.rejected_files(headers),
        "unreadable_lines": delivery.unreadable_lines(lines),
    }
    return delivery.parse_catalog_rows(lines, headers), rejects


def _publish(
    catalog: DataFrame,
    rejects: dict[str, DataFrame],
    output: str | None,
    strict: bool,
    bad_rows: RowCheck | None,
) -> DataFrame:
    if strict and bad_rows:
        rejects = rejects | {"rejected_rows": bad_rows(catalog)}
    return publish_with_rejects({"catalog": catalog}, rejects, output, strict=strict)[
        "catalog"
    ]
