"""Command-line interface. See ``python -m showtally --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from showtally.errors import RejectedInputError
from showtally.jobs.housekeeping import find_superseded_versions
from showtally.jobs.load import load_files
from showtally.jobs.reports import load_and_publish_reports
from showtally.operators.ranking import DEFAULT_TOP_K
from showtally.operators.tag_stats import DEFAULT_ANCHOR_GENRE
from showtally.plans.listing import discover_queries
from showtally.session import build_session
from showtally.sources.published import publish, read_published
from showtally.sources.tables import read_titles
from showtally.streaming import activity, captures, deliveries

STREAM_JOBS = {
    "catalog": captures.CatalogUpsert,
    "current-titles": captures.CurrentTitles,
    "episode-buckets": captures.EpisodeBucketScores,
    "genre-stats": captures.GenreStatsRefresh,
    "sources": deliveries.CsvSourceScores,
    "leaderboard": deliveries.GenreLeaderboard,
    "title-medians": activity.TitleMedians,
    "genre-activity": activity.DailyGenreActivity,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("showtally").setLevel(logging.INFO)
    try:
        options.command(options)
    except (RejectedInputError, FileNotFoundError, AnalysisException) as error:
        print(f"showtally: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="showtally", description="Reports on a catalog of shows."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print per table")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    reports_parser = add_command("reports", _run_reports)
    load_parser = add_command("load", _run_load)
    for csv_parser in (reports_parser, load_parser):
        csv_parser.add_argument("source", help="a CSV file or a folder of them")
        csv_parser.add_argument("output", help="the folder to publish under")
        csv_parser.add_argument(
            "--strict", action="store_true", help="fail on any rejected input"
        )
        csv_parser.add_argument(
            "--verbatim", action="store_true", help="do not normalize text"
        )
    reports_parser.add_argument(
        "--anchor",
        default=DEFAULT_ANCHOR_GENRE,
        help="the genre whose partners are ranked",
    )
    reports_parser.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="places per ranking"
    )

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder of the stored tables")
    query_parser.add_argument("--output", help="the folder to publish under")
    query_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected input"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which new files land")
    stream_parser.add_argument(
        "output", help="the folder for this job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--data-dir", help="the folder of the stored titles, if the job needs them"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    show_parser = add_command("show", _show_table)
    show_parser.add_argument("output", help="the folder that was published under")
    show_parser.add_argument("table")

    add_command("superseded", _list_superseded_versions).add_argument(
        "output", help="the folder to look through"
    )
    return parser


def _run_reports(options: argparse.Namespace) -> None:
    """Load CSV files and publish the eleven standard reports."""
    reports = load_and_publish_reports(
        _get_or_create_session(options),
        options.source,
        options.output,
        strict=options.strict,
        verbatim=options.verbatim,
        anchor=options.anchor,
        k=options.top,
    )
    for name, report in reports.items():
        _print_table(name, report.orderBy(*report.columns[:2]), options)


def _run_load(options: argparse.Namespace) -> None:
    """Load CSV files into the catalog table."""
    catalog = load_files(
        _get_or_create_session(options),
        options.source,
        options.output,
        strict=options.strict,
        verbatim=options.verbatim,
    )
    print(f"{catalog.count()} rows in {options.output}/catalog")


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on the stored tables."""
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.strict and "strict" not in query_params:
        sys.exit(f"showtally: {options.name} has no strict mode")
    kwargs = {
        name: getattr(options, name)
        for name in ("output", "strict")
        if name in query_params
    }
    result = query(_get_or_create_session(options), options.data_dir, **kwargs)
    if options.output:
        result = publish(result, f"{options.output}/queries", options.name)
    _print_table(options.name, result, options)


def _stream(options: argparse.Namespace) -> None:
    """Process the files in a folder, resuming from the last checkpoint."""
    job_class = STREAM_JOBS[options.job]
    needs_titles = "titles" in inspect.signature(job_class).parameters
    if needs_titles and not options.data_dir:
        sys.exit(f"showtally: {options.job} needs --data-dir")
    spark = _get_or_create_session(options)
    kwargs = {"titles": read_titles(spark, options.data_dir)} if needs_titles else {}
    job = job_class(spark, options.output, **kwargs)
    if options.every:
        job.start(
            options.inbox, every=options.every, files_per_batch=options.files_per_batch
        ).awaitTermination()
    else:
        job.catch_up(options.inbox, files_per_batch=options.files_per_batch)
        _print_table(options.job, job.result(), options)


def _show_table(options: argparse.Namespace) -> None:
    """Print a published table."""
    _print_table(
        options.table,
        read_published(_get_or_create_session(options), options.output, options.table),
        options,
    )


def _list_superseded_versions(options: argparse.Namespace) -> None:
    """List the table versions that have been replaced and may be removed."""
    for path in find_superseded_versions(
        _get_or_create_session(options), options.output
    ):
        print(path)


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _print_table(title: str, df: DataFrame, options: argparse.Namespace) -> None:
    print(title)
    df.show(options.rows, truncate=60)
