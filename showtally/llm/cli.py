"""Command-line interface for the corpus jobs: ``python -m showtally.llm --help``."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from showtally.llm.jobs import JOBS
from showtally.session import build_session
from showtally.sources.folders import Folder
from showtally.sources.published import PublishedTable, publish_all


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, publish its tables and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job, source, output, master = map(
        options.pop, ("job", "source", "output", "master")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    try:
        tables = publish_all(job(_read(spark, source), **options), output)
    except (FileNotFoundError, AnalysisException) as error:
        print(f"showtally.llm: {error}", file=sys.stderr)
        return 1
    for name, table in tables.items():
        print(f"{table.count()} rows in {output}/{name}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="showtally.llm", description="Prepare a text corpus."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="Parquet files, or a table that another job published"
        )
        subparser.add_argument("output", help="the folder to publish under")
        for param in list(inspect.signature(job).parameters.values())[1:]:
            is_scalar = param.annotation in (int, float, str)
            is_required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=param.annotation if is_scalar else json.loads,
                metavar=None if is_scalar else "JSON",
                required=is_required,
                default=argparse.SUPPRESS,
                help="required" if is_required else f"default: {param.default!r}",
            )
    return parser


def _read(spark: SparkSession, path: str) -> DataFrame:
    table = PublishedTable(Folder(spark, path))
    return table.read() if table.versions else spark.read.parquet(path)
