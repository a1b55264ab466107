"""Find superseded table versions that are no longer read.

Jobs never delete the output of earlier runs. This module lists the versions eligible for cleanup.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from showtally.sources.folders import Folder
from showtally.sources.published import PublishedTable
from showtally.streaming.job import CHECKPOINT


def find_superseded_versions(spark: SparkSession, output: str) -> list[str]:
    """Return the directories under ``output`` that a newer complete version has superseded."""
    return sorted(
        folder.path for folder in _iter_superseded_folders(Folder(spark, output))
    )


def _iter_superseded_folders(parent: Folder) -> Iterator[Folder]:
    for folder in parent.children():
        table = PublishedTable(folder)
        if table.versions:
            yield from table.folders_before(table.versions[-1])
        elif folder.name != CHECKPOINT:
            yield from _iter_superseded_folders(folder)
