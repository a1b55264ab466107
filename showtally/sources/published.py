"""Versioned result tables that are replaced atomically.

Overwriting a Parquet folder deletes it first, so an interrupted write loses the table. Instead,
each write goes to a new version folder, ``<table>/v00000002-<id>``, and readers use the highest
version that Spark has committed. Partial writes are never visible, and a streaming job can use the
version number to check whether a batch has already been applied.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showtally.session import run_concurrently, get_shuffle_partitions
from showtally.sources.folders import Folder, OwnFolder
from showtally.sources.scratch import create_scratch_folder

_VERSION_FOLDER = re.compile(r"v([0-9]+)(?:x(?P<buckets>[0-9]+))?-[0-9a-f]+")
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class PublishedTable:
    """A versioned Parquet table. Concurrent writers are not supported."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._schema: StructType | None = None
        self._written: dict[int, OwnFolder] = {}
        self._versions = {
            int(match[1]): child
            for child in folder.children()
            if (match := _VERSION_FOLDER.fullmatch(child.name))
            and child.holds(_SUCCESS_MARKER)
        }

    @property
    def versions(self) -> list[int]:
        """The committed version numbers, oldest first."""
        return sorted(self._versions)

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        return any(committed >= version for committed in self._versions)

    def folders_before(self, version: int) -> list[Folder]:
        """Return the folders of committed versions older than ``version``."""
        return [
            folder
            for committed, folder in self._versions.items()
            if committed < version
        ]

    def read(self, *versions: int) -> DataFrame:
        """Read the latest version, or the union of the given versions."""
        if not self._versions:
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        paths = [
            self._versions[version].path for version in versions or self.versions[-1:]
        ]
        reader = self.folder.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)

    def write(self, frame: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version, by default the next one, and return a DataFrame that reads it."""
        if version is None:
            version = max(self._versions, default=0) + 1
        self._versions[version] = self._written[version] = self._store(
            frame, f"v{version:08d}"
        )
        self._schema = frame.schema
        return self.read(version)

    def replace(self, frame: DataFrame, version: int) -> DataFrame:
        """Call :meth:`write`, then delete older versions written by this instance.

        The previous version is retained for active readers.
        """
        previous_version = max(self._versions, default=version)
        written_df = self.write(frame, version)
        self.discard_own_versions(before=previous_version)
        return written_df

    def discard_own_versions(self, before: int) -> None:
        """Delete older versions written by this instance. Versions from earlier runs are kept."""
        for version in [version for version in self._written if version < before]:
            del self._versions[version]
            self._written.pop(version).remove()

    def _store(self, frame: DataFrame, prefix: str) -> OwnFolder:
        target = self.folder.new_child(prefix)
        frame.write.option(_SUCCESS_MARKER_CONF, "true").parquet(target.path)
        return target


class BucketedTable(PublishedTable):
    """A published table bucketed by ``key``, so joins on that key do not shuffle it.

    The bucket count is the number of shuffle partitions at the first write, and is stored in the
    folder name, as in ``v00000002x200-<id>``. Other readers see plain Parquet.
    """

    def __init__(self, folder: Folder, key: Sequence[str]):
        # Spark would resolve a relative table location against its warehouse directory.
        super().__init__(folder.qualified())
        self._key = list(key)
        self._buckets = self._stored_buckets() or get_shuffle_partitions(folder.spark)

    def by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing, so each task writes a single file."""
        return df.repartition(self._buckets, *self._key)

    def matched(self, df: DataFrame, how: str) -> DataFrame:
        """Semi or anti join the latest version with the keys of ``df``, shuffling only the keys."""
        keys_df = self.by_bucket(df.select(*self._key)).hint("merge")
        return self._read_buckets().join(keys_df, self._key, how)

    def _read_buckets(self) -> DataFrame:
        unbucketed_df = self.read()
        spark = self.folder.spark
        if not self._stored_buckets():
            return self.by_bucket(unbucketed_df)
        key_sql = ", ".join(f"`{column}`" for column in self._key)
        location = re.sub(r"(['\\])", r"\\\1", self._versions[self.versions[-1]].path)
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({unbucketed_df.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({key_sql}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)

    def _stored_buckets(self) -> int:
        if not self._versions:
            return 0
        latest_folder = self._versions[self.versions[-1]]
        return int(_VERSION_FOLDER.fullmatch(latest_folder.name)["buckets"] or 0)

    def _store(self, frame: DataFrame, prefix: str) -> OwnFolder:
        target = self.folder.new_child(f"{prefix}x{self._buckets}")
        writer = frame.write.option(_SUCCESS_MARKER_CONF, "true").bucketBy(
            self._buckets, self._key
        )
        with _temporary_table_name(frame.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=target.path)
        return target


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit, keeping its files.

    Spark needs a registered table to hold the bucketing metadata.
    """
    name = f"showtally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` or, if None, a new scratch folder that is deleted on application exit."""
    return output or create_scratch_folder(spark, "output").path


def publish(frame: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a DataFrame as the latest version of ``<output>/<name>`` and return that table."""
    spark = frame.sparkSession
    return PublishedTable(
        Folder(spark, resolve_output_folder(spark, output)).child(name)
    ).write(frame)


def publish_all(
    frames: Mapping[str, DataFrame], output: str | None
) -> dict[str, DataFrame]:
    """Run :func:`publish` on several named DataFrames as concurrent Spark jobs."""
    spark = next(iter(frames.values())).sparkSession
    output = resolve_output_folder(spark, output)
    writes = (partial(publish, frame, output, name) for name, frame in frames.items())
    return dict(zip(frames, run_concurrently(spark, *writes)))


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest version of the table ``<output>/<name>``."""
    return PublishedTable(Folder(spark, output).child(name)).read()
