"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage and protects it from executor loss. It
also gives a lookup table accurate size statistics: Spark broadcasts it only if it is below the
session's broadcast threshold. Otherwise the join shuffles both sides, and adaptive query execution
splits skewed partitions, which it cannot do when one side of the join ends in an aggregation.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from showtally.session import run_concurrently
from showtally.sources.folders import Folder, OwnFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a folder that all executors can access. It is deleted when the application exits."""
    return (
        Folder(spark, _get_shared_root(spark)).new_child(prefix).create(temporary=True)
    )


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch storage and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "stage")
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(folder.remove)
    with _shuffle_cleanup_enabled(spark):
        frame.write.mode("append").parquet(folder.path)
    staged_df = spark.read.schema(frame.schema).parquet(folder.path)
    _staged_folders[staged_df] = folder
    return staged_df


def delete_staged(*frames: DataFrame) -> None:
    """Delete tables returned by :func:`stage`. They must not be read afterwards."""
    for frame in frames:
        _staged_folders.pop(frame).remove()


def tidy[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to :func:`stage` its result and delete its intermediate staged tables.

    Cleanup runs even if the operator fails. Tables staged by other threads are not deleted.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            token = _cleanup_stack.set(cleanup_stack)
            try:
                result = operator(*args, **kwargs)
            finally:
                _cleanup_stack.reset(token)
            return stage(result)

    return wrapper


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`stage` on several DataFrames as concurrent Spark jobs."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(stage, frame) for frame in frames)
    )


def stage_measured(frame: DataFrame, **aggregates: Column) -> tuple[DataFrame, Row]:
    """Run :func:`stage` on a DataFrame and compute named aggregates over all its rows."""
    staged_df = stage(frame)
    return (
        staged_df,
        staged_df.agg(*(expr.alias(name) for name, expr in aggregates.items())).first(),
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="showtally-"))
    return sc.getCheckpointDir()
