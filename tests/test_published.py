"""Tests for published tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from showtally.sources.folders import Folder
from showtally.sources.published import (
    BucketedTable,
    PublishedTable,
    publish,
    read_published,
)
from showtally.sources.scratch import create_scratch_folder, stage, tidy


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = str(tmp_path)
    publish(spark.range(3), output, "table")
    with pytest.raises(PySparkException):
        failing_df = spark.range(8).selectExpr(
            "IF(id < 7, id, raise_error('stopped')) AS id"
        )
        publish(failing_df, output, "table")
    assert read_published(spark, output, "table").count() == 3

    publish(spark.range(5), output, "table")
    assert read_published(spark, output, "table").count() == 5


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    publish(spark.range(1), str(tmp_path), "table")
    (tmp_path / "table" / "notes").mkdir()
    folder = Folder(spark, f"{tmp_path}/table")
    table = PublishedTable(folder)
    for version in range(2, 6):
        table.replace(spark.range(version), version)

    assert PublishedTable(folder).versions == [1, 4, 5]
    assert (tmp_path / "table" / "notes").exists()


def test_unbucketed_table_can_be_updated_as_bucketed_table(spark, tmp_path):
    publish(spark.range(20), str(tmp_path), "table")
    table = BucketedTable(Folder(spark, f"{tmp_path}/table"), ["id"])
    table.write(table.matched(spark.range(5), "left_anti"))
    assert table.matched(spark.range(10), "left_semi").count() == 5
    assert read_published(spark, str(tmp_path), "table").count() == 15


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        read_published(spark, str(tmp_path), "table")


def test_staged_tables_are_written_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_tidy_deletes_intermediate_tables_and_keeps_result(spark):
    input_df = stage(spark.range(3))
    scratch_root = Folder(
        spark, create_scratch_folder(spark, "probe").path.rpartition("/")[0]
    )
    initial_count = len(scratch_root.children())

    @tidy
    def double_ids(df, times):
        if times < 0:
            raise ValueError(stage(df).count())
        df = stage(df.selectExpr("2 * id AS id"))
        return double_ids(df, times - 1) if times > 1 else df

    with pytest.raises(ValueError):
        double_ids(input_df, -1)
    assert sorted(row["id"] for row in double_ids(input_df, 2).collect()) == [0, 4, 8]
    assert len(scratch_root.children()) == initial_count + 1
    assert input_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "stage")
