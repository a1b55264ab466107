"""Tests for streaming jobs: late data, batch replay and recovery from mid-batch failures."""

import inspect
import os

import pytest
from pyspark.errors import StreamingQueryException

from showtally.plans import streams_sql
from showtally.schema import CATALOG_LINES, REQUIRED_COLUMNS, TITLE_UPDATES, TITLES
from showtally.sources.published import PublishedTable, read_published
from showtally.sources.tables import read_titles
from showtally.streaming import activity, captures, deliveries
from showtally.streaming.replay import replay_catalog_lines
from tests.builders import (
    SCHEMAS,
    to_csv_text,
    event,
    make_dataframe,
    make_title,
    update,
    write_parquet_file,
)
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows


def write_and_process_batch(job, input_dir, rows) -> None:
    """Write the rows to a new Parquet file in the input directory and run the job to process it."""
    write_parquet_file(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.schema, rows
    )
    job.catch_up(str(input_dir))


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Make the job fail once, right after it has written the second batch to the named table."""

    def inject_failure(table_name: str) -> None:
        original_write = PublishedTable.write

        def write_then_fail(self, df, version=None):
            result = original_write(self, df, version)
            if version == 2 and self.folder.path.endswith(table_name):
                monkeypatch.undo()
                raise RuntimeError("stopped for the test")
            return result

        monkeypatch.setattr(PublishedTable, "write", write_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("job_class", "last_written", "statement"),
    [
        (captures.CatalogUpsert, "catalog", "CATALOG_UPSERT"),
        (captures.CurrentTitles, "current_titles", "STREAM_CURRENT_TITLES"),
        (captures.GenreStatsRefresh, "titles", "GENRE_STATS_REFRESH"),
        (captures.EpisodeBucketScores, "totals", "STREAM_EPISODE_BUCKET_SCORES"),
        (deliveries.GenreLeaderboard, "leaderboard", "STREAM_GENRE_LEADERBOARD"),
        (activity.TitleMedians, "title_medians", "STREAM_TITLE_MEDIANS"),
        (activity.DailyGenreActivity, "totals", "STREAM_DAILY_GENRE_ACTIVITY"),
    ],
)
def test_job_recovers_from_mid_batch_failure(
    spark, odd_tables, tmp_path, stop_after_writing, job_class, last_written, statement
):
    [source_table] = [
        table for table, schema in SCHEMAS.items() if schema == job_class.schema
    ]
    needs_titles = "titles" in inspect.signature(job_class).parameters

    def run_job():
        titles = [read_titles(spark, odd_tables)] if needs_titles else []
        job = job_class(spark, str(tmp_path), *titles)
        job.catch_up(f"{odd_tables}/{source_table}.parquet", files_per_batch=1)
        return job.result()

    stop_after_writing(last_written)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_job()
    assert_matches_sql(run_job(), getattr(streams_sql, statement), odd_tables)


def test_csv_files_are_counted_once_and_rejections_are_recorded(
    spark, tmp_path, stop_after_writing
):
    input_dir = tmp_path / "in"
    output = f"{tmp_path}/out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        to_csv_text([make_title(1, score="6"), make_title(2, score="Unknown")])
    )
    deliveries.CsvSourceScores(spark, output).catch_up(str(input_dir))
    assert_rows(read_published(spark, output, "sources"), [("Manga", 1, 6.0)])

    (input_dir / "b.csv").write_text(
        to_csv_text([make_title(3, score="8")], REQUIRED_COLUMNS[::-1])
    )
    (input_dir / "c.csv").write_text(to_csv_text([make_title(4)], REQUIRED_COLUMNS[1:]))
    stop_after_writing("rejected_files")
    with pytest.raises(StreamingQueryException):
        deliveries.CsvSourceScores(spark, output).catch_up(str(input_dir))
    for _ in range(2):
        deliveries.CsvSourceScores(spark, output).catch_up(str(input_dir))

    assert_rows(read_published(spark, output, "sources"), [("Manga", 2, 7.0)])
    [(file, _, missing_columns)] = to_sorted_rows(
        read_published(spark, output, "rejected_files")
    )
    assert file.endswith("c.csv") and missing_columns == ["MAL_ID"]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = deliveries.CsvSourceScores(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "new.csv").write_text(to_csv_text([make_title(1)]))
    job.catch_up(str(input_dir))
    (input_dir / "old.csv").write_text(to_csv_text([make_title(2)]))
    os.utime(input_dir / "old.csv", (1e9, 1e9))
    job.catch_up(str(input_dir))
    assert_rows(job.result(), [("Manga", 2, 7.0)])


def test_late_update_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    initial_df = make_dataframe(
        spark,
        TITLES,
        [make_title(1), make_title(1), make_title(2), make_title(3), make_title(3)],
    )
    job = captures.CatalogUpsert(spark, f"{tmp_path}/out", initial_df)
    input_dir = tmp_path / "in"
    write_and_process_batch(
        job, input_dir, [update(10, 1, day=5), update(11, 2, day=5, removed=True)]
    )
    write_and_process_batch(
        job,
        input_dir,
        [update(20, 1, day=4), update(21, 2, day=4), update(22, 4, day=1)],
    )
    ids_df = read_published(spark, f"{tmp_path}/out", "catalog").select(
        "item_id", "update_id"
    )
    assert_rows(ids_df, [(1, 10), (3, None), (3, None), (4, 22)])


def test_genre_is_removed_when_no_titles_remain(spark, tmp_path):
    initial_df = make_dataframe(
        spark,
        TITLES,
        [make_title(1, genres="Drama"), make_title(1, genres="Drama"), make_title(2)],
    )
    job = captures.GenreStatsRefresh(spark, f"{tmp_path}/out", initial_df)
    input_dir = tmp_path / "in"
    assert_rows(job.result(), [("Comedy", 1, 100, 7.0), ("Drama", 2, 100, 7.0)])
    write_and_process_batch(job, input_dir, [update(1, 1, day=1, score="8")])
    assert_rows(job.result(), [("Comedy", 2, 100, 7.5)])
    write_and_process_batch(job, input_dir, [update(2, 1, day=2, score="n/a")])
    assert_rows(job.result(), [("Comedy", 1, 100, 7.0)])


def test_updated_and_deleted_votes_are_retracted(spark, tmp_path):
    job = activity.TitleMedians(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "in"
    write_and_process_batch(
        job, input_dir, [event(1, 1, 7, "completed", 9), event(2, 1, 8, "watching", 5)]
    )
    assert_rows(job.result(), [(7, 1, 1, 8, 8.0), (8, 1, 1, 4, 4.0)])
    write_and_process_batch(
        job,
        input_dir,
        [event(3, 1, 7, "dropped", 3, day=1), event(4, 1, 8, "removed", day=1)],
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/out", "title_medians"), [(7, 1, 1, 2, 0.0)]
    )


def test_events_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    job = activity.DailyGenreActivity(
        spark, f"{tmp_path}/out", make_dataframe(spark, TITLES, [make_title(7)])
    )
    repeated_event = event(1, 1, 7, "completed", 8)
    write_and_process_batch(
        job, tmp_path / "in", [repeated_event, event(2, 1, 7, "dropped", day=400)]
    )
    write_and_process_batch(
        job, tmp_path / "in", [repeated_event, event(3, None, 7, "watching", 4)]
    )
    expected = [("Comedy", 2, 1, 0, 6.0), ("Comedy", 1, 0, 1, None)]
    assert_rows(job.result().drop("activity_date"), expected)


def test_batch_replay_is_idempotent(spark, tmp_path):
    job = captures.EpisodeBucketScores(spark, str(tmp_path))
    batches = {
        1: [update(1, 1, day=1, score="5")],
        2: [update(2, 1, day=2, episodes="1")],
    }
    for version in (1, 2, 2, 1):
        job.apply(make_dataframe(spark, TITLE_UPDATES, batches[version]), version)
    assert_rows(job.result().filter("n_items > 0"), [(0, 1, 7.0)])


def test_job_with_lost_checkpoint_fails_to_start(spark, tmp_path):
    job = captures.CurrentTitles(spark, f"{tmp_path}/out")
    job.apply(make_dataframe(spark, TITLE_UPDATES, [update(1, 1, day=1)]), 1)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        job.catch_up(str(tmp_path))


def test_job_started_on_empty_input_dir_processes_later_files(spark, tmp_path):
    job = captures.EpisodeBucketScores(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    job.catch_up(str(input_dir))
    assert_rows(job.result(), [(bucket, 0, None) for bucket in range(5)])
    write_and_process_batch(job, input_dir, [update(1, 1, day=1)])
    assert_rows(job.result().filter("n_items > 0"), [(1, 1, 7.0)])


@pytest.mark.parametrize(
    "job_class", [captures.EpisodeBucketScores, captures.GenreStatsRefresh]
)
def test_extreme_scores_are_retracted_without_precision_loss(
    spark, tmp_path, job_class
):
    titles = (
        [make_dataframe(spark, TITLES, [])]
        if job_class is captures.GenreStatsRefresh
        else []
    )
    job = job_class(spark, f"{tmp_path}/out", *titles)
    input_dir = tmp_path / "in"
    scores = ["7.12345", "1e18", "1e308", "1e308"]
    write_and_process_batch(
        job,
        input_dir,
        [update(n, n, day=1, score=score) for n, score in enumerate(scores)],
    )
    deletes = [update(10 + n, n, day=2, removed=True) for n in (2, 3)]
    write_and_process_batch(job, input_dir, [update(11, 1, day=2, score="8"), *deletes])
    assert_rows(
        job.result().filter("n_items > 0").select("n_items", "avg_score"),
        [(2, 7.561725)],
    )


def test_embedded_carriage_return_does_not_split_line(spark, tmp_path):
    texts = to_csv_text([make_title(1, name="A\rB"), make_title(2)]).split("\n")
    lines = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    job = deliveries.CsvSourceScores(spark, str(tmp_path))
    assert_rows(
        replay_catalog_lines(job, make_dataframe(spark, CATALOG_LINES, lines)),
        [("Manga", 2, 7.0)],
    )
