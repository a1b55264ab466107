"""Tests for the command-line interface."""

import pytest

from showtally.cli import main
from showtally.sources.published import publish
from tests.builders import to_csv_text, make_title

pytestmark = pytest.mark.usefixtures("spark")


def test_publishes_and_shows_reports(tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        to_csv_text([make_title(1, genres="Drama, Music"), make_title(2)])
    )
    assert (
        main(["reports", f"{tmp_path}/in.csv", f"{tmp_path}/out", "--anchor", "Drama"])
        == 0
    )
    assert "Title 2" in capsys.readouterr().out

    assert main(["show", f"{tmp_path}/out", "partners_by_count"]) == 0
    output = capsys.readouterr().out
    assert "Music" in output and "Comedy" not in output


def test_strict_load_fails_and_reports_missing_column(tmp_path, capsys):
    (tmp_path / "in.csv").write_text(to_csv_text([make_title(1)], ["item_id", "name"]))
    assert main(["load", f"{tmp_path}/in.csv", f"{tmp_path}/out", "--strict"]) == 1
    assert "Plan to Watch" in capsys.readouterr().err


def test_load_reports_missing_source_path(tmp_path, capsys):
    assert main(["load", f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_lists_and_runs_queries_by_name(small_tables, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "genre_vocabulary" in capsys.readouterr().out
    assert (
        main(["query", "genre_vocabulary", small_tables, "--output", str(tmp_path)])
        == 0
    )
    assert (
        main(["--rows", "500", "show", str(tmp_path), "queries/genre_vocabulary"]) == 0
    )
    assert "Comedy" in capsys.readouterr().out


def test_stream_processes_available_input_files(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        to_csv_text([make_title(1, source="Radio play")])
    )
    assert main(["stream", "sources", f"{tmp_path}/in", f"{tmp_path}/out"]) == 0
    assert "Radio play" in capsys.readouterr().out


def test_catalog_dependent_stream_requires_data_dir(tmp_path):
    with pytest.raises(SystemExit, match="--data-dir"):
        main(["stream", "genre-stats", str(tmp_path), str(tmp_path)])


def test_superseded_lists_only_unreferenced_versions(spark, tmp_path, capsys):
    for name in ("report", "report", "other", *["job/totals"] * 3):
        publish(spark.range(1), str(tmp_path), name)

    assert main(["superseded", str(tmp_path)]) == 0
    actual = [path.rpartition("-")[0] for path in capsys.readouterr().out.splitlines()]
    expected = ["job/totals/v00000001", "job/totals/v00000002", "report/v00000001"]
    assert actual == [f"{tmp_path}/{version_dir}" for version_dir in expected]
