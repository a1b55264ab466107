"""Tests for CSV file I/O: line numbering, file reconstruction, and catalog import and export."""

import csv
import gzip
import random

import pytest
from pyspark.errors import SparkRuntimeException

from showtally.errors import RejectedInputError
from showtally.jobs.load import load_files
from showtally.schema import CATALOG_LINES, CSV_HEADERS, REQUIRED_COLUMNS, TITLES
from showtally.sources.catalog_csv import (
    read_catalog_csv,
    read_exported_csv,
    write_catalog_csv,
)
from showtally.sources.delivered_files import open_delivery, write_delivery
from tests.builders import to_csv_text, make_dataframe, make_title
from tests.compare import assert_rows


def test_numbers_lines_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long": 900, "short": 3, "single": 1}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n + 1}\n" for n in range(line_count))
        )
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8

    with open_delivery(spark, str(tmp_path)) as files:
        lines = files.lines.collect()
        assert_rows(
            files.first_lines, [tuple(line) for line in lines if line["line_no"] == 1]
        )
    assert len(lines) == sum(line_counts.values())
    for file, line_no, text in lines:
        assert text == f"{file.rpartition('/')[2]} {line_no}"


def test_line_numbers_are_stable_when_parallelism_decreases(spark, configure, tmp_path):
    configure({"spark.sql.files.openCostInBytes": "1"})
    (tmp_path / "file").write_text("".join(f"{n + 1}\n" for n in range(900)))
    with open_delivery(spark, str(tmp_path)) as files:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
        try:
            assert files.lines.filter("string(line_no) = line_text").count() == 900
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_reports_file_that_grows_during_load(spark, tmp_path):
    (tmp_path / "file").write_text("one line\n")
    with open_delivery(spark, str(tmp_path)) as files:
        (tmp_path / "file").write_text("two\nmore\n")
        with pytest.raises(SparkRuntimeException, match="file changed while"):
            files.lines.collect()


def test_loads_files_with_mixed_layouts_and_encodings(spark, tmp_path):
    (tmp_path / "in" / "nested").mkdir(parents=True)
    wide_csv = to_csv_text([make_title(1, studios="One, Two")], list(CSV_HEADERS)[::-1])
    (tmp_path / "in" / "wide.csv").write_text(wide_csv)
    crlf_csv = to_csv_text([make_title(2)]).replace("\n", "\r\n")
    (tmp_path / "in" / "nested" / "windows.csv").write_bytes(
        crlf_csv.encode("utf-8-sig")
    )
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_text([make_title(3)]).encode())
    )
    (tmp_path / "in" / "empty.csv").touch()

    catalog = load_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
    expected = [(1, "One/ Two", "0"), (2, None, "0"), (3, None, "0")]
    assert_rows(catalog.select("item_id", "studios", "votes_10"), expected)


def test_verbatim_load_preserves_text_and_line_breaks(spark, tmp_path):
    name = 'A, "B";\nC'
    (tmp_path / "in.csv").write_text(to_csv_text([make_title(1, name=name)]))
    catalog = load_files(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", verbatim=True)
    assert_rows(catalog.select("item_id", "name"), [(1, name)])


def test_read_catalog_csv_handles_bom_crlf_and_repeated_headers(spark, tmp_path):
    rows = [
        make_title(1),
        make_title(2, votes_10="1,234"),
        make_title(3, votes_10=None),
    ]
    text = to_csv_text(rows[:1]) + to_csv_text(rows[1:])
    (tmp_path / "a.csv").write_bytes(text.replace("\n", "\r\n").encode("utf-8-sig"))
    assert_rows(
        read_catalog_csv(spark, str(tmp_path)), make_dataframe(spark, TITLES, rows)
    )


def test_write_delivery_splits_long_file_into_parts_with_headers(spark, tmp_path):
    texts = ["header", *(f"line {number:02}" for number in range(25))]
    lines = [
        {"file_id": 1, "line_no": 5 + n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    write_delivery(
        make_dataframe(spark, CATALOG_LINES, lines[::-1]),
        f"{tmp_path}/out",
        lines_per_file=10,
    )

    parts = sorted(file.read_text().splitlines() for file in tmp_path.rglob("part-*"))
    assert [part[0] for part in parts] == ["header"] * 3
    assert [line for part in parts for line in part[1:]] == texts[1:]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic values built from characters that CSV readers often mishandle.
    fragments = [",", ";", '"', '""', "\\", "\n", "\r", "\r\n", " ", "\t"]
    fragments += ["#", "\x00", "a", "🌙", "\ufeff"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(1500)]
    texts += [*fragments, "null", "Name", "x" * 100_000, None]
    rows = [make_title(n, name=text, votes_10=text) for n, text in enumerate(texts)]
    write_catalog_csv(
        make_dataframe(spark, TITLES, rows), f"{tmp_path}/out", rows_per_file=400
    )

    assert_rows(
        read_catalog_csv(spark, f"{tmp_path}/out"), make_dataframe(spark, TITLES, rows)
    )
    assert_rows(
        read_exported_csv(spark, f"{tmp_path}/out"), make_dataframe(spark, TITLES, rows)
    )
    names = {}
    for path in tmp_path.glob("out/*.csv"):
        with path.open(newline="") as file:
            names |= {
                int(record["MAL_ID"]): record["Name"] for record in csv.DictReader(file)
            }
    assert names == {n: text or "" for n, text in enumerate(texts)}


def test_read_catalog_csv_resolves_columns_by_name(spark, tmp_path):
    rows = [make_title(1, name="A, B")]
    (tmp_path / "a.csv").write_text(
        to_csv_text(rows, ["Remark", *REQUIRED_COLUMNS[::-1]])
    )
    assert_rows(
        read_catalog_csv(spark, str(tmp_path)), make_dataframe(spark, TITLES, rows)
    )


def test_read_catalog_csv_reports_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text([make_title(1)] * 9))
    (tmp_path / "b.csv").write_text(to_csv_text([make_title(2)], REQUIRED_COLUMNS[:-1]))
    with pytest.raises(
        RejectedInputError, match="b.csv lacks required columns: Score-10"
    ):
        read_catalog_csv(spark, str(tmp_path))


@pytest.mark.parametrize("lost", ["item_id", "votes_10"])
def test_read_exported_csv_reports_missing_column(spark, tmp_path, lost):
    (tmp_path / "a.csv").write_text(to_csv_text([make_title(1)] * 9, list(CSV_HEADERS)))
    (tmp_path / "b.csv").write_text(
        to_csv_text([make_title(2)], [c for c in CSV_HEADERS if c != lost])
    )
    with pytest.raises(
        SparkRuntimeException, match=rf"b.csv .* columns: \[{CSV_HEADERS[lost]}\]"
    ):
        read_exported_csv(spark, str(tmp_path)).collect()


def test_read_catalog_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(to_csv_text([make_title(1)]))
    (tmp_path / "b.csv").write_text(
        to_csv_text([make_title(2)], REQUIRED_COLUMNS[::-1])
    )
    with pytest.raises(RejectedInputError, match="headers differ"):
        read_catalog_csv(spark, str(tmp_path))
