"""End-to-end tests that run and chain corpus jobs through the CLI."""

import pytest

from showtally.llm.cli import main
from showtally.llm.packing import tokenizer_file
from showtally.llm.queries import TOKENIZER
from showtally.sources.published import read_published
from tests.compare import assert_rows
from tests.llm.helpers import generate_text
from tests.llm.stored import write_corpus


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and reads one of its output tables.

    The job's input is `rows` if given, otherwise the last published documents.
    """

    def run_job(
        job: str, *options: str, rows: list[tuple] | None = None, table="documents"
    ):
        output_dir = f"{tmp_path}/out"
        input_path = f"{output_dir}/documents"
        if rows:
            input_path = f"{write_corpus(tmp_path, rows)}/documents.parquet"
        assert main([job, input_path, output_dir, *options]) == 0
        return read_published(spark, output_dir, table)

    return run_job


def test_each_job_reads_previous_job_output(run):
    # The insult is synthetic test data.
    rows = [
        (1, "one two", "a"),
        (2, "one two", "b"),
        (3, "ONE TWO", "b"),
        (4, "six", "b"),
    ]
    rows += [(5, "You are such an idiot.", "a")]
    assert_rows(run("drop-toxic", rows=rows).select("doc_id"), [(1,), (2,), (3,), (4,)])
    assert_rows(run("drop-copies").select("doc_id"), [(1,), (3,), (4,)])
    assert_rows(run("drop-near-copies").select("doc_id"), [(1,), (4,)])
    mixed_df = run("mix", "--weights", '{"a": 1, "b": 1}', "--total-share", str(4 / 3))
    assert_rows(mixed_df.select("doc_id", "copy"), [(1, 0), (4, 0), (4, 1)])
    packed_df = run("pack", "--tokenizer", tokenizer_file(TOKENIZER), table="sequences")
    assert_rows(packed_df.select("doc_id", "length"), [(1, 2), (1, 1), (4, 2), (4, 2)])


def test_removes_boilerplate_lines_and_duplicate_passages(run):
    passage = generate_text(60, seed=1)
    rows = [(1, f"Home\nfirst {passage}", "a"), (2, f"Home\nsecond {passage}", "b")]
    run("cut-boilerplate", "--min-sites", "2", rows=rows)
    assert_rows(
        run("cut-passages").select("doc_id", "text"), [rows[0][:2], (2, "second ")]
    )


def test_scan_secrets_reports_match_offsets(run):
    # The credential is synthetic test data.
    rows = [(1, "token=made-up-value", "a"), (2, "nothing", "a")]
    assert_rows(run("scan-secrets", rows=rows, table="secrets"), [(1, "assign", 0, 19)])


def test_trained_model_scores_new_corpus(run, tmp_path):
    model_args = ("--model", f"{tmp_path}/model")
    run(
        "train-model",
        *model_args,
        "--steps",
        "1",
        rows=[(1, "a b a", "a")],
        table="scores",
    )
    scores_df = run("score", *model_args, rows=[(2, "a c", "a")], table="scores")
    assert_rows(scores_df.select("doc_id", "n_tokens", "n_known"), [(2, 3, 2)])


@pytest.mark.usefixtures("spark")
def test_missing_source_error_includes_path(tmp_path, capsys):
    assert main(["drop-copies", f"{tmp_path}/nowhere", f"{tmp_path}/out"]) == 1
    assert "nowhere" in capsys.readouterr().err
