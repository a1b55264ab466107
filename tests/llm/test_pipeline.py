"""Tests that each corpus pipeline stage operates on the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from showtally.llm.corpus import DOCUMENT_COLUMNS, read_documents
from showtally.sources.scratch import stage
from tests.llm.helpers import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, generate_text
from tests.llm.stored import write_corpus


def test_each_stage_produces_expected_output(spark, tmp_path):
    article = generate_text(300, 50)
    shared_text = generate_text(80, 51)
    rows = [
        *(
            (n, f"{generate_text(40, n)}\nAll rights reserved.", f"site{n % 6}")
            for n in range(12)
        ),
        # The insult is synthetic test data.
        (20, "You are such an idiot.", "site0"),
        (30, article, "site1"),
        (31, article.upper(), "site2"),
        *((40 + n, shared_text, f"site{n}") for n in range(6)),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs = read_documents(spark, data_dir)
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        docs = stage(
            transform(
                spark,
                docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))),
                data_dir,
            )
        )
        stage_outputs[name] = docs.collect()

    def count_doc_ids(stage_name: str) -> Counter:
        return Counter(row["doc_id"] for row in stage_outputs[stage_name])

    assert (
        count_doc_ids("toxicity")
        == count_doc_ids("line_dedup")
        == Counter(row[0] for row in rows if row[0] != 20)
    )
    texts = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in stage_outputs["line_dedup"]
    }
    assert texts[5] == (generate_text(40, 5), len(generate_text(40, 5)))
    assert (texts[40], texts[41]) == ((shared_text, len(shared_text)), ("", 0))
    assert count_doc_ids("simhash_near_dedup") == Counter(
        [-(2**63), *range(12), 30, 40, 901, 902, 903]
    )

    # The source with the very long text dominates the corpus, so all others hit the two-copy cap.
    mixed_counts = count_doc_ids("source_mixing")
    assert mixed_counts == {
        **dict.fromkeys([*range(12), 30, 40, 902], 2),
        901: mixed_counts[901],
        903: 1,
    }
    assert (
        Counter(row["doc_id"] for row in stage_outputs["packing"] if row["start"] == 0)
        == mixed_counts
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
