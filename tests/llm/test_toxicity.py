"""Tests for the toxicity grammar on single clauses and the fitted weights on held-out texts.

All insults and threats in this module are synthetic test data.
"""

import random
import string

import pytest
from pyspark.sql.functions import avg

from showtally.llm import queries
from showtally.llm.corpus import read_labels
from showtally.llm.toxicity import (
    PRIOR_WEIGHTS,
    drop_toxic,
    fit_toxicity,
    score_text,
    score_toxicity,
)
from showtally.llm.toxicity_grammar import ClauseMatcher
from tests.llm.helpers import EDGE_CASE_ROWS, documents

MATCHER = ClauseMatcher([])


@pytest.mark.parametrize(
    ("text", "force"),
    [
        ("You are an idiot.", 0.9 * 0.9),
        ("Idiot, that is what YOU are", 0.9 * 0.9),
        ("You’re such an idiot!", 0.9),
        ("You are not an idiot.", 0.9 * 0.9 * 0.15),
        ("No, you idiot.", 0.9 * 0.9),
        ("Sam said that you are an idiot.", 0.9 * 0.9 * 0.35),
        ("Sam said so. You are an idiot.", 0.9 * 0.9),
        ('The note read "Go away. You idiot."', 0.9 * 0.9 * 0.35),
        ('An open " ends with its line\nyou idiot', 0.9 * 0.9),
        ("Take out the trash. Thank you.", 0.9 * 0.9 * 0.4),
        ("The trash is full. Empty the trash. Trash day.", 0.9 * 0.9 * 0.4),
        ("I will hurt you.", 0.9),
        ("I will never hurt you.", 0.9 * 0.1),
        ("Kill the process.", 0.9 * 0.9 * 0.1),
        ("Did the fall hurt you?", 0),
        ("You like the trashcan.", 0),
    ],
)
def test_match_score_is_product_of_context_weights(text, force):
    assert score_text(text, MATCHER, PRIOR_WEIGHTS)[0] == pytest.approx(
        1 - 0.99 * (1 - force)
    )


def test_reports_most_toxic_clause():
    text = "Take out the trash. You stupid clown! Fine."
    assert score_text(text, MATCHER, PRIOR_WEIGHTS)[1:] == (2, "you stupid clown")


def test_stems_learned_from_unknown_language_generalize_to_unseen_words(spark):
    rng = random.Random(0)

    def generate_word(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    rows = [
        (
            n,
            " ".join(
                (
                    "grömp" + generate_word(3)
                    if n % 5 == 0 and i > 29
                    else generate_word(6)
                )
                for i in range(32)
            ),
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (None, 1),
        (901, None),
        (0, 0),
        (900, 1),
    ]
    corpus = documents(spark, rows + EDGE_CASE_ROWS)
    weights = fit_toxicity(
        corpus, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert weights.keys() - PRIOR_WEIGHTS.keys() == {"grömp"}
    flagged = score_toxicity(corpus, weights).filter("score >= 0.5").collect()
    assert sorted(row["doc_id"] for row in flagged) == list(range(0, 200, 5))


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    corpus = documents(
        spark, [*EDGE_CASE_ROWS, (1, EDGE_CASE_ROWS[-1][1] + ". You idiot")]
    )
    filtered = drop_toxic(corpus)
    assert filtered.columns == corpus.columns
    assert [tuple(row[:3]) for row in filtered.collect()] == EDGE_CASE_ROWS


def test_empty_corpus_falls_back_to_prior_weights(spark):
    empty_corpus = documents(spark, [])
    empty_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(empty_corpus, empty_labels) == PRIOR_WEIGHTS
    assert score_toxicity(empty_corpus).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    labels = read_labels(spark, medium_tables)
    predictions = queries.toxicity_scores(spark, medium_tables).join(labels, "doc_id")
    positive_rates = dict(
        predictions.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.8
    assert positive_rates[0] < 0.03
