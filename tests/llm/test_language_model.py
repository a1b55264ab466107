"""Tests for HMM forward-backward against path enumeration, and for scoring held-out text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from showtally.llm import hmm
from showtally.llm.language_model import (
    fit_language_model,
    load_language_model,
    save_language_model,
    score_documents,
)
from showtally.llm.vocabulary import SYMBOL_DTYPE
from tests.compare import assert_rows
from tests.llm.helpers import EDGE_CASE_ROWS, documents, split_words

SEQUENCES = [[0, 3], [2, 1, 1, 0, 3], [1], [3, 3, 0, 2, 1]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


def enumerate_state_paths(model: hmm.Hmm, sequence: list[int]):
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.moves[step] for step in itertools.pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emissions[
            sequence, path
        ].prod()


def test_likelihoods_and_expected_counts_match_path_enumeration():
    model = hmm.random_model(np.full(4, 0.25), states=3, seed=1)
    counts, likelihoods = np.zeros((1 + 3 + 4, 3)), []
    for sequence in SEQUENCES:
        likelihoods.append(
            sum(prob for _, prob in enumerate_state_paths(model, sequence))
        )
        for path, prob in enumerate_state_paths(model, sequence):
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, path + path), prob / likelihoods[-1])
    assert hmm.log10_likelihoods(model, *FLATTENED_SEQUENCES) == pytest.approx(
        np.log10(likelihoods)
    )
    assert hmm.expected_counts(model, *FLATTENED_SEQUENCES) == pytest.approx(counts)


def test_em_steps_never_decrease_likelihood():
    model = hmm.random_model(np.full(4, 0.25), states=3, seed=2)
    log_likelihoods = []
    for _ in range(10):
        log_likelihoods.append(hmm.log10_likelihoods(model, *FLATTENED_SEQUENCES).sum())
        model = hmm.from_counts(
            1e9 * hmm.expected_counts(model, *FLATTENED_SEQUENCES), np.ones(4)
        )
    assert log_likelihoods == sorted(log_likelihoods)


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    word_lists = (
        ["The", "a"],
        ["cat", "dog", "owl"],
        ["sees", "eats"],
        [f"r{n}" for n in range(400)],
    )
    return " ".join(rng.choice(words) for _ in range(10) for words in word_lists)


TRAINING_ROWS = [
    (doc_id, generate_sentences(doc_id)) for doc_id in range(150)
] + EDGE_CASE_ROWS[:-1]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with few common words, so most known words must be looked up by the join."""
    return fit_language_model(
        documents(spark, TRAINING_ROWS),
        states=8,
        warm_up_steps=6,
        word_symbols=10,
        common_words=40,
    )


def test_unigram_and_hmm_scores_match_reference(spark, model):
    rows = [(1000, generate_sentences(1000)), *TRAINING_ROWS[:5], *EDGE_CASE_ROWS]
    corpus_df = documents(spark, rows)
    counts = Counter(
        token for _, text, *_ in TRAINING_ROWS for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert model.vocabulary.n_tokens == counts.total()

    encoded = {
        row["doc_id"]: row["symbols"]
        for row in model.vocabulary.encode(corpus_df).collect()
    }
    expected = []
    for doc_id, text, *_ in rows:
        tokens, state_probs, score = [*split_words(text), None], model.chain.start, 0.0
        for token, symbol in zip(
            tokens, np.frombuffer(encoded[doc_id], SYMBOL_DTYPE), strict=True
        ):
            joint_probs = state_probs * model.chain.emissions[symbol]
            prob_given_symbol = (counts[token] + 0.1) / model.vocabulary.symbol_mass[
                symbol
            ]
            score += math.log10(joint_probs.sum() * prob_given_symbol)
            state_probs = joint_probs / joint_probs.sum() @ model.chain.moves
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append((doc_id, len(tokens), n_known, base_score, score))
    assert_rows(score_documents(corpus_df, model), expected)


def test_word_probabilities_sum_to_one_per_symbol(spark, model):
    counts = model.vocabulary.counts.collect()
    words_df = documents(spark, [(row["count"], row["word"]) for row in counts])
    remaining_mass = model.vocabulary.symbol_mass.copy()
    for row in model.vocabulary.encode(words_df).collect():
        remaining_mass[np.frombuffer(row["symbols"], SYMBOL_DTYPE)[0]] -= (
            row["doc_id"] + 0.1
        )
    assert remaining_mass[:251] == pytest.approx(0.1)
    assert remaining_mass[252:] == pytest.approx(0)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_sentences(2000).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = sorted(
        score_documents(documents(spark, rows), model).collect()
    )
    assert original["base_score"] == pytest.approx(shuffled["base_score"])
    assert original["score"] > original["base_score"] + 5
    assert original["score"] > shuffled["score"] + 10


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    corpus_df = documents(
        spark, [(1000, generate_sentences(1000)), *EDGE_CASE_ROWS[:-1]]
    )
    save_language_model(model, str(tmp_path))
    loaded_model = load_language_model(spark, str(tmp_path))
    assert_rows(
        score_documents(corpus_df, loaded_model), score_documents(corpus_df, model)
    )


def test_model_trained_on_empty_corpus_can_score(spark, tmp_path):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, warm_up_steps=1, full_steps=1)
    save_language_model(model, str(tmp_path))
    assert load_language_model(spark, str(tmp_path)).vocabulary.n_tokens == 0
    assert score_documents(empty_df, model).isEmpty()
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == pytest.approx((1, 3, 0, 0.0))
    assert -math.inf < row["score"] < 0
