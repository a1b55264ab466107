"""Toxicity scoring based on the clause grammar, with its lexicon and weights fitted to labels.

A match's toxicity probability is the product of its term weight and its grammar factors. Matches
are combined per clause and per text with a noisy-OR. Fitting learns additional insults, in any
language, from word stems overrepresented in toxic texts, and then fits all weights to the labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from showtally.llm import toxicity_grammar as grammar
from showtally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    configure_arrow_batch_size,
)
from showtally.llm.corpus import text_or_empty
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import delete_staged, stage, stage_measured

Weights = Mapping[str, float]
ToxicityResult = tuple[float, int, str | None]

# The baseline probability that a text is toxic for a reason no matched clause explains.
UNMATCHED = "unmatched text"
# Learned stems are more likely to match by chance in longer texts. This penalty applies to them
# once per doubling of the characters per match, starting at _DILUTION_LENGTH.
DILUTED = "diluted term"
PRIOR_WEIGHTS = {
    UNMATCHED: 0.01,
    DILUTED: 0.8,
    **grammar.PRIOR_FACTORS,
    **dict.fromkeys(grammar.BUILT_IN_TERMS, 0.9),
}

_DILUTION_LENGTH = 1000
_NEW_TERM_PRIOR = 0.7
# The strength of each prior weight, as a pseudo-count of labeled matches.
_PRIOR_MATCHES = 2
_TOLERANCE = 1e-5
_MAX_BATCH_TEXT_BYTES = 1 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> dict[str, float]:
    """Fit term and factor weights to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Only the text is used for features. Trains on at most ``max_examples`` labeled documents,
    sampled by id hash, and learns at most ``max_terms`` new terms. Null labels and ids are skipped.
    Identical texts are deduplicated and treated as toxic if any of their labels is toxic. Returns
    :data:`PRIOR_WEIGHTS` if there are no labels.
    """
    configure_arrow_batch_size(documents.sparkSession)
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .select("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_examples)
    )
    examples = stage(
        documents.select("doc_id", _valid_utf8_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .repartition(min(get_shuffle_partitions(documents.sparkSession), 32))
    )
    terms = _select_significant_terms(examples, max_terms)
    labeled_matches = examples.mapInArrow(
        partial(_list_matches, terms), "toxic boolean, matches array<array<string>>"
    )
    pattern_counts = labeled_matches.groupBy("toxic", "matches").count().collect()
    delete_staged(examples)
    return _fit_weights(
        sorted(pattern_counts), dict.fromkeys(terms, _NEW_TERM_PRIOR) | PRIOR_WEIGHTS
    )


def score_toxicity(documents: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_clauses`` matched and ``worst_clause``.

    Duplicate matches count once. Null or empty texts have no clauses and get the baseline score
    for unmatched text. Rows are scored independently, including those with null or duplicate ids.
    Other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    scored = documents.select("doc_id", _toxicity_column(weights).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, weights: Weights = PRIOR_WEIGHTS, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that :func:`score_toxicity` scores below ``threshold``."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(_toxicity_column(weights)["score"] < threshold)


def score_text(
    text: str, matcher: grammar.ClauseMatcher, weights: Weights
) -> ToxicityResult:
    """Return the score, matched clause count and most toxic clause's tokens (first on ties)."""

    def non_toxic_probability(
        clauses: list[grammar.Clause], text_length: int = 0
    ) -> float:
        matches = _distinct_matches(clauses, text_length)
        return math.prod(
            1 - math.prod(weights[name] for name in names) for names in matches
        )

    clauses = list(matcher.clauses(text))
    worst = min(
        clauses, key=lambda clause: non_toxic_probability([clause]), default=None
    )
    return (
        1 - non_toxic_probability(clauses, len(text)),
        len(clauses),
        worst and " ".join(worst.tokens),
    )


def _distinct_matches(
    clauses: list[grammar.Clause], text_length: int
) -> list[list[str]]:
    """Return the weight names for the baseline and each distinct match, with length penalties."""
    matches = [match for clause in clauses for match in clause.matches]
    dilution = [DILUTED] * (
        text_length // (_DILUTION_LENGTH * max(len(matches), 1))
    ).bit_length()
    return [[UNMATCHED]] + [
        [term, *factors, *([] if term in PRIOR_WEIGHTS else dilution)]
        for term, factors in sorted(set(matches))
    ]


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _toxicity_column(weights: Weights) -> Column:
    weights = dict(weights)
    terms = weights.keys() - grammar.PRIOR_FACTORS.keys() - {UNMATCHED, DILUTED}
    result_type = pa.struct(
        {"score": pa.float64(), "n_clauses": pa.int64(), "worst_clause": pa.string()}
    )

    @arrow_udf("score double, n_clauses long, worst_clause string")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = grammar.ClauseMatcher(terms)
        for texts in batches:
            yield pa.array(
                [score_text(text.as_py(), matcher, weights) for text in texts],
                result_type,
            )

    return score_batches(_valid_utf8_text())


def _select_significant_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select terms significantly overrepresented in toxic texts, corrected for multiple testing."""
    counts, metrics = stage_measured(
        examples.mapInArrow(
            _count_terms, "term string, toxic long, clean long, toxic_texts long"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "toxic_texts"))),
        n_terms=F.count("*"),
        toxic_share=expr("sum(toxic) / sum(toxic + clean)"),
    )
    base_rate, ranked = metrics["toxic_share"], []
    if base_rate and base_rate < 1:
        precision = col("toxic") / (col("toxic") + col("clean"))
        log_likelihood_ratio = col("toxic") * log(precision / base_rate) + coalesce(
            col("clean") * log((1 - precision) / (1 - base_rate)), lit(0.0)
        )
        ranked = (
            counts.filter((col("toxic_texts") > 1) & (precision > max(base_rate, 0.5)))
            .filter(log_likelihood_ratio > math.log(metrics["n_terms"]))
            .orderBy(log_likelihood_ratio.desc(), F.length("term").desc(), "term")
            .limit(max_terms)
            .collect()
        )
    delete_staged(counts)
    # Skip stems that are no more informative than a longer term; they only add false positives.
    terms, redundant_stems = [], set()
    for term in (row["term"] for row in ranked):
        if term not in redundant_stems:
            terms.append(term)
        redundant_stems.update(term[:length] for length in grammar.STEM_LENGTHS)
    return terms


def _count_terms(batches: Batches) -> Batches:
    """Count the distinct words each term matches per text, summed by label (toxic or clean)."""
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        toxic = Counter()
        toxic_texts = Counter()
        clean = Counter()
        clean_words = Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = {token for token in grammar.tokenize(text) if len(token) > 1}
            if is_toxic:
                toxic.update(
                    terms := [
                        term for word in words for term in grammar.candidate_terms(word)
                    ]
                )
                toxic_texts.update(set(terms))
            else:
                clean_words.update(words)
        for word, count in clean_words.items():
            for term in grammar.candidate_terms(word):
                clean[term] += count
        if terms := list(toxic.keys() | clean.keys()):
            counters = {"toxic": toxic, "clean": clean, "toxic_texts": toxic_texts}
            counts = {
                name: [counter.get(t, 0) for t in terms]
                for name, counter in counters.items()
            }
            yield pa.record_batch({"term": terms, **counts})


def _list_matches(terms: list[str], batches: Batches) -> Batches:
    matcher = grammar.ClauseMatcher(terms)
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        rows = [
            _distinct_matches(list(matcher.clauses(text)), len(text)) for text in texts
        ]
        matches = pa.array(rows, pa.list_(pa.list_(pa.string())))
        yield pa.record_batch(
            {"toxic": batch["toxic"].cast(pa.bool_()), "matches": matches}
        )


def _fit_weights(
    pattern_counts: list[tuple[bool, list[list[str]], int]], priors: Weights
) -> dict[str, float]:
    """Fit by expectation-maximization, modeling each weight in a match as a Bernoulli trial."""
    if not pattern_counts:
        return dict(priors)
    name_to_index = {name: index for index, name in enumerate(priors)}
    matches = [
        (i, names)
        for i, (_, pattern, _) in enumerate(pattern_counts)
        for names in pattern
    ]
    pattern_ids = np.array([pattern_id for pattern_id, _ in matches])
    match_ids, weight_ids = np.transpose(
        [
            (i, name_to_index[name])
            for i, (_, names) in enumerate(matches)
            for name in names
        ]
    )
    is_toxic, n_texts = np.transpose(
        [(toxic, count) for toxic, _, count in pattern_counts]
    )
    counts = n_texts[pattern_ids][match_ids]
    trials = np.bincount(weight_ids, counts, len(priors)) + _PRIOR_MATCHES

    weights = prior = np.array(list(priors.values()))
    while True:
        p_factor = weights[weight_ids]
        p_match = np.exp(np.bincount(match_ids, np.log(p_factor)))
        score = -np.expm1(np.bincount(pattern_ids, np.log1p(-p_match)))
        posterior = (p_match * (is_toxic / score)[pattern_ids])[match_ids]
        p_success = posterior + (1 - posterior) * (p_factor - p_match[match_ids]) / (
            1 - p_match[match_ids]
        )
        successes = (
            np.bincount(weight_ids, counts * p_success, len(priors))
            + _PRIOR_MATCHES * prior
        )
        weights, previous_weights = successes / trials, weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return dict(zip(priors, weights.tolist()))
