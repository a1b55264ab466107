"""Score documents with a hidden Markov model (HMM) trained on the corpus itself.

Each hidden state emits a symbol, and each symbol emits one of its words in proportion to the word's
smoothed count. This keeps the HMM small enough to serialize with every task, while every word in
the training data still has its own probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from showtally.llm import hmm
from showtally.llm.batches import Batches, split_batches_by_bytes
from showtally.llm.vocabulary import SYMBOL_DTYPE, Vocabulary, count_words
from showtally.operators.skew import lookup
from showtally.sources.scratch import delete_staged, stage

_SYMBOL_BYTES = np.dtype(SYMBOL_DTYPE).itemsize
# Training splits sequences into chunks of this many tokens, so each step is vectorized over many
# chunks. Scoring always uses the full sequence.
_TRAINING_CHUNK_LENGTH = 512
_CHUNKS_PER_BATCH = 512
_MAX_BATCH_SYMBOL_BYTES = 2 << 20
# Pseudocounts per symbol, used to smooth each state toward the overall symbol distribution.
_PRIOR_TOKENS_PER_SYMBOL = 0.25
_TOTALS = ("smoothing", "n_texts", "n_tokens", "n_types")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model: the vocabulary counts and the HMM over their symbols."""

    vocabulary: Vocabulary
    chain: hmm.Hmm


def fit_language_model(
    documents: DataFrame,
    *,
    states: int = 16,
    warm_up_steps: int = 8,
    full_steps: int = 2,
    word_symbols: int = 8192,
    common_words: int = 1 << 18,
    smoothing: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on all tokens with Baum-Welch, summing expected counts across partitions.

    The first pass is split into ``warm_up_steps`` shards and updates the model after each one,
    which speeds up convergence for the cost of a single pass. Each of the ``full_steps`` iterations
    then uses the full dataset. Duplicate rows are counted each time. Empty input gives a uniform
    distribution over symbols.
    """
    vocabulary = count_words(
        documents,
        word_symbols=word_symbols,
        common_words=common_words,
        smoothing=smoothing,
    )
    shard = pmod(xxhash64("doc_id", lit(seed)), max(warm_up_steps, 1))
    sequences = stage(
        vocabulary.encode(documents).select("symbols", shard.alias("shard"))
    )
    shards = [
        sequences.filter(col("shard") == shard_id) for shard_id in range(warm_up_steps)
    ]

    symbol_probs = vocabulary.symbol_mass / vocabulary.symbol_mass.sum()
    prior = symbol_probs * len(symbol_probs) * _PRIOR_TOKENS_PER_SYMBOL
    chain = hmm.random_model(symbol_probs, states, seed)
    for train_data in shards + [sequences] * full_steps:
        if (
            counts := _sum_expected_counts(chain, train_data)
        ).any() or train_data is sequences:
            chain = hmm.from_counts(counts, prior)
    delete_staged(sequences)
    return LanguageModel(vocabulary, chain)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's ``score``: the exact log10 probability of its words and end-of-text token.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (the number of tokens seen in training) and
    ``base_score`` (the log10 probability under a smoothed unigram model).

    Null or empty text is scored as a single end-of-text token. Rows are scored independently, even
    with null or duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    vocabulary = model.vocabulary
    smoothing = model.vocabulary.smoothing
    chain_score = partial(
        _score_sequences, model.chain, np.log10(vocabulary.symbol_mass)
    )
    encoded = stage(
        vocabulary.encode(documents, chain_score=chain_score)
        .withColumn("n_tokens", expr(f"length(symbols) DIV {_SYMBOL_BYTES}"))
        .withColumn("row_id", monotonically_increasing_id())
        .drop("symbols")
    )
    rare_words = encoded.select("row_id", explode("other_words").alias("word"))
    rare_word_stats = (
        lookup(rare_words, vocabulary.counts, ["word"], "row_id")
        .groupBy("row_id")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") + smoothing)).alias("found_log_counts"),
        )
    )
    n_known_words = col("n_common") + coalesce("n_found", lit(0))
    log_counts = (
        col("common_log_counts")
        + coalesce("found_log_counts", lit(0.0))
        + (col("n_tokens") - 1 - n_known_words) * np.log10(smoothing)
        + np.log10(vocabulary.n_texts + smoothing)
    )
    log_total = np.log10(vocabulary.n_tokens + smoothing * (vocabulary.n_types + 1))
    return encoded.join(rare_word_stats, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (n_known_words + int(vocabulary.n_texts > 0)).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("chain_score")).alias("score"),
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the model as Parquet tables in a new directory, for scoring other corpora later."""
    vocabulary = model.vocabulary
    spark = model.vocabulary.counts.sparkSession
    arrays = {**model.chain._asdict(), "symbol_mass": vocabulary.symbol_mass}
    parameters = {name: [values.tolist()] for name, values in arrays.items()}
    parameters |= {name: [getattr(vocabulary, name)] for name in _TOTALS}
    vocabulary.counts.write.parquet(f"{path}/counts")
    spark.createDataFrame(vocabulary.common.value).write.parquet(f"{path}/common")
    # Write the parameters last so that a partially saved model cannot be loaded.
    spark.createDataFrame(pa.table(parameters)).write.parquet(f"{path}/parameters")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`save_language_model`. The full word counts stay distributed."""
    parameters = spark.read.parquet(f"{path}/parameters").first()
    common = (
        spark.read.parquet(f"{path}/common").orderBy(desc("count"), "word").toArrow()
    )
    vocabulary = Vocabulary(
        counts=spark.read.parquet(f"{path}/counts"),
        common=spark.sparkContext.broadcast(common),
        symbol_mass=np.array(parameters["symbol_mass"]),
        **{name: parameters[name] for name in _TOTALS},
    )
    chain = hmm.Hmm(*(np.array(parameters[name]) for name in hmm.Hmm._fields))
    return LanguageModel(vocabulary, chain)


def _sum_expected_counts(chain: hmm.Hmm, sequences: DataFrame) -> np.ndarray:
    """Run the E-step. The size of the result depends on the HMM, not on the corpus."""
    states = len(chain.start)
    columns = [f"state_{state}" for state in range(states)]
    float32_chain = hmm.Hmm(*(array.astype(np.float32) for array in chain))
    partition_counts = sequences.select("symbols").mapInArrow(
        partial(_count_partition, float32_chain, columns),
        ", ".join(["event long", *(f"{name} double" for name in columns)]),
    )
    events, *sums = partition_counts.groupBy("event").sum(*columns).toArrow().columns
    counts = np.zeros((1 + states + len(chain.emissions), states))
    counts[events.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return counts


def _count_partition(chain: hmm.Hmm, columns: list[str], batches: Batches) -> Batches:
    counts = np.zeros((1 + len(columns) + len(chain.emissions), len(columns)))
    for batch in split_batches_by_bytes(batches, "symbols", _MAX_BATCH_SYMBOL_BYTES):
        stride = _TRAINING_CHUNK_LENGTH * _SYMBOL_BYTES
        sequences = batch["symbols"].to_pylist()
        chunks = [
            seq[i : i + stride] for seq in sequences for i in range(0, len(seq), stride)
        ]
        chunks.sort(key=len)
        for offset in range(0, len(chunks), _CHUNKS_PER_BATCH):
            chunk_batch = pa.array(chunks[offset : offset + _CHUNKS_PER_BATCH])
            counts += hmm.expected_counts(chain, *_concatenate_sequences(chunk_batch))
    events = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch([events, *counts[events].T], names=["event", *columns])


def _score_sequences(
    chain: hmm.Hmm, log_mass: np.ndarray, sequences: pa.Array
) -> np.ndarray:
    """Return each sequence's log10 probability, excluding the smoothed word count terms."""
    symbols, lengths = _concatenate_sequences(sequences)
    log_mass_sums = np.add.reduceat(log_mass[symbols], np.cumsum(lengths) - lengths)
    return hmm.log10_likelihoods(chain, symbols, lengths) - log_mass_sums


def _concatenate_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(sequences.to_pylist()), SYMBOL_DTYPE)
    return symbols, pc.binary_length(sequences).to_numpy() // _SYMBOL_BYTES
