"""Exact corpus word counts and a bounded symbol vocabulary for model input.

Words are lowercased (ASCII only). The most frequent words get dedicated symbols. All others map to
a suffix class hashed from their last two bytes, a strong signal of language and inflection.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length

from showtally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    configure_arrow_batch_size,
    lengths_to_offsets,
)
from showtally.llm.corpus import text_or_empty
from showtally.sources.scratch import stage

# Symbol id layout: suffix classes, the end-of-text marker, then words with dedicated symbols.
NUM_SUFFIX_CLASSES = 251
END = NUM_SUFFIX_CLASSES
SYMBOL_DTYPE = np.uint16

Measure = Callable[[pa.Array], np.ndarray]

_MIN_SYMBOL_COUNT = 5
_MAX_COMMON_WORD_BYTES = 64
_MAX_BATCH_TEXT_BYTES = 4 << 20
_ENCODED_SCHEMA = (
    "doc_id long, symbols binary, "
    "n_common long, common_log_counts double, other_words array<string>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Per-word ``counts`` and the lookup data that executors need to encode words as symbols.

    ``common`` holds the most frequent words with their counts. ``symbol_mass`` is the total
    smoothed count for each symbol, with mass reserved for one unknown word per suffix class.
    """

    counts: DataFrame
    common: Broadcast
    symbol_mass: np.ndarray
    smoothing: float
    n_texts: int
    n_tokens: int
    n_types: int

    def encode(self, documents: DataFrame, **measures: Measure) -> DataFrame:
        """Encode each text as ``symbols`` and separate its common words from ``other_words``.

        Common words are aggregated into ``n_common`` and ``common_log_counts``, the sum of log10 of
        their smoothed counts. Each of ``measures`` adds a numeric column computed from the symbols.
        """
        configure_arrow_batch_size(documents.sparkSession)
        encode = partial(
            _encode_batches,
            self.common,
            len(self.symbol_mass),
            self.smoothing,
            measures,
        )
        texts = documents.select(col("doc_id").cast("long"), text_or_empty())
        return texts.mapInArrow(
            encode, _ENCODED_SCHEMA + "".join(f", {name} double" for name in measures)
        )


def count_words(
    documents: DataFrame, *, word_symbols: int, common_words: int, smoothing: float
) -> Vocabulary:
    """Build a vocabulary by counting every word, plus one end-of-text token per document.

    At most ``common_words`` words of at most 64 bytes are broadcast; the rest stay in a table.
    """
    if not word_symbols <= min(common_words, np.iinfo(SYMBOL_DTYPE).max - END):
        raise ValueError("word_symbols must fit in 16 bits and not exceed common_words")
    configure_arrow_batch_size(documents.sparkSession)
    counts = stage(
        documents.select(text_or_empty())
        .mapInArrow(_count_words_in_batches, "word string, ending long, count long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    token_counts, type_counts = np.zeros((2, NUM_SUFFIX_CLASSES), np.int64)
    for suffix_id, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[suffix_id], type_counts[suffix_id] = totals

    # At most 16 x common_words words can meet this threshold, which bounds the final sort.
    is_frequent = col("count") >= float(token_counts.sum()) / (16 * common_words)
    common = (
        counts.filter(is_frequent & (octet_length("word") <= _MAX_COMMON_WORD_BYTES))
        .orderBy(desc("count"), "word")
        .limit(common_words)
        .toArrow()
    )
    symbol_words = common.slice(0, word_symbols).filter(
        pc.field("count") >= _MIN_SYMBOL_COUNT
    )
    word_mass = symbol_words["count"].to_numpy() + smoothing
    suffix_mass = token_counts + smoothing * (type_counts + 1)
    suffix_mass -= np.bincount(
        symbol_words["ending"].to_numpy(), word_mass, NUM_SUFFIX_CLASSES
    )
    n_texts = documents.count()
    return Vocabulary(
        counts=counts.drop("ending"),
        common=documents.sparkSession.sparkContext.broadcast(
            common.select(["word", "count"])
        ),
        symbol_mass=np.concatenate([suffix_mass, [n_texts + smoothing], word_mass]),
        smoothing=smoothing,
        n_texts=n_texts,
        n_tokens=int(token_counts.sum()) + n_texts,
        n_types=int(type_counts.sum()) + (n_texts > 0),
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts in order, and the index of the text each came from."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten()
    is_word = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return words.filter(is_word).dictionary_encode(), text_indices.to_numpy()


def _suffix_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
    hashes = [
        int.from_bytes(suffix) * 40_503 % 65_521
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(hashes, np.int64)[suffixes.indices.to_numpy()] % NUM_SUFFIX_CLASSES


def _count_words_in_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        words, _ = _words(batch["text"])
        distinct = words.dictionary
        counts = np.bincount(words.indices.to_numpy())
        yield pa.record_batch(
            {"word": distinct, "ending": _suffix_classes(distinct), "count": counts}
        )


def _encode_batches(
    common: Broadcast,
    n_symbols: int,
    smoothing: float,
    measures: dict[str, Measure],
    batches: Batches,
) -> Batches:
    common_words = common.value["word"].combine_chunks()
    log_counts = np.append(np.log10(common.value["count"].to_numpy() + smoothing), 0.0)
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        words, text_indices = _words(batch["text"])
        sum_by_text = partial(np.bincount, minlength=batch.num_rows)
        word_ids = words.indices.to_numpy()
        rank = (
            pc.index_in(words.dictionary, common_words)
            .fill_null(len(common_words))
            .to_numpy()
        )
        symbol_ids = np.where(
            END + 1 + rank < n_symbols,
            END + 1 + rank,
            _suffix_classes(words.dictionary),
        )
        is_other = (rank == len(common_words))[word_ids]
        n_words, n_other = sum_by_text(text_indices), sum_by_text(
            text_indices[is_other]
        )
        symbols = np.insert(
            symbol_ids.astype(SYMBOL_DTYPE)[word_ids], np.cumsum(n_words), END
        )
        sequences = pa.array(
            [seq.tobytes() for seq in np.split(symbols, np.cumsum(n_words + 1)[:-1])]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "symbols": sequences,
                "n_common": n_words - n_other,
                "common_log_counts": sum_by_text(
                    text_indices, log_counts[rank][word_ids]
                ).astype(float),
                "other_words": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_other),
                    words.dictionary.take(word_ids[is_other]),
                ),
                **{name: measure(sequences) for name, measure in measures.items()},
            }
        )
