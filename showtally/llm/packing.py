"""Pack documents into training sequences using power-of-two decomposition.

Each document is split according to the binary representation of its length: 2,600 tokens become
1024, 1024, 512, 32 and 8. Each chunk is its own sequence, so sequences never cross document
boundaries and need no padding or truncation. Sequences are bucketed by length, and each bucket is
split into batches with the same number of tokens. No shuffle is required.
"""

import os
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from showtally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    configure_arrow_batch_size,
)
from showtally.llm.corpus import text_or_empty
from showtally.llm.token_ids import BatchEncoder

_MAX_BATCH_TEXT_BYTES = 4 << 20
# Id bit layout, from most to least significant: bucket, task (partition id), counter.
_TASK_BITS, _COUNTER_BITS = 26, 32
_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "batch_id")
_SEQUENCE_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, ids binary"
)


def tokenizer_file(name: str) -> str:
    """Return the path to a tokenizer definition under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 8192,
) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` encoded as little-endian uint32.

    Each document is encoded with the tokenizer at ``tokenizer_path``, and ``end_id`` is appended.
    Also returns ``doc_id``, the sequence's ``start`` and ``length`` within the document's
    ``doc_tokens``, a unique ``sequence_id`` and a ``batch_id``. These two ids increase from bucket
    to bucket and are the only columns that depend on partitioning. Each task produces at most one
    batch per bucket with fewer than ``batch_tokens`` tokens.

    Null or empty text yields only ``end_id``. Rows are packed independently, even with null or
    duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    configure_arrow_batch_size(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    # Sort to keep ids deterministic, since a retried task may receive rows in a different order.
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_pack_batches, definition, max_length, end_id, batch_tokens),
        _SEQUENCE_SCHEMA,
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet partitioned by ``length``, with each batch's rows contiguous."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(path)


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Decompose ``n_tokens`` into the fewest powers of two up to ``max_length``, largest first."""
    n_full_chunks, remainder = divmod(n_tokens, max_length)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * n_full_chunks + powers


def _pack_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batch_tokens: int,
    batches: Batches,
) -> Batches:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    encoder, bucket_sizes = None, Counter()
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        encoder = encoder or BatchEncoder(definition.value)
        row_indices, metadata, payloads = [], [], []
        for row_index, token_ids in enumerate(encoder.encode(batch["text"])):
            doc_bytes = token_ids.astype("<u4", copy=False).tobytes() + end_id.to_bytes(
                4, "little"
            )
            start, n_tokens = 0, len(token_ids) + 1
            for length in piece_lengths(n_tokens, max_length):
                base_id = (
                    (length.bit_length() - 1) << _TASK_BITS | partition_id
                ) << _COUNTER_BITS
                sequence_index = bucket_sizes[length]
                batch_id = base_id + sequence_index * length // batch_tokens
                row_indices.append(row_index)
                metadata.append(
                    (start, length, n_tokens, base_id + sequence_index, batch_id)
                )
                payloads.append(doc_bytes[4 * start : 4 * (start + length)])
                bucket_sizes[length] += 1
                start += length
        columns = [
            batch["doc_id"].take(row_indices),
            *np.transpose(metadata),
            pa.array(payloads),
        ]
        yield pa.record_batch(columns, names=["doc_id", *_NUMERIC_COLUMNS, "ids"])
