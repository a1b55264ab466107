"""Shuffle k-mers in packed buckets, since most occur only once and do not justify a row each."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from showtally.llm.batches import lengths_to_offsets
from showtally.llm.extension import run_boundaries

PACKED_SCHEMA = "bucket long, size long, entries binary"


def bucket_count(spark: SparkSession, text_bytes: int, bytes_per_bucket: int) -> int:
    """Return the number of buckets needed to limit bucket size and use all cores."""
    return max(
        math.ceil(text_bytes / bytes_per_bucket), spark.sparkContext.defaultParallelism
    )


def pack(entries: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack entries into one row per bucket, transposing their bytes for much better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    byte_matrix = (
        entries.view(np.uint8).reshape(-1, entries.itemsize).take(order, axis=0)
    )
    boundaries = run_boundaries(buckets[order])
    codec = pa.Codec("zstd")
    packed = [
        codec.compress(byte_matrix[a:b].T.ravel(), asbytes=True)
        for a, b in pairwise(boundaries)
    ]
    return pa.table(
        {
            "bucket": buckets[order[boundaries[:-1]]].astype(np.int64),
            "size": np.diff(boundaries) * entries.itemsize,
            "entries": pa.array(packed, pa.binary()),
        }
    )


def unpack(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress and concatenate the entries from all rows of a bucket."""
    codec = pa.Codec("zstd")
    byte_matrices = [
        np.frombuffer(codec.decompress(packed, size), np.uint8).reshape(
            dtype.itemsize, -1
        )
        for packed, size in zip(
            bucket["entries"].to_pylist(), bucket["size"].to_pylist()
        )
    ]
    return np.hstack(byte_matrices).T.ravel().view(dtype)


def _group_kmers(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal k-mers, and the size of each group.

    Sorting with the index packed into the low bits is much faster than ``argsort``. This discards
    the high bits, so the rare case of k-mers that differ only there falls back to ``argsort``.
    """
    index_bits = len(kmers).bit_length()
    keys = np.sort(
        kmers.astype(np.int64, copy=False) << index_bits | np.arange(len(kmers))
    )
    order = keys & ((1 << index_bits) - 1)
    boundaries = run_boundaries(kmers[order])
    keys >>= index_bits
    if len(boundaries) - 2 > np.count_nonzero(keys[1:] != keys[:-1]):
        order = np.argsort(kmers)
        boundaries = run_boundaries(kmers[order])
    return order, np.diff(boundaries)


def shared_kmer_masks(
    entries: np.ndarray, kmers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries whose k-mer occurs in multiple documents, and in an earlier one."""
    order, sizes = _group_kmers(kmers)
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    doc_ids = entries["doc_id"][order]
    starts = lengths_to_offsets(sizes)[:-1]
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    is_shared, in_earlier_doc = np.zeros((2, len(kmers)), bool)
    is_shared[order] = np.repeat(
        min_doc_ids < np.maximum.reduceat(doc_ids, starts), sizes
    )
    in_earlier_doc[order] = np.repeat(min_doc_ids, sizes) < doc_ids
    return is_shared, in_earlier_doc
