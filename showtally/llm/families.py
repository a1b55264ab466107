"""Candidate blocking: group each potential copy with only the spans that could be its source.

The blocking key is the ``family`` of a k-mer: the id of the first document that contains it. This
keeps the k-mers of one original text or boilerplate line together. A copy's most frequent k-mers
are pruned as long as they alone cannot form a passage with an unmatched word. The remaining k-mers
are its probes, and every true source contains at least one. The copy is assigned only to the
families of its probes, as are the sources that contain them.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from showtally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    iter_struct_groups,
    to_list_array,
)
from showtally.llm.chaining import kmer_hashes
from showtally.llm.extension import (
    PassageCriteria,
    can_contain_duplicate,
    find_candidate_spans,
    run_boundaries,
)
from showtally.sources.scratch import delete_staged, stage

_WORD_BYTES_AT_ONCE = 1 << 20
_COPY_TILE_BYTES = 1 << 20
_SOURCE_TILE_BYTES = 6 << 20


def assign_comparison_tiles(spans: DataFrame, criteria: PassageCriteria) -> DataFrame:
    """Replicate each span to every ``family`` and ``tile`` in which it must be compared.

    Spans have a unique ``id``. Copies flag their unmatched words in ``is_open``, which is null for
    sources. In a large family both copies and sources are split into chunks, and each tile pairs
    one copy chunk with one source chunk.
    """
    sizes = spans.selectExpr(
        "id", "is_open IS NOT NULL AS is_copy", "length(words) AS size"
    )
    assignments = stage(
        _find_candidate_families(spans, criteria).join(sizes.hint("shuffle_hash"), "id")
    )
    grid_shapes = assignments.groupBy("family").agg(
        expr(f"ceil(sum(IF(is_copy, size, 0)) / {_COPY_TILE_BYTES}) AS height"),
        expr(f"ceil(sum(IF(is_copy, 0, size)) / {_SOURCE_TILE_BYTES}) AS width"),
    )
    row_tiles = (
        "transform(sequence(0, width - 1), n -> pmod(xxhash64(id), height) * width + n)"
    )
    column_tiles = (
        "transform(sequence(0, height - 1), n -> n * width + pmod(xxhash64(id), width))"
    )
    tiles = assignments.join(grid_shapes, "family").selectExpr(
        "id", "family", f"explode(IF(is_copy, {row_tiles}, {column_tiles})) AS tile"
    )
    return spans.join(tiles.hint("shuffle_hash"), "id")


def unpack_unmatched_mask(packed_mask: bytes, n_words: int) -> np.ndarray:
    """Unpack a copy's ``is_open`` bitmap into a boolean mask of its unmatched words."""
    return np.unpackbits(np.frombuffer(packed_mask, np.uint8), count=n_words) > 0


def _find_candidate_families(spans: DataFrame, criteria: PassageCriteria) -> DataFrame:
    """Return the distinct (``id``, ``family``) pairs that assign spans to families."""
    copies = spans.filter("is_open IS NOT NULL")
    copy_kmers = stage(_explode_kmers(copies, criteria.k))
    source_kmers = _explode_kmers(spans.filter("is_open IS NULL"), criteria.k)
    shared_kmers = stage(
        source_kmers.join(
            copy_kmers.select("kmer").distinct().hint("shuffle_hash"), "kmer"
        )
    )
    kmer_stats = shared_kmers.groupBy("kmer").agg(
        count("*").alias("count"), F.min("doc_id").alias("family")
    )
    earlier_kmers = (
        copy_kmers.join(kmer_stats.hint("shuffle_hash"), "kmer")
        .filter("family < doc_id")
        .groupBy("id")
        .agg(collect_list(struct(*kmer_stats.columns)).alias("kmers"))
    )
    probes = stage(
        copies.join(earlier_kmers.hint("merge"), "id")
        .mapInArrow(
            partial(_probe_batches, criteria),
            "id long, kmer array<long>, family array<long>",
        )
        .selectExpr("id", "inline(arrays_zip(kmer, family))")
    )
    delete_staged(copy_kmers)
    matched_sources = shared_kmers.join(
        probes.select("kmer", "family").distinct().hint("shuffle_hash"), "kmer"
    )
    return (
        probes.select("id", "family")
        .union(matched_sources.select("id", "family"))
        .distinct()
    )


def _explode_kmers(spans: DataFrame, k: int) -> DataFrame:
    """Return one row for each distinct ``kmer`` in each span."""
    schema = "id long, doc_id long, kmers array<long>"
    kmer_lists = spans.select("id", "doc_id", "words").mapInArrow(
        partial(_list_kmers, k), schema
    )
    return kmer_lists.selectExpr("id", "doc_id", "explode(kmers) AS kmer")


def _hash_kmers(words: bytes, k: int) -> np.ndarray:
    return kmer_hashes(np.frombuffer(words, np.uint32).astype(np.uint64), k)


def _list_kmers(k: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "words", _WORD_BYTES_AT_ONCE):
        sorted_kmers = (
            np.sort(_hash_kmers(words, k)) for words in batch["words"].to_pylist()
        )
        distinct_kmers = [kmers[run_boundaries(kmers)[:-1]] for kmers in sorted_kmers]
        yield batch.select(["id", "doc_id"]).append_column(
            "kmers", to_list_array(distinct_kmers)
        )


def _probe_batches(criteria: PassageCriteria, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "words", _WORD_BYTES_AT_ONCE):
        kmers, families = [], []
        copies = batch.select(["words", "is_open"]).to_pylist()
        for copy, kmer_stats in zip(copies, iter_struct_groups(batch["kmers"])):
            is_probe = _probe_mask(copy, kmer_stats, criteria)
            kmers.append(kmer_stats["kmer"][is_probe])
            families.append(kmer_stats["family"][is_probe])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "kmer": to_list_array(kmers),
                "family": to_list_array(families),
            }
        )


def _probe_mask(
    copy: dict, kmer_stats: dict[str, np.ndarray], criteria: PassageCriteria
) -> np.ndarray:
    """Return a mask of the probes among the k-mers that the copy shares with earlier documents."""
    kmers = _hash_kmers(copy["words"], criteria.k)
    is_unmatched = unpack_unmatched_mask(copy["is_open"], len(kmers) + criteria.k - 1)
    # K-mers with the same family and count usually occur in the same sources, so they share a rank.
    order = np.lexsort((kmer_stats["family"], -kmer_stats["count"]))
    is_new_rank = (np.diff(kmer_stats["family"][order]) != 0) | (
        np.diff(kmer_stats["count"][order]) != 0
    )
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = is_new_rank.cumsum()

    kmer_order = np.argsort(kmer_stats["kmer"])
    indices = kmer_order.take(
        kmer_stats["kmer"].searchsorted(kmers, sorter=kmer_order), mode="clip"
    )
    positions = np.flatnonzero(kmer_stats["kmer"][indices] == kmers)
    position_ranks = ranks[indices[positions]]

    is_pruned = np.zeros(ranks.max() + 1, bool)
    rank_ranges = [(0, len(is_pruned))]
    while rank_ranges:
        low, high = rank_ranges.pop()
        is_pruned[low:high] = True
        spans = find_candidate_spans(positions[is_pruned[position_ranks]], criteria)
        if len(spans) and can_contain_duplicate(spans, is_unmatched, criteria).any():
            is_pruned[low:high] = False
            if high - low > 1:
                rank_ranges += [((low + high) // 2, high), (low, (low + high) // 2)]
    return ~is_pruned[ranks]
