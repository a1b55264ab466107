"""Exhaustive search for passages missed by sparse seeding and single-candidate matching.

Every k-mer in the corpus is checked for a duplicate in another document, using packed buckets
rather than one row per k-mer. Only spans with a high enough density of shared k-mers can contain a
passage or its source. Each span that still has unmatched words (words outside all known passages,
flagged in ``is_open``) is then compared with candidate source spans from earlier documents.
:mod:`showtally.llm.families` groups these spans into bounded-size tiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from showtally.llm.batches import Batches, split_batches_by_bytes, lengths_to_offsets
from showtally.llm.chaining import Passage, kmer_hashes, merged, word_codes
from showtally.llm.extension import (
    PassageCriteria,
    Run,
    can_contain_duplicate,
    find_passages_between,
    find_candidate_spans,
    run_boundaries,
    run_length_encode,
)
from showtally.llm.families import assign_comparison_tiles, unpack_unmatched_mask
from showtally.llm.kmer_buckets import (
    PACKED_SCHEMA,
    bucket_count,
    pack,
    shared_kmer_masks,
    unpack,
)
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import delete_staged, stage, tidy

_MAX_BATCH_TEXT_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_ANCHOR_BATCH_SIZE = 100_000
_MAX_CACHED_RUNS = 100_000
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("position", "<i4"), ("kmer", "<u4")])
_SPAN_SCHEMA = "doc_id long, start long, words binary, is_open binary"
_CANDIDATE_RANGES_SCHEMA = (
    "doc_id long, sources array<array<long>>, copies array<array<long>>"
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "source_id", *Passage._fields], pa.int64())
    | {"identity": pa.float64()}
)


@tidy
def add_edited_passages(
    texts: DataFrame, text_bytes: int, passages: DataFrame, criteria: PassageCriteria
) -> DataFrame:
    """Add passages covering new words to ``passages``. Expects binary texts with unique ids."""
    ranges = passages.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("ranges")
    )
    ranges = stage(ranges)
    dense_spans = stage(
        _find_dense_spans(texts, text_bytes, criteria).join(ranges, "doc_id", "left")
    )
    excerpts = stage(
        texts.join(dense_spans, "doc_id").mapInArrow(_extract_excerpts, _SPAN_SCHEMA)
    )
    copies = excerpts.filter("is_open IS NOT NULL")
    if copies.isEmpty():
        return passages
    sources = (
        excerpts.filter("is_open IS NULL")
        .groupBy("words")
        .agg(F.min(struct("doc_id", "start")).alias("first"))
        .select("first.*", "words")
    )
    spans = copies.unionByName(sources, allowMissingColumns=True)
    spans = stage(spans.withColumn("id", monotonically_increasing_id()))
    delete_staged(dense_spans, excerpts)
    new_passages = (
        assign_comparison_tiles(spans, criteria)
        .repartition(get_shuffle_partitions(texts.sparkSession), "family", "tile")
        .groupBy("family", "tile")
        .applyInArrow(lambda tile: _search_tile(tile, criteria), passages.schema)
    )
    return passages.union(
        new_passages.groupBy("doc_id")
        .agg(sort_array(collect_list(struct(*passages.columns))).alias("found"))
        .join(ranges, "doc_id", "left")
        .mapInArrow(_keep_earliest_source, passages.schema)
    )


def _find_dense_spans(
    texts: DataFrame, text_bytes: int, criteria: PassageCriteria
) -> DataFrame:
    """Return the candidate ``sources`` and ``copies`` spans for each document that has any."""
    n_buckets = bucket_count(texts.sparkSession, text_bytes, _TEXT_BYTES_PER_BUCKET)
    return (
        texts.mapInArrow(partial(_bucket_kmers, criteria.k, n_buckets), PACKED_SCHEMA)
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_shared_kmers(bucket, n_buckets), PACKED_SCHEMA
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_spans_in_bucket(bucket, criteria),
            _CANDIDATE_RANGES_SCHEMA,
        )
    )


def _bucket_kmers(k: int, n_buckets: int, batches: Batches) -> Batches:
    """Hash-partition all k-mers into buckets. A collision only adds an extra span to search.

    K-mers shared within the batch are flagged by storing the bitwise complement of their position.
    The earliest document represents them in the hash bucket. Later occurrences are spread across
    buckets as k-mer 0, so that frequent k-mers do not cause skew.
    """
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        kmers_per_text = [kmer_hashes(words, k) for words in word_codes(batch["text"])]
        kmers = np.concatenate(kmers_per_text)
        lengths = list(map(len, kmers_per_text))
        entries = np.empty(len(kmers), _ENTRY_DTYPE)
        entries["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), lengths)
        indices = np.arange(len(kmers))
        positions = indices - np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
        is_shared, seen_earlier = shared_kmer_masks(entries, kmers)
        entries["position"] = np.where(is_shared, ~positions, positions)
        entries["kmer"] = np.where(seen_earlier, 0, kmers)
        yield from pack(
            entries, np.where(seen_earlier, indices, kmers >> 32) % n_buckets
        ).to_batches()


def _find_shared_kmers(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Find the positions of k-mers shared by multiple documents and rebucket them by document.

    In the output, the ``kmer`` field is reused to flag k-mers that occur in an earlier document.
    """
    entries = unpack(bucket, _ENTRY_DTYPE)
    kmers = entries["kmer"].copy()
    is_shared, seen_earlier = shared_kmer_masks(entries, kmers)
    shared_idx = np.flatnonzero(is_shared | (entries["position"] < 0))
    entries = entries.take(shared_idx)
    entries["position"] = np.maximum(entries["position"], ~entries["position"])
    entries["kmer"] = (seen_earlier | (kmers == 0))[shared_idx]
    return pack(
        entries, (kmer_hashes(entries["doc_id"].astype(np.uint64), 1) >> 32) % n_buckets
    )


def _find_spans_in_bucket(bucket: pa.Table, criteria: PassageCriteria) -> pa.Table:
    entries = unpack(bucket, _ENTRY_DTYPE)
    doc_ids = pa.array(entries["doc_id"]).dictionary_encode()
    packed_positions = (
        doc_ids.indices.to_numpy().astype(np.int64) << 32 | entries["position"]
    )
    sources = find_candidate_spans(np.sort(packed_positions), criteria)
    copies = find_candidate_spans(
        np.sort(packed_positions[entries["kmer"] > 0]), criteria
    )
    copies = copies[copies[:, 1] - copies[:, 0] >= criteria.min_words]
    spans_by_doc = defaultdict(lambda: ([], []))
    for side, spans in enumerate([sources, copies]):
        doc_indices, ranges = np.divmod(spans, 1 << 32)
        for doc_idx, span in zip(doc_indices[:, 0].tolist(), ranges.tolist()):
            spans_by_doc[doc_idx][side].append(span)
    spans_type = pa.list_(pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": doc_ids.dictionary.take(pa.array(spans_by_doc, pa.int64())),
            "sources": pa.array(
                [sides[0] for sides in spans_by_doc.values()], spans_type
            ),
            "copies": pa.array(
                [sides[1] for sides in spans_by_doc.values()], spans_type
            ),
        }
    )


def _extract_excerpts(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        excerpts = []
        rows = batch.drop_columns("text").to_pylist()
        for row, codes in zip(rows, word_codes(batch["text"])):
            words = codes.astype(np.uint32)
            is_unmatched = np.ones(len(words), bool)
            for start, end in row["ranges"] or []:
                is_unmatched[start:end] = False
            for start, end in row["sources"]:
                excerpts.append(
                    (row["doc_id"], start, words[start:end].tobytes(), None)
                )
            for start, end in row["copies"]:
                if is_unmatched[start:end].any():
                    bitmask = np.packbits(is_unmatched[start:end]).tobytes()
                    excerpts.append(
                        (row["doc_id"], start, words[start:end].tobytes(), bitmask)
                    )
        columns = map(
            pa.array, zip(*excerpts), [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        )
        yield pa.record_batch(
            list(columns), names=["doc_id", "start", "words", "is_open"]
        )


class _SourceIndex:
    """Inverted k-mer index over a tile's source spans, which are numbered in document order."""

    def __init__(self, spans: list[dict], criteria: PassageCriteria):
        self.criteria = criteria
        self.stretches = sorted(spans, key=lambda row: (row["doc_id"], row["start"]))
        self.ids = np.array([row["doc_id"] for row in self.stretches])
        self.words = [np.frombuffer(row["words"], np.uint32) for row in self.stretches]
        kmers = [
            kmer_hashes(words.astype(np.uint64), criteria.k) for words in self.words
        ]
        self.kmers, ranks = np.unique(np.concatenate(kmers), return_inverse=True)
        source_indices = np.repeat(np.arange(len(kmers)), list(map(len, kmers)))
        keys = np.sort(ranks << 32 | source_indices)
        self.keys = keys[run_boundaries(keys)[:-1]]
        self.holders = self.keys.astype(np.int32)
        self.runs, self.room = {}, _MAX_CACHED_RUNS

    def passages_of(self, copy: dict) -> Iterator[tuple[dict, Passage]]:
        """Yield a passage from the earliest source for each unmatched word that belongs to one."""
        words = np.frombuffer(copy["words"], np.uint32)
        is_unmatched = unpack_unmatched_mask(copy["is_open"], len(words))
        encode_range = lru_cache(8)(
            lambda start, end: run_length_encode(words[start:end], start)
        )
        for candidates in self._candidates(copy["doc_id"], words, is_unmatched):
            while len(candidates):
                (source_idx, start, end), candidates = (
                    candidates[0].tolist(),
                    candidates[1:],
                )
                pair = encode_range(start, end), self._runs_of(source_idx)
                if passages := list(
                    find_passages_between(*pair, is_unmatched, self.criteria)
                ):
                    yield from (
                        (self.stretches[source_idx], passage) for passage in passages
                    )
                    is_viable = can_contain_duplicate(
                        candidates[:, 1:], is_unmatched, self.criteria
                    )
                    candidates = candidates[is_viable]

    def _runs_of(self, source_idx: int) -> list[Run]:
        """Return a source's run-length encoding, caching it for later copies if capacity allows."""
        if (runs := self.runs.get(source_idx)) is None:
            runs = run_length_encode(self.words[source_idx])
            if len(runs) <= self.room:
                self.runs[source_idx], self.room = runs, self.room - len(runs)
        return runs

    def _candidates(
        self, doc_id: int, words: np.ndarray, is_unmatched: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of earlier sources in order, each paired with a word range it may match."""
        kmers = kmer_hashes(words.astype(np.uint64), self.criteria.k)
        boundaries = run_boundaries(kmers)
        kmers = kmers[boundaries[:-1]]
        ranks = self.kmers.searchsorted(kmers)
        runs = np.flatnonzero(self.kmers.take(ranks, mode="clip") == kmers)
        keys = ranks[runs] << 32
        pending_ranges = [(0, int(self.ids.searchsorted(doc_id)))]
        while pending_ranges and is_unmatched.any():
            low, high = pending_ranges.pop()
            starts = self.keys.searchsorted(keys + low)
            counts = self.keys.searchsorted(keys + high) - starts
            is_boundary = _boundary_kmer_mask(is_unmatched, self.criteria.k)
            is_boundary = np.logical_or.reduceat(is_boundary, boundaries[:-1])[runs]
            n_anchors = counts.sum()
            n_probes = counts[is_boundary].sum() * len(keys)
            if min(n_anchors, n_probes) > _ANCHOR_BATCH_SIZE and high - low > 1:
                pending_ranges += [((low + high) // 2, high), (low, (low + high) // 2)]
            elif n_probes >= n_anchors > 0:
                source_indices = self._holders(starts, counts)
                yield self._dense(
                    source_indices, np.repeat(runs, counts), boundaries, is_unmatched
                )
            elif n_probes:
                source_indices = np.unique(
                    self._holders(starts[is_boundary], counts[is_boundary])
                )
                probes = keys[:, None] + source_indices
                is_hit = (
                    self.keys.take(self.keys.searchsorted(probes), mode="clip")
                    == probes
                )
                hit_kmers, hit_sources = np.nonzero(is_hit)
                yield self._dense(
                    source_indices[hit_sources],
                    runs[hit_kmers],
                    boundaries,
                    is_unmatched,
                )

    def _holders(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(counts)
        return self.holders[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        ]

    def _dense(
        self,
        source_indices: np.ndarray,
        runs: np.ndarray,
        boundaries: np.ndarray,
        is_unmatched: np.ndarray,
    ) -> np.ndarray:
        """Return ranges with unmatched words where one source shares enough k-mers for a passage."""
        anchors = np.sort(source_indices.astype(np.int64) << 32 | runs)
        runs = anchors.astype(np.int32)
        packed_positions = anchors - runs + boundaries[runs]
        lengths = np.diff(boundaries)[runs]
        sources, ranges = np.divmod(
            find_candidate_spans(packed_positions, self.criteria, lengths), 1 << 32
        )
        is_viable = can_contain_duplicate(ranges, is_unmatched, self.criteria)
        return np.column_stack([sources[is_viable, 0], ranges[is_viable]])


def _boundary_kmer_mask(is_unmatched: np.ndarray, k: int) -> np.ndarray:
    """Flag k-mers so that every passage with an unmatched word starts or ends with one of them."""
    cumulative_unmatched = lengths_to_offsets(is_unmatched)
    is_boundary = cumulative_unmatched[k:] > cumulative_unmatched[:-k]
    # A passage may also span the gap between two known passages and end anywhere after it.
    if len(gap_boundaries := np.flatnonzero(is_unmatched[1:] & ~is_unmatched[:-1])):
        is_boundary[gap_boundaries[0] :] = True
    return is_boundary


def _search_tile(tile: pa.Table, criteria: PassageCriteria) -> pa.Table:
    spans = tile.select(["doc_id", "start", "words", "is_open"]).to_pylist()
    source_index = _SourceIndex(
        [row for row in spans if row["is_open"] is None], criteria
    )
    passages = [
        {
            "doc_id": copy["doc_id"],
            "source_id": source["doc_id"],
            "start": copy["start"] + passage.start,
            "end": copy["start"] + passage.end,
            "source_start": source["start"] + passage.source_start,
            "source_end": source["start"] + passage.source_end,
            "identity": passage.identity,
        }
        for copy in spans
        if copy["is_open"] is not None
        for source, passage in source_index.passages_of(copy)
    ]
    return pa.Table.from_pylist(passages, _PASSAGE_SCHEMA)


def _keep_earliest_source(batches: Batches) -> Batches:
    """Drop passages whose words are already covered by an earlier source from another tile."""
    for batch in batches:
        deduplicated = []
        for row in batch.to_pylist():
            covered = merged(row["ranges"] or [])
            for passage in row["found"]:
                if (
                    extended := merged([*covered, [passage["start"], passage["end"]]])
                ) != covered:
                    covered = extended
                    deduplicated.append(passage)
        if deduplicated:
            yield pa.RecordBatch.from_pylist(deduplicated)
