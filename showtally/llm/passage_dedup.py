"""Detect and remove exact and near-duplicate passages across documents.

Seeds are word k-mers. Each seed is joined only to its first occurrence in the corpus, so the number
of matches is linear, not quadratic, in the number of copies. Matches between two documents are
chained, and the words along each chain are aligned. Alignment shuffles only these excerpts, never
whole source documents.

A passage can be missed when earlier short quotations of it contain the first occurrence of each of
its seeds. A second pass therefore reseeds spans where all seeds repeat but no passage was found,
using every k-mer of the minimum passage length. The first occurrence of such a seed is always a
valid source.

Both passes are fast paths that find most duplicates cheaply. The remaining words are searched
exhaustively by :mod:`showtally.llm.edited_passages`, using seeds that every passage must contain.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from showtally.llm import chaining
from showtally.llm.batches import (
    Batches,
    split_batches_by_bytes,
    iter_struct_groups,
    configure_arrow_batch_size,
    to_list_array,
    iter_row_arrays,
)
from showtally.llm.corpus import (
    nest_rows,
    deduplicate_by_id,
    unnest_rows,
    text_or_empty,
)
from showtally.llm.edited_passages import add_edited_passages
from showtally.llm.extension import PassageCriteria
from showtally.llm.kmer_buckets import (
    PACKED_SCHEMA,
    bucket_count,
    pack,
    shared_kmer_masks,
    unpack,
)
from showtally.operators.skew import lookup, split_groups
from showtally.sources.scratch import delete_staged, stage

_MAX_BATCH_TEXT_BYTES = 4 << 20
_MAX_BATCH_EXCERPT_BYTES = 4 << 20
_REQUESTS_PER_ROW = 1000
# Multiplied by the window size, since larger windows produce fewer seeds.
_TEXT_BYTES_PER_BUCKET = 3 << 20
_SEED_DTYPE = np.dtype([("doc_id", "<i8"), ("seed", "<i8"), ("position", "<i4")])
_SEED_SCHEMA = "doc_id long, seed long, position int"
_CHAIN_SCHEMA = (
    "doc_id long, source_id long, positions array<int>, source_positions array<int>"
)
_PASSAGE_SCHEMA = (
    "doc_id long, source_id long, start long, end long, source_start long, source_end long, "
    "identity double"
)


def find_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 8,
    window: int = 12,
) -> DataFrame:
    """Return one row per passage shared with a document that has a smaller id (``source_id``).

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based, end-exclusive word
    offsets, and ``identity`` is the fraction of the alignment that matches. Matching ignores
    whitespace and ASCII case. Outside the returned passages, no two documents share ``min_words``
    consecutive words. An edited passage is found regardless of how its edits are distributed,
    provided every prefix and suffix meets ``min_identity`` and no segment costs more than twelve
    consecutive edits. ``seed_words`` and ``window`` only tune the initial fast path. Passages may
    overlap.

    Null, empty and short texts have no passages. Rows with a null id are dropped, and duplicate ids
    resolve to the text that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = _ensure_unique_ids(
        documents.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
    )
    # Words of context to align around a chain's seeds: enough to cover a passage from either end.
    margin = min_words + seed_words + window
    align = partial(
        _align_chains, margin=margin, min_words=min_words, min_identity=min_identity
    )
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    chains = _build_chains(
        _find_shared_seeds(texts, text_bytes, seed_words, window), margin
    )
    passages = align(chains, texts)
    unmatched_spans = stage(
        _find_unmatched_spans(chains, passages, seed_words, window, min_words)
    )
    delete_staged(chains)

    if not unmatched_spans.isEmpty():
        candidates = stage(texts.join(unmatched_spans, "doc_id"))
        chains = _build_chains(
            candidates.mapInArrow(partial(_seed_spans, min_words), _SEED_SCHEMA), margin
        )
        passages = passages.union(
            align(chains, candidates.drop("stretches"))
        ).distinct()
        delete_staged(candidates, chains)
    delete_staged(unmatched_spans)
    return add_edited_passages(
        texts, text_bytes, passages, PassageCriteria(min_words, min_identity)
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from ``text``, returning one row per id with all columns.

    The first document containing a passage is never flagged as a duplicate, so it keeps the
    passage. Adds ``spans`` (the removed ranges, as code point offsets into the original text),
    ``removed_words`` and ``source_ids`` (the documents that still contain the passages),
    overwriting any columns with those names. Null texts stay null.
    """

    @arrow_udf(
        "text string, spans array<struct<start: long, end: long>>, removed_words long"
    )
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        result_type = pa.struct(
            {
                "text": pa.string(),
                "spans": pa.list_(span_type),
                "removed_words": pa.int64(),
            }
        )
        return pa.array(
            (_remove_word_ranges(t.as_py(), r.as_py()) for t, r in zip(texts, ranges)),
            result_type,
        )

    configure_arrow_batch_size(documents.sparkSession)
    ranges_by_doc = passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("ranges"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    df = nest_rows(documents, "doc_id", "text")
    df = df.withColumn("row", col("row").withField("text", lit("")))
    df = _ensure_unique_ids(df).join(stage(ranges_by_doc), "doc_id", "left")
    df = df.withColumn(
        "cut", remove_ranges_udf(when(isnotnull("ranges"), col("text")), "ranges")
    )
    return unnest_rows(
        df,
        text=coalesce("cut.text", "text"),
        spans=col("cut.spans"),
        removed_words=col("cut.removed_words"),
        source_ids=coalesce("source_ids", array()),
    )


def _ensure_unique_ids(df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_by_id`, but skip sorting the texts if ids are already unique."""
    df = df.filter("doc_id IS NOT NULL")
    duplicate_ids = df.groupBy("doc_id").count().filter("count > 1")
    return df if duplicate_ids.isEmpty() else deduplicate_by_id(df)


def _find_shared_seeds(
    texts: DataFrame, text_bytes: int, seed_words: int, window: int
) -> DataFrame:
    """Return every occurrence of seeds found in multiple documents, since only those can match."""
    n_buckets = bucket_count(
        texts.sparkSession, text_bytes, window * _TEXT_BYTES_PER_BUCKET
    )
    return (
        texts.mapInArrow(
            partial(_bucket_seeds, seed_words, window, n_buckets), PACKED_SCHEMA
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_seeds, _SEED_SCHEMA)
    )


def _build_chains(seeds: DataFrame, margin: int) -> DataFrame:
    """Build and stage anchor chains from each document to those where its seeds first occur.

    A document can be its own source.
    """
    seeds = stage(seeds)
    chains = stage(
        _build_anchors(seeds)
        .groupBy("doc_id", "source_id")
        .agg(collect_list(struct("position", "source_position")).alias("anchors"))
        .mapInArrow(partial(_chain_batches, 2 * margin), _CHAIN_SCHEMA)
        .withColumn("chain_id", monotonically_increasing_id())
    )
    delete_staged(seeds)
    return chains


def _align_chains(
    chains: DataFrame,
    texts: DataFrame,
    margin: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Align chains whose source is an earlier document and stage the resulting passages."""
    chains = chains.filter("source_id < doc_id")
    excerpts = stage(_extract_excerpts(chains, texts, margin))
    copy_excerpts = excerpts.filter("is_copy").selectExpr("chain_id", "words")
    source_excerpts = excerpts.filter("NOT is_copy").selectExpr(
        "chain_id", "words AS source_words"
    )
    passages = stage(
        chains.join(copy_excerpts, "chain_id")
        .join(source_excerpts, "chain_id")
        .mapInArrow(
            partial(_align_batches, margin, min_words, min_identity), _PASSAGE_SCHEMA
        )
        .distinct()
    )
    delete_staged(excerpts)
    return passages


def _find_unmatched_spans(
    chains: DataFrame, passages: DataFrame, seed_words: int, window: int, min_words: int
) -> DataFrame:
    """Return spans (``stretches``) that may contain a missed passage, per affected document."""

    @arrow_udf("array<array<int>>")
    def unmatched_spans_udf(anchor_positions: pa.Array, ranges: pa.Array) -> pa.Array:
        find_spans = partial(
            chaining.unexplained_stretches,
            k=seed_words,
            window=window,
            min_words=min_words,
        )
        spans = [
            list(find_spans(*row))
            for row in zip(iter_row_arrays(anchor_positions), ranges.to_pylist())
        ]
        return pa.array(spans, pa.list_(pa.list_(pa.int32())))

    ranges = passages.select("doc_id", array("start", "end").alias("range"))
    return (
        chains.unionByName(ranges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            flatten(collect_list("positions")).alias("anchored"),
            collect_list("range").alias("ranges"),
        )
        .select(
            "doc_id",
            explode(unmatched_spans_udf("anchored", "ranges")).alias("stretch"),
        )
        .groupBy("doc_id")
        .agg(collect_list("stretch").alias("stretches"))
    )


def _build_anchors(seeds: DataFrame) -> DataFrame:
    """Join each later occurrence of a seed found in multiple documents to its first occurrence."""
    first_occurrences = stage(
        seeds.groupBy("seed")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("first.doc_id < last_id")
        .selectExpr(
            "seed", "first.doc_id AS source_id", "first.position AS source_position"
        )
    )
    matches = lookup(seeds, first_occurrences, ["seed"], "doc_id")
    return matches.filter("source_id < doc_id OR source_position < position")


def _extract_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Extract the hashed ``words`` around each chain from both the copy and its source."""
    unpivot_expr = (
        "stack(2, true, doc_id, positions, false, source_id, source_positions)"
    )
    requests = chains.selectExpr(
        "chain_id", f"{unpivot_expr} AS (is_copy, doc_id, positions)"
    ).selectExpr(
        "doc_id",
        "chain_id",
        "is_copy",
        f"greatest(array_min(positions) - {margin}, 0) AS start",
        f"array_max(positions) + {margin} AS end",
    )
    grouped_requests = stage(
        split_groups(requests, ["doc_id"], xxhash64("chain_id"), _REQUESTS_PER_ROW)
        .groupBy("doc_id", "part")
        .agg(
            collect_list(struct("chain_id", "is_copy", "start", "end")).alias(
                "requests"
            )
        )
    )
    return lookup(grouped_requests, texts, ["doc_id"], "part").mapInArrow(
        _excerpt_batches, "chain_id long, is_copy boolean, words binary"
    )


def _bucket_seeds(
    seed_words: int, window: int, n_buckets: int, batches: Batches
) -> Batches:
    """Extract seeds and hash-partition them into buckets.

    Seeds shared by multiple documents in a batch are flagged by bitwise-complementing their
    position. Only the first document's entries go to the seed's hash bucket. The rest are spread
    across buckets to avoid skew.
    """
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        hashed_texts = chaining.batch_word_hashes(batch["text"])
        seeds, positions = zip(
            *(chaining.minimizers(words, seed_words, window) for words in hashed_texts)
        )
        entries = _build_seed_entries(batch["doc_id"], seeds, positions)
        hashes = entries["seed"].copy()
        is_shared, is_later_doc = shared_kmer_masks(entries, hashes)
        entries["position"][is_shared] ^= -1
        buckets = (
            np.where(is_later_doc, np.arange(len(hashes)), hashes >> 24) % n_buckets
        )
        yield from pack(entries, buckets).to_batches()


def _filter_shared_seeds(bucket: pa.Table) -> pa.Table:
    entries = unpack(bucket, _SEED_DTYPE)
    is_shared, _ = shared_kmer_masks(entries, entries["seed"].copy())
    entries = entries.take(np.flatnonzero(is_shared | (entries["position"] < 0)))
    entries["position"] = np.maximum(entries["position"], ~entries["position"])
    return _seed_entries_to_table(entries)


def _build_seed_entries(
    doc_ids: pa.Array, seeds: Sequence, positions: Sequence
) -> np.ndarray:
    """Flatten per-document seeds and positions into a structured array with one entry per seed."""
    lengths = list(map(len, seeds))
    entries = np.empty(sum(lengths), _SEED_DTYPE)
    entries["doc_id"] = np.repeat(doc_ids.to_numpy(), lengths)
    entries["seed"], entries["position"] = np.concatenate(seeds), np.concatenate(
        positions
    )
    return entries


def _seed_entries_to_table(entries: np.ndarray) -> pa.Table:
    return pa.table({name: entries[name].copy() for name in _SEED_DTYPE.names})


def _seed_spans(min_words: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        kmers = (
            chaining.all_kmers(
                chaining.word_hashes(row["text"]), min_words, row["stretches"]
            )
            for row in batch.to_pylist()
        )
        yield from _seed_entries_to_table(
            _build_seed_entries(batch["doc_id"], *zip(*kmers))
        ).to_batches()


def _chain_batches(max_gap: int, batches: Batches) -> Batches:
    for batch in batches:
        row_indices, chains = [], []
        for row_idx, group in enumerate(iter_struct_groups(batch["anchors"])):
            anchors = set(
                zip(group["position"].tolist(), group["source_position"].tolist())
            )
            for chain in chaining.find_chains(list(anchors), max_gap):
                row_indices.append(row_idx)
                chains.append(np.array(chain, np.int32))
        yield (
            batch.select(["doc_id", "source_id"])
            .take(row_indices)
            .append_column(
                "positions", to_list_array([chain[:, 0] for chain in chains])
            )
            .append_column(
                "source_positions", to_list_array([chain[:, 1] for chain in chains])
            )
        )


def _excerpt_batches(batches: Batches) -> Batches:
    excerpts, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(batches, "text", _MAX_BATCH_TEXT_BYTES):
        encoded_texts = chaining.word_codes(batch["text"])
        for codes, requests in zip(
            encoded_texts, iter_struct_groups(batch["requests"])
        ):
            words = codes.astype(np.uint32)
            fields = (field.tolist() for field in requests.values())
            for chain_id, is_copy, start, end in zip(*fields):
                excerpt = words[start:end].tobytes()
                excerpts.append(
                    {"chain_id": chain_id, "is_copy": is_copy, "words": excerpt}
                )
                if (
                    buffered_bytes := buffered_bytes + len(excerpt)
                ) > _MAX_BATCH_EXCERPT_BYTES:
                    yield pa.RecordBatch.from_pylist(excerpts)
                    excerpts, buffered_bytes = [], 0
    if excerpts:
        yield pa.RecordBatch.from_pylist(excerpts)


def _align_batches(
    margin: int, min_words: int, min_identity: float, batches: Batches
) -> Batches:
    def decode_excerpts(
        excerpts: pa.Array, chains: pa.Array
    ) -> Iterator[tuple[int, list[int], list[int]]]:
        for words, positions in zip(excerpts.to_pylist(), iter_row_arrays(chains)):
            offset = max(positions.item(0) - margin, 0)
            yield offset, np.frombuffer(words, np.uint32).tolist(), (
                positions - offset
            ).tolist()

    for batch in split_batches_by_bytes(batches, "words", _MAX_BATCH_EXCERPT_BYTES):
        passages = []
        for (
            ids,
            (offset, copy_words, positions),
            (source_offset, source_words, source_positions),
        ) in zip(
            batch.select(["doc_id", "source_id"]).to_pylist(),
            decode_excerpts(batch["words"], batch["positions"]),
            decode_excerpts(batch["source_words"], batch["source_positions"]),
        ):
            chain = list(zip(positions, source_positions))
            passages += (
                {
                    **ids,
                    "start": offset + alignment.start,
                    "end": offset + alignment.end,
                    "source_start": source_offset + alignment.source_start,
                    "source_end": source_offset + alignment.source_end,
                    "identity": alignment.identity,
                }
                for alignment in chaining.align(
                    copy_words, source_words, chain, min_words, min_identity
                )
            )
        if passages:
            yield pa.RecordBatch.from_pylist(passages)


def _remove_word_ranges(
    text: str | None, ranges: list[list[int]] | None
) -> tuple[str | None, list, int]:
    """Merge overlapping or adjacent word ranges and remove them, keeping surrounding whitespace."""
    if text is None:
        return None, [], 0
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_whitespace = (code_points == ord(" ")) | (
        (code_points >= ord("\t")) & (code_points <= ord("\r"))
    )
    word_spans = (is_whitespace[1:] != is_whitespace[:-1]).nonzero()[0].reshape(-1, 2)
    runs = [
        run
        for start, end in chaining.merged(ranges)
        if len(run := word_spans[start:end])
    ]
    spans = [(run.item(0), run.item(-1)) for run in runs]
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    cleaned_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return cleaned_text, spans, sum(map(len, runs))
