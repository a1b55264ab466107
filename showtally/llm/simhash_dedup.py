"""Near-duplicate document detection using SimHash and sharded BK-trees.

When fingerprints are split into bit blocks, two within Hamming distance r differ in at most r
blocks. Each distinct fingerprint is therefore sharded by every combination of all but r blocks, and
only fingerprints in the same shard need to be compared. Each shard is indexed by trees of bounded
size. A tree is built once and replicated to the query blocks in its shard, so a skewed shard is
split into many small searches without missing any matches.
"""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    xxhash64,
)

from showtally.llm import bk_tree
from showtally.llm.batches import Batches, configure_arrow_batch_size, to_list_array
from showtally.llm.components import connected_components, spanning_stars
from showtally.llm.corpus import filter_by_ids, text_or_empty
from showtally.operators.skew import lookup, split_groups
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage, tidy

_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_TREE_SCHEMA = (
    "shard long, part long, parts long, "
    "fingerprints array<long>, parent array<int>, distance array<int>"
)


@tidy
def find_near_copies(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    key_blocks: int | None = None,
    tree_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints match if their Hamming distance is at most ``radius``, and ``component_id`` is the
    smallest id in the connected component. ``tree_size`` and ``key_blocks`` only affect
    performance. ``tree_size`` is the approximate maximum number of fingerprints per tree. Raising
    ``key_blocks`` gives each fingerprint more, but longer, shard keys; the default comes from
    :func:`choose_key_blocks`.

    A text shorter than ``shingle_words`` is treated as a single shingle. Null texts and texts with
    no words get fingerprint 0 and are matched normally. Rows with a null id are dropped; duplicate
    rows each produce an output row. Other columns are ignored. Empty input returns no rows.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    configure_arrow_batch_size(documents.sparkSession)
    doc_fingerprints = stage(
        documents.filter("doc_id IS NOT NULL").select(
            "doc_id", simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
        )
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    n_distinct = distinct_fingerprints.count()
    masks = _key_masks(
        radius, key_blocks or choose_key_blocks(n_distinct, radius, tree_size)
    )
    trees = stage(
        _build_shard_trees(distinct_fingerprints, n_distinct, masks, tree_size)
    )
    components = connected_components(_find_near_duplicate_edges(trees, radius)).toDF(
        "fingerprint", "root"
    )

    fingerprint_roots = stage(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(
        fingerprint_roots, component_ids, ["root"], "fingerprint"
    ).select("fingerprint", "component_id")
    result = lookup(doc_fingerprints, assignments, ["fingerprint"], "doc_id")
    return result.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for each component's representative id."""
    return filter_by_ids(documents, components.filter("doc_id = component_id"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the text's XXH64 shingle hashes as a signed long."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def choose_key_blocks(n_fingerprints: int, radius: int, tree_size: int) -> int:
    """Return the number of blocks per key that minimizes tree searches per fingerprint.

    If keys are too short, unrelated fingerprints collide in each shard and the cost grows
    quadratically with corpus size. At radius 2, one block is enough for a few billion fingerprints.
    """

    def estimate_searches(n_blocks: int) -> float:
        n_keys = 2 ** (64 * n_blocks / (radius + n_blocks))
        return math.comb(radius + n_blocks, n_blocks) * max(
            1, n_fingerprints / n_keys / tree_size
        )

    return min(range(1, max(2, 65 - radius)), key=estimate_searches)


def _key_masks(radius: int, key_blocks: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` agree on at least one."""
    bits = np.left_shift(1, np.arange(64))
    block_masks = [
        int(block.sum()) for block in np.array_split(bits, radius + key_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, key_blocks)]


def _build_shard_trees(
    distinct_fingerprints: DataFrame, n_distinct: int, masks: list[int], tree_size: int
) -> DataFrame:
    # Shards average half of tree_size, so only those with a hot key need multiple trees.
    n_shards = max(1, math.ceil(2 * len(masks) * n_distinct / tree_size))
    keys = (xxhash64(col("fingerprint").bitwiseAND(mask), lit(mask)) for mask in masks)
    shards = array_distinct(array(*(pmod(key, n_shards) for key in keys)))
    sharded = distinct_fingerprints.select(
        "fingerprint", explode(shards).alias("shard")
    )
    return (
        split_groups(sharded, ["shard"], xxhash64("fingerprint"), tree_size)
        .groupBy("shard", "part", "parts")
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .mapInArrow(_build_trees, _TREE_SCHEMA)
    )


def _find_near_duplicate_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Return edges that preserve the connectivity of the near-duplicate graph.

    Matches are symmetric, so each pair of parts in a shard is compared only once.
    """
    join_keys = ["shard", "tree", "block"]
    replicated_trees = trees.selectExpr(
        "*", "part AS tree", "explode(sequence(part, parts - 1)) AS block"
    )
    query_blocks = trees.selectExpr(
        "shard",
        "explode(sequence(0L, part)) AS tree",
        "part AS block",
        "fingerprints AS queries",
    )
    return (
        query_blocks.repartition(get_shuffle_partitions(trees.sparkSession), *join_keys)
        .join(replicated_trees, join_keys)
        .select("fingerprints", "parent", "distance", "queries")
        .mapInArrow(partial(_search_trees, radius), "node long, root long")
    )


def _build_trees(batches: Batches) -> Batches:
    for batch in batches:
        trees = [
            bk_tree.build(fingerprints.values.to_numpy())
            for fingerprints in batch["fingerprints"]
        ]
        parents, distances = (to_list_array(list(column)) for column in zip(*trees))
        yield batch.append_column("parent", parents).append_column(
            "distance", distances
        )


def _search_trees(radius: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in zip(*batch.columns):
            edges = bk_tree.search(*(cell.values.to_numpy() for cell in row), radius)
            yield pa.record_batch(list(spanning_stars(*edges)), names=["node", "root"])
