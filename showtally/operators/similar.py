"""Exact top-k similarity search over titles, using the Jaccard index of their genres.

Titles with identical tags have the same neighbors, so the search runs over distinct tag sets. Among
titles with the same tag count that contain a given subset of tags, only the top scorers can appear
in any result. These form a posting list in an inverted index, which each tag set probes with its
own subsets.

A full posting list supplies enough neighbors by itself, so it gives the set a similarity threshold
(``floor``): a lower bound for all of its neighbors. Candidates below it are never emitted.

Sets with too many subsets to enumerate are joined on individual tags instead, with size and
positional filters to prune pairs that cannot reach the threshold.

Tag sets compress very well and are then exploded into subsets, so Spark would mistake tables with
millions of rows for small ones. None of them may be broadcast.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    concat_ws,
    desc,
    desc_nulls_last,
    expr,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from showtally.operators.genres import collect_title_tags
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.operators.skew import lookup
from showtally.operators.titles import with_rating
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import delete_staged, stage

MANY_TAGS = 10

_CANDIDATE = ("set_id", "own_size", "similar_id", "similar_score", "other_size")
# Sorts compare the hash first, which is much faster than comparing strings with common prefixes.
_SUBSET = ("subset_hash", "subset")
# Sample one in this many titles in a first pass to tighten the thresholds of large sets.
_SCOUT_RATIO = 32
_SIGNATURE_WORDS = 4

_lookup = partial(lookup, may_broadcast=False)


def find_similar_titles(
    titles: DataFrame, k: int = DEFAULT_TOP_K, many_tags: int = MANY_TAGS
) -> DataFrame:
    """Return each tagged id's ``k`` nearest neighbors, with ties by higher score, then lower id.

    Subsets are enumerated for sets of up to ``many_tags`` tags. This affects only performance.
    """
    score_order = [desc_nulls_last("similar_score"), "similar_id"]
    similarity_order = [desc("similarity"), *score_order]
    is_small = size("tags") <= many_tags
    n_partitions = get_shuffle_partitions(titles.sparkSession)
    # Keep one extra neighbor, since a title may match itself.
    limit = k + 1

    def select_top_candidates(matches: DataFrame) -> DataFrame:
        # A candidate can match on several subsets. The largest gives the intersection size.
        deduplicated = matches.groupBy(*_CANDIDATE).agg(
            F.max("n_shared").alias("n_shared")
        )
        scored = deduplicated.withColumn("similarity", _jaccard("n_shared"))
        return top_k(scored, limit, similarity_order, by=["set_id"])

    tagged = stage(
        collect_title_tags(with_rating(titles), F.max("score").alias("score")).filter(
            "size(tags) > 0"
        )
    )
    all_candidates = tagged.selectExpr(
        "tags",
        "size(tags) AS other_size",
        "item_id AS similar_id",
        "score AS similar_score",
    )
    candidates = stage(
        top_k(all_candidates, limit, score_order, by=["tags"]).repartition(
            n_partitions, "similar_id"
        )
    )
    postings = _explode_tag_subsets(candidates.filter(is_small), many_tags).drop(
        "n_shared"
    )
    subset_index = stage(
        top_k(postings, limit, score_order, by=[*_SUBSET, "other_size"])
    )

    tag_sets = candidates.filter("position = 1").selectExpr(
        "similar_id AS set_id", "tags", "other_size AS own_size"
    )
    thresholds = _compute_similarity_thresholds(
        _explode_tag_subsets(tag_sets, many_tags),
        subset_index.filter(col("position") == limit),
    )
    initial_sets = stage(tag_sets.join(thresholds.hint("merge"), "set_id"))
    sample = candidates.filter(is_small & (xxhash64("similar_id") % _SCOUT_RATIO == 0))
    sample_matches = select_top_candidates(
        _find_large_set_candidates(initial_sets.filter(~is_small), sample)
    )
    sample_thresholds = sample_matches.filter(col("position") == limit).select(
        "set_id", "similarity"
    )
    tag_sets = stage(
        initial_sets.join(sample_thresholds.hint("merge"), "set_id", "left")
        .selectExpr(
            "set_id", "tags", "own_size", "greatest(floor, similarity) AS floor"
        )
        .repartition(n_partitions, "set_id")
    )

    probes = _explode_tag_subsets(tag_sets.filter(is_small), many_tags).filter(
        "n_shared / own_size >= floor"
    )
    subset_matches = _filter_by_similarity_threshold(
        _lookup(probes, subset_index, _SUBSET, "set_id")
    )
    top_matches = select_top_candidates(
        subset_matches.union(_find_candidates_by_tag(tag_sets, candidates, many_tags))
    )
    set_neighbors = stage(
        top_matches.join(tag_sets.select("set_id", "tags").hint("merge"), "set_id")
    )
    delete_staged(candidates, subset_index, initial_sets, tag_sets)

    neighbors = _lookup(tagged, set_neighbors, ["tags"], "item_id").filter(
        "item_id != similar_id"
    )
    return top_k(neighbors, k, similarity_order, by=["item_id"]).select(
        "item_id", "position", "similar_id", "n_shared", "similarity", "similar_score"
    )


def _jaccard(n_shared: str) -> Column:
    return expr(f"{n_shared} / (own_size + other_size - {n_shared})")


def _explode_tag_subsets(rows: DataFrame, many_tags: int) -> DataFrame:
    """Explode the first ``many_tags`` tags into each non-empty ``subset``, of size ``n_shared``."""
    masks = expr(
        f"explode(sequence(1, shiftleft(1, least(size(tags), {many_tags})) - 1))"
    )
    selected_tags = (
        expr(f"IF(getbit(mask, {n}) = 1, get(tags, {n}), NULL)")
        for n in range(many_tags)
    )
    # Tags never contain the list delimiter, so the joined string uniquely identifies the subset.
    subset = concat_ws(", ", *selected_tags)
    subset_cols = {
        "subset_hash": F.hash(subset),
        "subset": subset,
        "n_shared": bit_count("mask"),
    }
    return rows.withColumn("mask", masks).withColumns(subset_cols).drop("tags", "mask")


def _compute_similarity_thresholds(
    subsets: DataFrame, full_posting_lists: DataFrame
) -> DataFrame:
    """Return each set's highest similarity guaranteed by a full posting list, or 0 if none."""
    min_sizes = full_posting_lists.groupBy(*_SUBSET).agg(
        F.min("other_size").alias("other_size")
    )
    return (
        _lookup(subsets, min_sizes, _SUBSET, "set_id", "left")
        .groupBy("set_id")
        .agg(zeroifnull(F.max(_jaccard("n_shared"))).alias("floor"))
    )


def _find_candidates_by_tag(
    tag_sets: DataFrame, candidates: DataFrame, many_tags: int
) -> DataFrame:
    """Find pairs that meet the threshold where either side has more than ``many_tags`` tags."""
    is_large = size("tags") > many_tags
    probes = _explode_tags_with_signature(tag_sets, "own").filter(
        f"own_left / greatest(own_size, {many_tags + 1}) >= floor"
    )
    # Each join salts the side with more rows and replicates the few large sets.
    pairs = _lookup(
        probes,
        _explode_tags_with_signature(candidates.filter(is_large), "other"),
        ["tag"],
        "set_id",
    )
    return _prune_and_verify_pairs(pairs).union(
        _find_large_set_candidates(
            tag_sets.filter(is_large), candidates.filter(~is_large)
        )
    )


def _find_large_set_candidates(tag_sets: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_tags = _explode_tags_with_signature(candidates, "other")
    return _prune_and_verify_pairs(
        _lookup(
            candidate_tags,
            _explode_tags_with_signature(tag_sets, "own"),
            ["tag"],
            "similar_id",
        )
    )


def _explode_tags_with_signature(rows: DataFrame, side: str) -> DataFrame:
    """Explode to one row per ``tag``, with the remaining tag count and the set's bit signature."""
    signature = {
        f"{side}_bits_{word}": expr(
            f"aggregate(tags, 0L, (bits, name) -> bits | shiftleft("
            f"bigint(pmod(xxhash64(name), {_SIGNATURE_WORDS}) = {word}), hash(name) & 63))"
        )
        for word in range(_SIGNATURE_WORDS)
    }
    exploded = rows.withColumns(signature).select(
        "*", posexplode("tags").alias("index", "tag")
    )
    exploded = exploded.withColumn(f"{side}_left", size("tags") - col("index"))
    return exploded.withColumnRenamed("tags", f"{side}_tags").drop("index")


def _prune_and_verify_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs that meet the threshold, pruning most before computing the exact intersection.

    Pruning uses two cheap upper bounds. Tags are sorted, so the overlap cannot exceed either set's
    remaining tags, counted from their first common tag. Also, each bit set only in the candidate's
    signature implies a tag that is not shared.
    """
    unshared_counts = (
        f"bit_count(other_bits_{n} & ~own_bits_{n})" for n in range(_SIGNATURE_WORDS)
    )
    max_overlap = (
        f"least(own_left, other_left, other_size - {' - '.join(unshared_counts)})"
    )
    candidate_pairs = pairs.filter(_jaccard(max_overlap) >= col("floor"))
    return _filter_by_similarity_threshold(
        candidate_pairs.withColumn(
            "n_shared", size(array_intersect("own_tags", "other_tags"))
        )
    )


def _filter_by_similarity_threshold(pairs: DataFrame) -> DataFrame:
    return pairs.filter(_jaccard("n_shared") >= col("floor")).select(
        *_CANDIDATE, "n_shared"
    )
