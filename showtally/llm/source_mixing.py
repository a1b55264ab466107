"""Resample sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same fractional number of copies. Rounding these
independently could miss the target by many documents. Instead, documents are rounded in pairs: an
unbiased random draw reallocates their combined fractional words until one is fully rounded up or
down. The unresolved document is then paired with the next one. Each node of a reduction tree passes
its single unresolved document to its parent.

Each step preserves the source total and each document's expected allocation. Only the last
unresolved document is rounded to the nearest whole copy, so a source misses its target by at most
half a document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from showtally.llm.corpus import WORD_PATTERN, nest_rows, unnest_rows, text_or_empty
from showtally.operators.ordering import with_row_number, with_running_total
from showtally.operators.skew import lookup
from showtally.sources.scratch import stage, stage_measured, tidy

Weights = Mapping[str, float] | Sequence[float]

# Null-safe join key for the source column. Sorts by code point, with the null source last.
_ORIGIN_EXPR = (
    "struct(source IS NULL AS unknown, coalesce(source, '') AS name) AS origin"
)
_ROUNDING_SCHEMA = "position long, node long, doc_id long, size long, whole long, words double, open boolean"


@tidy
def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    fan_in: int = 1000,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each
    source is capped at ``max_repeats`` times its own word count, and any excess is redistributed.
    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence assigned
    round-robin to sources in code point order, nulls last. The output also includes ``doc_id``,
    ``source`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``. It is
    deterministic for a given seed, regardless of row order or partitioning.

    Null is treated as its own source. Null and empty texts have size 0 and are never sampled. Rows
    with a null id are dropped, and rows with the same id and source count as one document of their
    combined size. Other columns are ignored. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    doc_sizes = stage(
        documents.filter("doc_id IS NOT NULL")
        .groupBy(col("doc_id").cast("long"), expr(_ORIGIN_EXPR))
        .agg(F.sum(regexp_count(text_or_empty(), lit(WORD_PATTERN))).alias("size"))
    )
    source_targets = stage(
        _compute_source_targets(doc_sizes, weights, total_share, max_repeats)
    )
    docs_with_targets = lookup(doc_sizes, source_targets, ["origin"], "doc_id")
    copies = coalesce("copies", lit(0))
    return docs_with_targets.join(
        _round_copies(docs_with_targets, seed, fan_in), ["position", "doc_id"], "left"
    ).select(
        "doc_id",
        when(~col("origin.unknown"), col("origin.name")).alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows according to a :func:`plan_mix` plan, adding a zero-based ``copy`` index."""
    sampled = plan.filter("copies > 0").selectExpr("doc_id", _ORIGIN_EXPR, "copies")
    joined = nest_rows(documents, "doc_id", expr(_ORIGIN_EXPR)).join(
        sampled, ["doc_id", "origin"]
    )
    replicated = joined.selectExpr("row", "explode(sequence(0, copies - 1)) AS copy")
    return unnest_rows(replicated, copy=col("copy"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling with per-source caps.

    Uncapped sources share a common level of words per unit weight. Assuming the first k sources to
    saturate are capped and the rest split the remaining budget gives a lower bound on that level.
    The bound is exact for the correct k, so the true level is the maximum over all k.
    """
    if isinstance(weights, Mapping):
        weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
        weight = coalesce(
            when(~col("origin.unknown"), weight_map[col("origin.name")]), lit(0)
        )
    else:
        weight = lit(list(weights))[((col("position") - 1) % len(weights)).cast("int")]
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources, metrics = stage_measured(
        with_row_number(source_totals, ["origin"]).withColumn(
            "weight", weight.cast("double")
        ),
        words=F.sum("source_size"),
    )
    cap = col("source_size") * float(max_repeats)
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", cap / col("weight")
    )
    order_cols = ["full_at", "position"]
    remaining_budget = total_share * (metrics["words"] or 0) - col("total_before")
    active_sources = with_running_total(active_sources, [], order_cols, cap).select(
        *order_cols, "weight", remaining_budget.alias("words_left")
    )
    candidates = with_running_total(active_sources, [], order_cols, col("weight"))
    words_per_weight = (
        candidates.selectExpr("max(words_left / (total - total_before))").first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(cap, col("weight") * words_per_weight))


def _round_copies(docs_with_targets: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Compute integer ``copies`` for non-empty documents using a tree reduction."""
    sampling_rate = col("target") / col("source_size")
    n_leaves = ceil(col("n_documents") / fan_in)
    unresolved = docs_with_targets.filter("size > 0").select(
        "position",
        pmod(xxhash64("doc_id", lit(seed)), n_leaves).alias("node"),
        "doc_id",
        "size",
        floor(sampling_rate).alias("whole"),
        (sampling_rate % 1 * col("size")).alias("words"),
    )
    resolved_dfs = []
    for level in count():
        random_bits = xxhash64("doc_id", lit(seed), lit(level))
        with_draws = unresolved.withColumn(
            "draw", shiftrightunsigned(random_bits, 11) / 2.0**53
        )
        rounded, metrics = stage_measured(
            with_draws.groupBy("position", "node").applyInArrow(
                _round_group, _ROUNDING_SCHEMA
            ),
            last_node=F.max("node"),
        )
        if not metrics["last_node"]:
            resolved_dfs.append(rounded)
            break
        resolved_dfs.append(rounded.filter("NOT open"))
        parent = expr(f"node DIV {fan_in}")
        unresolved = rounded.filter("open").withColumn("node", parent).drop("open")
    return reduce(DataFrame.unionByName, resolved_dfs).selectExpr(
        "position", "doc_id", "whole + IF(2 * words >= size, 1, 0) AS copies"
    )


def _round_group(group: pa.Table) -> pa.Table:
    # Pair the longest documents first, so the one left unresolved tends to be short.
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
    allocations, pivot = pivotal_sample(
        *(group[name].to_pylist() for name in ("size", "words", "draw"))
    )
    return (
        group.drop_columns(["words", "draw"])
        .append_column("words", pa.array(allocations, pa.float64()))
        .append_column(
            "open", pa.array([idx == pivot for idx in range(len(allocations))])
        )
    )


def pivotal_sample(
    sizes: Sequence[int], allocations: Sequence[float], draws: Sequence[float]
) -> tuple[list[float], int]:
    """Reallocate words pairwise until every allocation but one is 0 or its full size.

    Returns the updated allocations and the index of the unresolved one.
    """
    allocations, pivot = list(allocations), 0
    for idx in range(1, len(allocations)):
        pair_total = allocations[pivot] + allocations[idx]
        lower = max(pair_total - sizes[idx], 0)
        upper = min(pair_total, sizes[pivot])
        pivot_gains = lower + draws[idx] * (upper - lower) < allocations[pivot]
        recipient, donor = (pivot, idx) if pivot_gains else (idx, pivot)
        allocations[recipient] = min(pair_total, sizes[recipient])
        allocations[donor] = pair_total - allocations[recipient]
        pivot = donor if allocations[recipient] == sizes[recipient] else recipient
    return allocations, pivot
