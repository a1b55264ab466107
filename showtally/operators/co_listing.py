"""Find each title's top co-occurring titles across member lists, with exact counts.

Pair generation is quadratic in list length, so the strategy depends on the length:

* Short lists are paired directly, producing fewer than ``long_list_threshold`` pairs per entry.
* The few longest, or oversized, lists (``giant`` in column names) are not expanded into pairs.
  Titles on the same set of oversized lists differ as partners only by ID, so the lowest few IDs
  represent the rest. Each additional oversized list can double the number of representatives, so a
  list qualifies only if its length reaches that upper bound.
* All other long lists are paired in square tiles of ``long_list_threshold`` titles per side, which
  distributes each list across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
)

from showtally.operators.lists import ENTRY_KEY, get_current_entries
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage

LONG_LIST_THRESHOLD = 500
# A title's membership in oversized lists is stored as a bitmask in a single long.
MAX_OVERSIZED_LISTS = 62


def find_co_completed_titles(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` titles most often completed by the members who completed each title."""
    completed = get_current_entries(events, ["status"]).filter("status = 'completed'")
    return find_top_co_listed_titles(stage(completed.select(*ENTRY_KEY)), k).selectExpr(
        "item_id",
        "position",
        "partner_id",
        "n_members",
        "n_members / n_listings AS share",
    )


def find_top_co_listed_titles(
    entries: DataFrame,
    k: int,
    long_list_threshold: int = LONG_LIST_THRESHOLD,
    max_oversized_lists: int = MAX_OVERSIZED_LISTS,
) -> DataFrame:
    """Return each title's top ``k`` partners by shared members, breaking ties by ascending ID.

    ``entries`` must contain distinct ``(member_id, item_id)`` pairs and is scanned several times.
    In the result, ``n_members`` is the number of shared members and ``n_listings`` is the total
    number of members who list the title.
    """
    long_lists = stage(
        entries.groupBy("member_id").count().filter(col("count") > long_list_threshold)
    )
    if long_lists.isEmpty():
        pairs = _generate_short_list_pairs(entries, k)
    else:
        pairs = _generate_skew_aware_pairs(
            entries, long_lists, k, long_list_threshold, max_oversized_lists
        )

    # Count each unordered pair once, then emit both directions. A partner with only one shared
    # member ranks below all lower IDs on that member's list, so keep it only if it is among the
    # list's k + 1 lowest IDs (the ``*_leads`` flags).
    symmetrize_expr = """stack(2,
        low, high, n_members > 1 OR high_leads OR low = high,
        high, low, (n_members > 1 OR low_leads) AND low < high
    ) AS (item_id, partner_id, kept)"""
    pair_counts = (
        pairs.groupBy("low", "high")
        .agg(
            expr("sum(n_lists) + coalesce(max(n_giants), 0)").alias("n_members"),
            *(F.max(flag).alias(flag) for flag in ("low_leads", "high_leads")),
        )
        .filter("n_members > 0")
        .selectExpr("n_members", symmetrize_expr)
        .filter("kept")
    )

    # A title's self-pair holds its member count. Rank it first, read the count, then drop it.
    sort_order = [col("item_id") != col("partner_id"), desc("n_members"), "partner_id"]
    ranked = top_k(pair_counts, k + 1, sort_order, by=["item_id"]).selectExpr(
        "item_id",
        "position - 1 AS position",
        "partner_id",
        "n_members",
        "max(n_members) OVER (PARTITION BY item_id) AS n_listings",
    )
    return ranked.filter("position > 0")


def _generate_short_list_pairs(entries: DataFrame, k: int) -> DataFrame:
    """Generate one row per list and title pair, with ``low <= high``.

    The ``*_leads`` flags mark titles that are among the list's ``k + 1`` lowest IDs.
    """
    partitioned_entries = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "member_id"
    )
    return (
        partitioned_entries.groupBy("member_id")
        .agg(sort_array(collect_list("item_id")).alias("titles"))
        .selectExpr("titles", "posexplode(titles) AS (high_index, high)")
        .selectExpr(
            "*", "posexplode(slice(titles, 1, high_index + 1)) AS (low_index, low)"
        )
        .selectExpr(
            "low",
            "high",
            f"low_index <= {k} AS low_leads",
            f"high_index <= {k} AS high_leads",
            "1 AS n_lists",
            "0 AS n_giants",
        )
    )


def _generate_skew_aware_pairs(
    entries: DataFrame,
    long_lists: DataFrame,
    k: int,
    tile_size: int,
    max_oversized_lists: int,
) -> DataFrame:
    """Generate pairs like :func:`_generate_short_list_pairs`, without expanding oversized lists.

    Oversized lists are counted only in each pair's ``n_giants``.
    """
    oversized_lists = top_k(
        long_lists, max_oversized_lists, [desc("count"), "member_id"]
    )
    oversized_lists = oversized_lists.filter(f"count >= {k + 1} * pow(2, position)")
    oversized_lists = broadcast(
        oversized_lists.selectExpr("member_id", "position AS giant")
    )
    oversized_memberships = stage(
        entries.join(oversized_lists, "member_id")
        .groupBy("item_id")
        .agg(
            sort_array(collect_list("giant")).alias("giants"),
            expr("bit_or(shiftleft(1L, giant))").alias("mask"),
        )
    )

    regular_entries = entries.join(oversized_lists, "member_id", "left_anti").join(
        long_lists, "member_id", "left"
    )
    # Ranking per tile is safe: a list's k + 1 lowest IDs are also among the lowest in their tiles.
    is_low_id = (
        row_number().over(Window.partitionBy("member_id", "tile").orderBy("item_id"))
        <= k + 1
    )
    regular_entries = _assign_tiles(regular_entries, tile_size).join(
        oversized_memberships.drop("giants"), "item_id", "left"
    )
    regular_entries = stage(regular_entries.withColumn("leads", is_low_id))
    regular_pairs = _join_tiles(regular_entries, regular_entries, "member_id").filter(
        "own.item_id <= partner.item_id"
    )
    candidate_pairs = _generate_oversized_list_candidates(
        oversized_memberships, k, tile_size
    )

    pair_key_exprs = [
        f"{func}(own.item_id, partner.item_id)" for func in ("least", "greatest")
    ]
    overlap_expr = "bit_count(own.mask & partner.mask)"
    return (
        regular_pairs.selectExpr(
            *pair_key_exprs, "own.leads", "partner.leads", "1", overlap_expr
        )
        .union(
            candidate_pairs.selectExpr(
                *pair_key_exprs, "true", "true", "0", overlap_expr
            )
        )
        .union(
            oversized_memberships.selectExpr(
                "item_id", "item_id", "true", "true", "0", "size(giants)"
            )
        )
        .toDF("low", "high", "low_leads", "high_leads", "n_lists", "n_giants")
    )


def _generate_oversized_list_candidates(
    oversized_memberships: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Generate candidate ``(own, partner)`` pairs from the oversized lists.

    The candidates include every pair that can reach the top ``k`` through oversized lists alone.

    Oversized lists are numbered by descending length. A title's *prefix* at one of them is the set
    of its oversized lists up to and including that one. At the last list two titles share, the
    intersection of their prefixes contains all their shared oversized lists, so a partner outside
    the top by overlap there cannot be in the top overall. The cost depends on the number of
    distinct prefixes: one for the longest list, up to two for the next, and never more than the
    number of titles on the list.
    """
    prefixes = oversized_memberships.selectExpr(
        "*", "posexplode(giants) AS (index, giant)"
    ).selectExpr("item_id", "mask", "giant", "slice(giants, 1, index + 1) AS prefix")
    # Keep k + 1, since a title may be one of its own representatives.
    representatives = stage(top_k(prefixes, k + 1, ["item_id"], by=["prefix"]))
    group_sizes = broadcast(representatives.groupBy("giant").count())
    representatives = _assign_tiles(
        representatives.join(group_sizes, "giant"), tile_size
    )
    overlaps = _join_tiles(
        representatives.filter("position = 1"), representatives, "giant"
    ).selectExpr(
        "own.prefix",
        "partner",
        "size(array_intersect(own.prefix, partner.prefix)) AS overlap",
    )
    top_partners = top_k(
        overlaps, k + 1, [desc("overlap"), "partner.item_id"], by=["prefix"]
    )
    return prefixes.selectExpr("prefix", "struct(item_id, mask) AS own").join(
        stage(top_partners), "prefix"
    )


def _assign_tiles(titles: DataFrame, tile_size: int) -> DataFrame:
    """Hash each group of ``count`` titles into ``n_tiles`` tiles. A null count gives one tile."""
    with_tile_counts = titles.withColumn(
        "n_tiles", expr(f"coalesce(int(ceil(count / {tile_size})), 1)")
    )
    return with_tile_counts.withColumn(
        "tile", expr("pmod(hash(item_id), n_tiles)")
    ).drop("count")


def _join_tiles(titles: DataFrame, partners: DataFrame, group_key: str) -> DataFrame:
    """Cross join rows within each group as ``own`` and ``partner``, with one join key per tile pair."""
    join_keys = [group_key, "own_tile", "partner_tile"]
    struct_expr = (
        f"struct({', '.join(titles.drop(group_key, 'tile', 'n_tiles').columns)})"
    )
    all_tiles_expr = "explode(sequence(0, n_tiles - 1))"
    left = titles.selectExpr(group_key, "tile", all_tiles_expr, struct_expr).toDF(
        *join_keys, "own"
    )
    right = partners.selectExpr(group_key, all_tiles_expr, "tile", struct_expr).toDF(
        *join_keys, "partner"
    )
    # Repartition explicitly, or Spark would size tasks by their input, not their far larger output.
    n_partitions = get_shuffle_partitions(titles.sparkSession)
    return left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
