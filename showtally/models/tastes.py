"""Cluster members by taste using a mixture model over the titles they list.

Each member has a weight for every taste cluster. An expectation-maximization (EM) iteration sums
these weights per title, then updates each member's weights from the leave-one-out likelihood of
their titles under each cluster. Every iteration uses all entries, and no title pairs or member
pairs are generated.

Members and titles are hash-partitioned into blocks once. In each iteration, a member's weights are
sent once per title block, regardless of how many entries the member has there, and one sum per
cluster is returned.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.models import taste_blocks
from showtally.sources.scratch import delete_staged, stage, stage_measured

# Stop once an iteration's relative improvement in the log likelihood ratio is at most this value.
_MIN_GAIN = 0.02
_ENTRIES_PER_MEMBER_BLOCK = 500_000
# Larger title blocks mean fewer copies of each member's weights are shuffled.
_ENTRIES_PER_TITLE_BLOCK = 4_000_000
_MIN_BLOCKS = 4

_MEMBERS = from_arrow_schema(taste_blocks.MEMBERS)
_TITLES = from_arrow_schema(taste_blocks.TITLES)
_MESSAGES = from_arrow_schema(taste_blocks.MESSAGES)

# Pickle by value so that executors can run the catalog's jobs without this library installed.
cloudpickle.register_pickle_by_value(taste_blocks)


def cluster_members_by_taste(entries: DataFrame, n_tastes: int) -> DataFrame:
    """Return each member's most likely ``taste``, given staged ``(member_id, item_id)`` pairs."""
    n_entries = entries.count()
    members, titles = _build_blocks(entries, n_entries, n_tastes)
    titles = stage(titles)
    metric_exprs = {"fit": F.sum("fit")} | {
        f"share_{taste}": (F.sum(col("totals")[taste]) + 1) / (n_entries + n_tastes)
        for taste in range(n_tastes)
    }
    members, (_, *taste_shares) = stage_measured(members, **metric_exprs)
    objective = -math.inf
    while n_entries:
        previous_members = members
        previous_objective = objective
        members, (objective, *taste_shares) = stage_measured(
            _run_em_iteration(members, titles, taste_shares), **metric_exprs
        )
        delete_staged(previous_members)
        if objective - previous_objective <= _MIN_GAIN * max(abs(objective), 1):
            break
    delete_staged(titles)
    return members.mapInArrow(taste_blocks.likeliest, "member_id long, taste long")


def _build_blocks(
    entries: DataFrame, n_entries: int, n_tastes: int
) -> tuple[DataFrame, DataFrame]:
    """Build the member and title blocks. Initial weights depend only on the member IDs."""
    member_block, title_block = (
        pmod(xxhash64(key), max(math.ceil(n_entries / block_size), _MIN_BLOCKS))
        for key, block_size in [
            ("member_id", _ENTRIES_PER_MEMBER_BLOCK),
            ("item_id", _ENTRIES_PER_TITLE_BLOCK),
        ]
    )
    entries_with_blocks = entries.withColumns(
        {"member_block": member_block, "title_block": title_block}
    )
    noise = (
        xxhash64("member_id", lit(f"weight_{taste}")) / 2.0**62
        for taste in range(n_tastes)
    )
    members = (
        entries_with_blocks.repartition("member_block")
        .groupBy("member_block", "member_id")
        .agg(
            count("*").alias("n_titles"),
            collect_set("title_block").alias("title_blocks"),
        )
        .withColumn("noise", array(*noise))
    )
    return (
        members.groupBy("member_block").applyInArrow(
            taste_blocks.member_block, _MEMBERS
        ),
        entries_with_blocks.groupBy("title_block").applyInArrow(
            taste_blocks.title_block, _TITLES
        ),
    )


def _run_em_iteration(
    members: DataFrame, titles: DataFrame, taste_shares: list[float]
) -> DataFrame:
    # Clusters are scored independently, so each title block can be processed by several tasks.
    taste_offsets = expr(
        f"explode(sequence(0L, {len(taste_shares) - 1}L, {taste_blocks.TASTES_AT_ONCE}L))"
    )
    weights = members.mapInArrow(taste_blocks.send_weights, _MESSAGES)
    log_ratios = (
        titles.withColumn("first_taste", taste_offsets)
        .groupBy("title_block", "first_taste")
        .cogroup(weights.groupBy("title_block", "first_taste"))
        .applyInArrow(
            lambda block, messages: taste_blocks.compute_likelihoods(
                block, messages, taste_shares
            ),
            _MESSAGES,
        )
    )
    return (
        members.withColumn("weights", lit(b""))
        .groupBy("member_block")
        .cogroup(log_ratios.groupBy("member_block"))
        .applyInArrow(taste_blocks.reweigh, _MEMBERS)
    )
