"""Title scores adjusted for the rating bias of the members who voted on them."""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, xxhash64

from showtally.functions.ratings import valid_vote
from showtally.models.linear_system import conjugate_gradient
from showtally.operators.lists import ENTRY_KEY, get_current_entries
from showtally.operators.skew import split_groups
from showtally.schema import REMOVED
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage, stage_measured

_VOTES_PER_SALT_BUCKET = 10_000


class PartitionedVotes:
    """Votes pre-partitioned by a join key, with hot keys salted, so only the other side shuffles.

    The votes are cached on the executors and recomputed from staged data if an executor is lost.
    """

    def __init__(self, votes: DataFrame, key: str):
        self._key = key
        self._tasks = get_shuffle_partitions(votes.sparkSession)
        salted = split_groups(
            votes, [key], xxhash64(*ENTRY_KEY), _VOTES_PER_SALT_BUCKET
        )
        self._votes = self._place(salted).sortWithinPartitions(key, "part").persist()
        self._split = stage(
            self._votes.filter("parts > 1").select(key, "parts").distinct()
        )

    def join(self, vector: DataFrame) -> DataFrame:
        """Join each vote to the row of ``vector`` with the same key."""
        salts = expr("explode(sequence(0L, coalesce(parts, 1) - 1))")
        replicated = vector.join(self._split, self._key, "left").withColumn(
            "part", salts
        )
        partitioned = self._place(replicated.drop("parts")).hint("merge")
        return self._votes.join(partitioned, [self._key, "part"])

    def close(self) -> None:
        """Unpersist the cached votes."""
        self._votes.unpersist()

    def _place(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, self._key, "part")


def voter_adjusted_scores(
    events: DataFrame, penalty: float = 10.0, max_error: float = 1e-4
) -> DataFrame:
    """Compute ``fair_score`` for each title with votes: the global mean vote plus the title bias.

    A vote is modeled as the mean plus a title bias plus a member bias, fitted by least squares with
    an L2 ``penalty`` on the biases. The optimal member biases follow from the title biases, which
    reduces the system to titles only. It is diagonally dominant by at least ``penalty``, so the
    residual guarantees that every score is within ``max_error`` of the exact solution.
    """
    entries = get_current_entries(events)
    valid_votes = entries.filter(
        valid_vote("vote").isNotNull() & ~col("status").eqNullSafe(REMOVED)
    )
    votes, metrics = stage_measured(
        valid_votes.select(*ENTRY_KEY, "vote"), mean=avg("vote")
    )
    mean = lit(metrics["mean"]).cast("double")
    centered_vote = col("vote") - mean
    damped_count = count("*") + penalty
    by_member, by_title = (PartitionedVotes(votes, key) for key in ENTRY_KEY)

    def with_member_bias(df: DataFrame, value: Column) -> DataFrame:
        member_biases = df.groupBy("member_id").agg(
            (F.sum(value) / damped_count).alias("leniency")
        )
        return by_member.join(member_biases)

    def compute_coupling_terms(title_biases: DataFrame) -> DataFrame:
        title_bias_votes = by_title.join(
            title_biases.withColumnRenamed("key", "item_id")
        )
        member_bias_votes = with_member_bias(title_bias_votes, col("value"))
        return member_bias_votes.selectExpr("item_id AS key", "-leniency AS value")

    titles = (
        with_member_bias(votes, centered_vote)
        .groupBy(col("item_id").alias("key"))
        .agg(
            count("*").alias("n_votes"),
            avg("vote").alias("mean_vote"),
            damped_count.alias("diagonal"),
            F.sum(centered_vote - col("leniency")).alias("target"),
        )
    )
    with closing(by_member), closing(by_title):
        solved = conjugate_gradient(
            stage(titles), compute_coupling_terms, lit(penalty * max_error)
        )
    return solved.select(
        col("key").alias("item_id"),
        "n_votes",
        "mean_vote",
        (mean + col("solution")).alias("fair_score"),
    )
