"""Exact deduplication by a tree-merge of sorted digest runs.

Every partition sorts its digests into a run. In each round it splits the run by the next digit of
the digest, exchanges the splits with the partitions whose index differs only in that digit, and
merges the runs it receives. Each digest is thus routed along a binomial tree to the partition that
owns its range. Partitions stay balanced, and a text with a billion duplicates is shuffled as one
entry per run.

The merge takes two passes. The first shuffles only digests to find the duplicated ones. The second
includes the text of those few candidates, so that at every level ids merge only if the texts match.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    conv,
    lit,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from showtally.llm.corpus import filter_by_ids, text_or_empty
from showtally.operators.skew import lookup
from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage, tidy


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


@tidy
def find_exact_copies(
    documents: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    bits_per_round: int = 3,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents with identical text and choose one id to keep per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each
    row. ``keep`` selects the smallest or largest id in a group. Each round merges
    2 ** ``bits_per_round`` runs. The result is exact even if digests collide.

    Null and empty texts are treated as equal. Rows with a null id are dropped. Duplicate rows each
    count toward the group size and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rank = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", text_or_empty())
    digest_col = digest(col("text")).alias("digest")

    digests = stage(texts.select("doc_id", digest_col))
    digest_groups = _merge_runs(digests, ["digest"], rank, bits_per_round)
    duplicate_digests = stage(digest_groups.filter("group_size > 1").select("digest"))
    candidate_ids = stage(
        lookup(digests, duplicate_digests, ["digest"], "doc_id").select("doc_id")
    )
    unique_docs = digests.join(candidate_ids, "doc_id", "left_anti").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "digest"
    )

    candidates = stage(
        texts.join(candidate_ids, "doc_id", "left_semi").select("*", digest_col)
    )
    text_groups = stage(
        _merge_runs(candidates, ["digest", "text"], rank, bits_per_round)
    )
    verified_docs = lookup(
        candidates, text_groups, ["digest", "text"], "doc_id"
    ).selectExpr("doc_id", "smallest.doc_id AS keep_id", "group_size", "digest")
    return unique_docs.unionByName(verified_docs).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Keep one row, with all its columns, for each id marked ``kept`` in ``duplicate_groups``."""
    return filter_by_ids(documents, duplicate_groups.filter("kept"))


def _merge_runs(
    df: DataFrame, key_cols: Sequence[str], rank: Column, bits_per_round: int
) -> DataFrame:
    """Merge to one row per key, with its ``group_size`` and lowest-ranked id in ``smallest``."""
    depth = max(1, (get_shuffle_partitions(df.sparkSession) - 1).bit_length())
    leading_bits = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    target_run = shiftright(leading_bits, 32 - depth).cast("int")

    def aggregate_runs(entries: DataFrame) -> DataFrame:
        # Spark uses sort-based aggregation for the minimum of a struct, so runs stay in key order.
        return entries.groupBy("run", *key_cols).agg(
            F.min("smallest").alias("smallest"), F.sum("group_size").alias("group_size")
        )

    runs = aggregate_runs(
        df.select(
            (spark_partition_id() % (1 << depth)).alias("run"),
            *key_cols,
            struct(rank.alias("rank"), "doc_id").alias("smallest"),
            lit(1).alias("group_size"),
        )
    )
    for shift in range(0, depth, bits_per_round):
        digit_mask = ((1 << bits_per_round) - 1) << shift
        next_run = (
            col("run")
            .bitwiseAND(~digit_mask)
            .bitwiseOR(target_run.bitwiseAND(digit_mask))
        )
        runs = aggregate_runs(
            runs.withColumn("run", next_run).repartitionById(1 << depth, col("run"))
        )
    return runs.drop("run")
