"""Salted joins and group splitting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from showtally.session import get_shuffle_partitions
from showtally.sources.scratch import stage

_SAMPLE_FRACTION = 0.01
# Target rows per salt for a hot key. The salt count is capped at the number of shuffle partitions.
_ROWS_PER_SALT = 500
# Limits the broadcast size (12 bytes per key). No key beyond this cap can exceed 1/100,000 of rows.
_MAX_HOT_KEYS = 100_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting hot keys to avoid skew.

    The salt is derived from ``spread``, any value that varies within a hot key, and the table's
    rows are replicated for each salt. Hot keys are detected by sampling, which affects only the
    partitioning, never the result. ``rows`` is scanned twice. ``how`` must be inner or any left
    join type.

    Spark chooses broadcast joins based on source file size. Pass ``may_broadcast=False`` when a
    side is much larger than its source files, such as after an explode.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    key_hash = xxhash64(*(col(key).cast(dict(rows.dtypes)[key]) for key in keys))
    sampled_keys = rows.select(key_hash.alias("_key")).sample(_SAMPLE_FRACTION, seed=0)
    target_salts = floor(count("*") / (_SAMPLE_FRACTION * _ROWS_PER_SALT))
    salt_counts = (
        sampled_keys.groupBy("_key")
        .agg(target_salts.alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys = stage(salt_counts.orderBy(desc("_salts")).limit(_MAX_HOT_KEYS))
    if hot_keys.isEmpty():
        return rows.join(apply_join_hint(table), list(keys), how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    n_salts = least(
        coalesce("_salts", lit(1)), lit(get_shuffle_partitions(rows.sparkSession))
    )
    salted_rows = with_salt(rows, pmod(xxhash64(spread), n_salts))
    replicated_table = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(
        apply_join_hint(replicated_table), [*keys, "_salt"], how
    ).drop("_salt")


def split_groups(
    rows: DataFrame, keys: Sequence[str], hash_col: Column, target_size: int
) -> DataFrame:
    """Split each group into subgroups averaging at most ``target_size`` rows.

    Adds ``parts``, the subgroup count (a power of two), and ``part``, the row's subgroup. ``part``
    comes from the low bits of ``hash_col``, an integer such as a hash of the id, so subgroups are
    only as balanced as those bits. Keys must not be null. ``rows`` is scanned three times.
    """
    exponent = ceil(log2(count("*") / target_size))
    part_counts = rows.groupBy(*keys).agg(
        F.pow(2, exponent).cast("long").alias("parts")
    )
    large_groups = stage(part_counts.filter("parts > 1"))
    if large_groups.isEmpty():
        rows = rows.withColumn("parts", lit(1).cast("long"))
    else:
        rows = lookup(rows, large_groups, keys, hash_col, "left").fillna(1, ["parts"])
    return rows.withColumn("part", pmod(hash_col, col("parts")))
