"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a poor signal because a single large site repeats its own lines, so distinct
sites are counted instead. Each task builds a fixed-size HyperLogLog sketch of the sites per line,
and the aggregation merges the sketches. Exact counts are computed only for lines whose estimate is
close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from showtally.llm.corpus import nest_rows, unnest_rows, text_or_empty
from showtally.operators.skew import lookup
from showtally.sources.scratch import delete_staged, stage

_WHITESPACE_CHARS = " \t\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; keep all rows and columns.

    Text is split on line feeds, and lines are compared without surrounding whitespace. Blank lines
    are always kept. With ``keep_first``, a line is kept in the document with the smallest
    ``doc_id`` that contains it, which preserves one copy of a widely mirrored article. Adds
    ``n_lines`` and ``n_removed``, overwriting any columns with those names. Each sketch has
    2 ** ``sketch_bits`` registers.

    Null text stays null and counts as one blank line; text with all lines removed becomes empty.
    Rows with a null site do not count toward ``min_sites`` but are still cleaned. Rows with null or
    duplicate ids are cleaned as usual. Empty input returns an empty DataFrame.
    """
    lines = split(text_or_empty(), "\n")
    trimmed_line = btrim("line", lit(_WHITESPACE_CHARS))
    occurrences = stage(
        documents.select(_row_key(), col(site).alias("site"), lines.alias("lines"))
        .select("row_key", "site", posexplode("lines").alias("line_no", "line"))
        .filter(trimmed_line != "")
        .select(
            "row_key",
            "line_no",
            when(isnotnull("site"), xxhash64("site")).alias("site"),
            unhex(md5(trimmed_line)).alias("line_hash"),
        )
    )
    boilerplate = stage(_find_boilerplate_lines(occurrences, min_sites, sketch_bits))
    to_remove = lookup(occurrences, boilerplate, ["line_hash"], "row_key")
    if keep_first:
        to_remove = to_remove.filter("row_key.doc_id IS DISTINCT FROM first_id")
    removals_by_row = stage(
        to_remove.groupBy("row_key").agg(collect_set("line_no").alias("cut"))
    )
    delete_staged(occurrences, boilerplate)

    rows = nest_rows(documents, _row_key()).join(removals_by_row, "row_key", "left")
    rows = rows.select("row", "cut", "row.text").withColumn("lines", lines)
    clean_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), cut), line_no -> lines[line_no])"
    return unnest_rows(
        rows,
        text=when(isnull("cut"), col("text")).otherwise(
            array_join(expr(clean_lines_sql), "\n")
        ),
        n_lines=size("lines"),
        n_removed=coalesce(array_size("cut"), lit(0)),
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each boilerplate ``line_hash`` with its smallest ``doc_id`` as ``first_id``."""
    error_factor = math.exp(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = stage(
        occurrences.groupBy("line_hash")
        .agg(estimate.alias("estimate"), F.min("row_key.doc_id").alias("first_id"))
        .filter(col("estimate") >= math.floor(min_sites / error_factor))
    )
    above_margin = col("estimate") > math.ceil(min_sites * error_factor)
    line_sites = occurrences.select("line_hash", "site", "row_key")
    confirmed = (
        lookup(line_sites, candidates.filter(~above_margin), ["line_hash"], "row_key")
        .groupBy("line_hash", "first_id")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(above_margin)
        .drop("estimate")
        .unionByName(confirmed.drop("n_sites"))
    )


def _row_key() -> Column:
    """Build a join key that ties line numbers to their text, even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")
