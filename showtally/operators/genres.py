"""Genre vocabulary, co-occurrence statistics and pooled ratings."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from showtally.functions import ratings
from showtally.functions.means import SCORE_TOTALS, mean_score, score_totals
from showtally.functions.numbers import row_sum
from showtally.functions.tags import (
    elements_after,
    known_tags,
    format_tags,
    split_tags,
    tag_set,
)
from showtally.operators.skew import lookup
from showtally.operators.titles import with_median, with_numeric_columns, with_rating
from showtally.operators.totals import sum_by_key
from showtally.schema import COUNTERS, MISSING_VALUE, VOTES
from showtally.sources.scratch import stage, stage_measured, tidy


def explode_genres(titles: DataFrame) -> DataFrame:
    """Explode genres into one row per tag, keeping duplicates and the missing-value placeholder."""
    return titles.select("item_id", explode(split_tags("genres")).alias("tag"))


def vocabulary(titles: DataFrame) -> DataFrame:
    """Count the occurrences and distinct titles of each raw genre tag."""
    return (
        explode_genres(titles)
        .groupBy("tag")
        .agg(
            count("*").alias("n_occurrences"),
            count_distinct("item_id").alias("n_titles"),
        )
        .select(
            "tag",
            (col("tag") != MISSING_VALUE).alias("known"),
            "n_occurrences",
            "n_titles",
        )
    )


def collect_title_tags(titles: DataFrame, *aggregates: Column) -> DataFrame:
    """Collect each id's distinct known tags into a sorted ``tags`` array, which may be empty."""
    exploded = titles.withColumn("tag", explode_outer(known_tags("genres")))
    tags = sort_array(collect_set("tag")).alias("tags")
    return exploded.groupBy("item_id").agg(tags, *aggregates)


def count_tag_co_occurrences(titles: DataFrame) -> DataFrame:
    """Build the genre co-occurrence graph, with one edge per ``tag_a <= tag_b`` sharing a title.

    ``n_both`` is the number of shared titles, which on a self-loop is the tag's title count.
    ``weight`` sums ``1 / size(tags)`` over those titles. ``n_first`` counts every tagged title
    exactly once, on the self-loop of its first tag.
    """
    return (
        collect_title_tags(titles)
        .select("tags", posexplode("tags").alias("index", "tag_a"))
        .withColumn("tag_b", expr("explode(slice(tags, index + 1, size(tags)))"))
        .groupBy("tag_a", "tag_b")
        .agg(
            count("*").alias("n_both"),
            F.sum(1 / size("tags")).alias("weight"),
            expr("count_if(index = 0 AND tag_a = tag_b)").alias("n_first"),
        )
    )


def pair_affinity(titles: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of co-occurring genres."""
    edges, metrics = stage_measured(
        count_tag_co_occurrences(titles), n_titles=F.sum("n_first")
    )
    tag_counts = edges.filter("tag_a = tag_b")
    return (
        edges.filter("tag_a != tag_b")
        .join(tag_counts.selectExpr("tag_a", "n_both AS n_a"), "tag_a")
        .join(tag_counts.selectExpr("tag_b", "n_both AS n_b"), "tag_b")
        .selectExpr(
            "tag_a",
            "tag_b",
            "n_a",
            "n_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
            f"double(n_both) * {metrics['n_titles'] or 0} / (double(n_a) * n_b) AS lift",
        )
    )


def genre_set_stats(titles: DataFrame) -> DataFrame:
    """Compute the row count and mean score for each exact combination of genres."""
    return (
        with_rating(titles)
        .groupBy(tag_set("genres").alias("tags"))
        .agg(count("*").alias("n_items"), *score_totals())
        .filter("size(tags) > 0")
        .select(
            *_genre_set_columns("tags"),
            "n_items",
            col("n_scored").alias("n_rated"),
            mean_score().alias("avg_score"),
        )
    )


@tidy
def frequent_genre_sets(
    titles: DataFrame, min_titles: int = 10, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine frequent genre itemsets and return their support and mean score.

    Titles with identical tags are pre-aggregated. Itemsets are then extended one tag at a time with
    Apriori-style pruning of infrequent sets, which avoids enumerating every subset of a title with
    many tags.
    """
    total_cols = ("n_titles", *SCORE_TOTALS)
    tagged = collect_title_tags(
        with_rating(titles), F.max("score").alias("score")
    ).filter("size(tags) > 0")
    baskets, metrics = stage_measured(
        tagged.groupBy("tags").agg(count("*").alias("n_titles"), *score_totals()),
        n_titles=F.sum("n_titles"),
    )
    n_titles = metrics["n_titles"] or 0
    is_frequent = col("n_titles") >= max(min_titles, math.ceil(n_titles * min_share))

    itemsets_by_size: list[DataFrame] = []
    prefixes = baskets.selectExpr(
        "slice(tags, 1, 0) AS chosen", "tags AS rest", *total_cols
    )
    while True:
        candidates = prefixes.select(
            "*", posexplode("rest").alias("index", "tag")
        ).select(
            array_append("chosen", col("tag")).alias("chosen"),
            elements_after("rest", "index").alias("rest"),
            *total_cols,
        )
        frequent = stage(
            sum_by_key(["chosen"], candidates.drop("rest")).filter(is_frequent)
        )
        itemsets_by_size.append(frequent)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if frequent.count() <= len(itemsets_by_size):
            break
        extendable = lookup(
            candidates.filter("size(rest) > 0"),
            frequent,
            ["chosen"],
            "rest",
            "left_semi",
        )
        prefixes = stage(extendable)

    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        *_genre_set_columns("chosen"),
        "n_titles",
        try_divide("n_titles", lit(n_titles)).alias("support"),
        mean_score().alias("avg_score"),
    )


def compute_pooled_ratings(titles: DataFrame) -> DataFrame:
    """Compute genre ratings from summed votes and counters, so popular titles carry more weight."""
    exploded = with_numeric_columns(titles, *COUNTERS, *VOTES).select(
        explode(known_tags("genres")).alias("tag"), *COUNTERS, *VOTES
    )
    return with_median(sum_by_key(["tag"], exploded)).select(
        "tag",
        ratings.vote_histogram().alias("votes"),
        row_sum(VOTES).alias("n_votes"),
        ratings.mean_vote().alias("mean_vote"),
        "median_index",
        "adjusted_score",
        ratings.drop_share().alias("drop_share"),
    )


def _genre_set_columns(tags_col: str) -> tuple[Column, Column]:
    return format_tags(tags_col).alias("genre_set"), size(tags_col).alias("n_tags")
