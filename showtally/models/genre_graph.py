"""Algorithms on the genre co-occurrence graph, whose edges connect genres that share titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from showtally.models.linear_system import MAX_DENSE_UNKNOWNS, solve
from showtally.operators.genres import count_tag_co_occurrences
from showtally.operators.tag_stats import DEFAULT_ANCHOR_GENRE
from showtally.sources.scratch import delete_staged, stage, stage_all, stage_measured


def closeness(
    titles: DataFrame,
    anchor: str = DEFAULT_ANCHOR_GENRE,
    restart: float = 0.15,
    dense_unknowns: int = MAX_DENSE_UNKNOWNS,
) -> DataFrame:
    """Compute the personalized PageRank of each genre reachable from ``anchor``.

    The random walk moves from a genre to one of its titles and then to one of that title's genres,
    or returns to the anchor with probability ``restart``. Normalized by genre size, the scores
    solve a symmetric system over genres only, so titles are read once rather than once per step.
    """
    is_self_loop = col("tag_a") == col("tag_b")
    genre_size = when(is_self_loop, col("n_both")).otherwise(0)
    matrix_entries = count_tag_co_occurrences(titles).select(
        col("tag_a").alias("key"),
        col("tag_b").alias("other_key"),
        (genre_size - (1 - restart) * col("weight")).alias("coefficient"),
        when(col("tag_a") == anchor, restart).otherwise(0.0).alias("target"),
        col("n_both").alias("n_titles"),
    )
    solved = solve(matrix_entries, expr("1e-6 * diagonal * solution"), dense_unknowns)
    reachable = solved.filter("solution > 0")
    return reachable.selectExpr(
        "key AS tag", "n_titles", "solution * n_titles AS closeness"
    )


def detect_communities(titles: DataFrame) -> DataFrame:
    """Assign every genre to a community, named after the community's most frequent genre.

    Each genre starts in its own community. Communities iteratively merge into the neighbor with the
    highest modularity gain until no merge improves modularity. ``inside_share`` is the fraction of
    a genre's edge weight within its community, or null if the genre never shares a title.
    """
    # Round to whole millionths so sums are exact and summation order cannot affect tie-breaking.
    co_occurrences, (total_weight,) = stage_measured(
        count_tag_co_occurrences(titles).withColumn(
            "weight", expr("rint(weight * 1e6)")
        ),
        total=expr("2 * sum(IF(tag_a != tag_b, weight, 0D))"),
    )
    edges = co_occurrences.filter("tag_a != tag_b").selectExpr(
        "tag_a AS tag", "tag_b AS other", "weight"
    )
    neighbors = edges.union(edges.select("other", "tag", "weight"))
    graph, assignments = stage_all(
        neighbors.withColumnRenamed("tag", "family"),
        co_occurrences.filter("tag_a = tag_b").selectExpr(
            "tag_a AS tag", "n_both", "tag_a AS family"
        ),
    )
    while not (
        merges := stage(_find_best_merges(graph, total_weight or 1.0))
    ).isEmpty():
        relabeled_edges = _apply_merges(
            _apply_merges(graph, merges, "family"), merges, "other"
        )
        stale_dfs = graph, assignments, merges
        graph, assignments = stage_all(
            relabeled_edges.groupBy("family", "other").agg(
                F.sum("weight").alias("weight")
            ),
            _apply_merges(assignments, merges, "family"),
        )
        delete_staged(*stale_dfs)

    label = expr("min_by(tag, struct(-n_both, tag))").alias("community")
    communities = stage(
        assignments.join(stage(assignments.groupBy("family").agg(label)), "family")
    )
    labeled_edges = neighbors.join(
        communities.selectExpr("tag AS other", "community AS reached"), "other"
    )
    return (
        communities.join(labeled_edges, "tag", "left")
        .groupBy("tag", "community", col("n_both").alias("n_titles"))
        .agg(
            expr("sum(IF(reached = community, weight, 0D)) / sum(weight)").alias(
                "inside_share"
            )
        )
    )


def _find_best_merges(graph: DataFrame, total_weight: float) -> DataFrame:
    """Find communities whose best merge target (``host``) is larger and is not itself moving.

    The two communities with the highest overall gain select each other, so at least one merge is
    returned whenever any merge would improve modularity.
    """
    volumes = graph.groupBy("family").agg(F.sum("weight").alias("volume"))
    gain = col("weight") - col("volume") * col("other_volume") / total_weight
    # Break ties by hash. Using names could form a chain of merges needing one iteration per edge.
    merge_target = expr("struct(other_volume, xxhash64(other), other) AS partner")
    candidates = (
        graph.filter("family != other")
        .join(volumes, "family")
        .join(volumes.toDF("other", "other_volume"), "other")
        .groupBy("family", "volume")
        .agg(F.max(struct(gain.alias("gain"), merge_target)).alias("best"))
        .filter("best.gain > 0 AND best.partner > (volume, xxhash64(family), family)")
        .selectExpr("family AS mover", "best.partner.other AS host")
    )
    return candidates.join(candidates.selectExpr("mover AS host"), "host", "left_anti")


def _apply_merges(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("mover", column), column, "left")
    return joined.withColumn(column, coalesce("host", column)).drop("host")
