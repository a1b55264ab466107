"""Near-duplicate detection by embedding cosine similarity, using an NN-descent neighbor graph.

Identical vectors are deduplicated before the search. A link is a graph edge whose similarity is at
or above the threshold. A point is dense (``crowded``) if it has more links than fit in its neighbor
list. Its links are found and counted exactly, including those to other components of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from showtally.llm.components import connected_components
from showtally.llm.crowded_links import count_dense_links, find_component_links
from showtally.llm.neighbor_graph import (
    NNDescentConfig,
    estimate_link_recall,
    build_neighbor_graph,
)
from showtally.operators.skew import lookup
from showtally.sources.scratch import stage, tidy

_IS_VALID_EMBEDDING = """coalesce(
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false
)"""


@tidy
def find_similar_vectors(
    embeddings: DataFrame,
    search: NNDescentConfig = NNDescentConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Group similar embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its
    component) and ``kept``. Pairs below ``search.threshold`` are never linked. ``audited_recall``
    is the link recall measured on the dense or the sparse probe points, whichever is lower.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has
    no links. Vectors of different lengths are never linked. Rows with a null id are dropped, and
    duplicate ids use their greatest valid vector. Other columns are ignored, and empty input
    produces empty output.
    """
    vectors = stage(
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long"))
        .agg(F.max(when(expr(_IS_VALID_EMBEDDING), col("embedding"))).alias("vector"))
    )
    points = stage(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    graph = build_neighbor_graph(points, search)
    dense_nodes = graph.lists.filter("crowded").select("node", "crowded").distinct()
    members = stage(
        points.join(connected_components(graph.connect), "node", "left")
        .join(dense_nodes, "node", "left")
        .withColumns(
            {"root": coalesce("root", "node"), "crowded": isnotnull("crowded")}
        )
    )

    counts = _count_sparse_links(
        graph.lists.filter(col("cosine") >= search.threshold), members
    )
    if not members.filter("crowded").isEmpty():
        members = _merge_components(
            members, find_component_links(members, search.threshold, tile_size)
        )
        counts = counts.unionByName(
            count_dense_links(members, search.threshold, tile_size)
        )
    totals = stage(counts.groupBy("node").agg(F.sum("n_links").alias("n_links")))
    result = lookup(
        vectors, members.join(totals, "node", "left"), ["vector"], "vec_id", "left"
    )
    return result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    ).withColumn("audited_recall", lit(estimate_link_recall(totals, graph, search)))


def _merge_components(members: DataFrame, component_links: DataFrame) -> DataFrame:
    """Assign a common ``root`` to the members of components connected by ``component_links``."""
    if component_links.isEmpty():
        return members
    root_mapping = connected_components(component_links).toDF("root", "merged")
    joined = lookup(members, root_mapping, ["root"], "node", "left")
    return stage(joined.withColumn("root", coalesce("merged", "root")).drop("merged"))


def _count_sparse_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per endpoint of each link between sparse points.

    ``n_links`` is the number of copies of the opposite endpoint.
    """
    sparse_members = members.filter("NOT crowded")
    return (
        links.filter("NOT crowded")
        .selectExpr("stack(2, node, neighbor, neighbor, node) AS (node, neighbor)")
        .distinct()
        .join(sparse_members.select("node"), "node", "left_semi")
        .join(
            sparse_members.selectExpr("node AS neighbor", "copies AS n_links"),
            "neighbor",
        )
        .select("node", "n_links")
    )
