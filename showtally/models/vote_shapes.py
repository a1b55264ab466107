"""K-means clustering of titles by their vote distributions."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from showtally.errors import NotConvergedError
from showtally.functions.numbers import row_sum
from showtally.operators.titles import with_vote_counts
from showtally.operators.totals import sum_by_key
from showtally.schema import VOTES
from showtally.session import run_concurrently
from showtally.sources.scratch import stage_measured

_MAX_ITERATIONS = 10_000


def cluster_vote_distributions(
    titles: DataFrame, k: int = 5, vote_threshold: float = 10, n_runs: int = 3
) -> DataFrame:
    """Cluster titles with more than ``vote_threshold`` votes by their normalized vote histograms.

    ``distance`` is the squared Euclidean distance from a title's distribution to its centroid.
    K-means can converge to a poor local optimum, so the best of ``n_runs`` seeded runs is used.
    """
    histograms = sum_by_key(
        ["item_id"], with_vote_counts(titles).select("item_id", *VOTES)
    )
    n_votes = row_sum(VOTES)
    eligible_titles = histograms.withColumn("n_votes", n_votes).filter(
        (n_votes > vote_threshold) & (n_votes < math.inf)
    )
    distributions, (n_distinct,) = stage_measured(
        eligible_titles.selectExpr(
            "item_id", "n_votes", *(f"{v} / n_votes AS {v}" for v in VOTES)
        ),
        n_shapes=hll_sketch_estimate(hll_sketch_agg(xxhash64(*VOTES))),
    )
    if min(k, n_distinct) > 1:
        features = distributions.withColumn("features", array_to_vector(array(*VOTES)))
        clustered = _fit_best_kmeans(features, min(k, n_distinct), n_runs).transform(
            features
        )
    else:
        clustered = distributions.withColumn("cluster", lit(0))

    # Recompute the centroids, since the model's centers lag the final assignment by one iteration.
    centroids = clustered.groupBy("cluster").agg(
        *(avg(v).alias(f"mean_{v}") for v in VOTES)
    )
    distance_expr = " + ".join(f"pow({v} - mean_{v}, 2)" for v in VOTES)
    return clustered.join(broadcast(centroids), "cluster", "left").selectExpr(
        "item_id", "n_votes", "cluster", f"{distance_expr} AS distance"
    )


def _fit_best_kmeans(features: DataFrame, k: int, n_runs: int) -> KMeansModel:
    """Return the lowest-cost model. Each run iterates until no center moves by more than 0.0001."""
    make_kmeans = partial(
        KMeans,
        k=k,
        initSteps=4,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
        predictionCol="cluster",
    )
    fit_tasks = (
        partial(make_kmeans(seed=seed).fit, features) for seed in range(n_runs)
    )
    best_model = min(
        run_concurrently(features.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter == _MAX_ITERATIONS:
        raise NotConvergedError(
            f"the clusters still move after {_MAX_ITERATIONS} steps"
        )
    return best_model
