"""Test that results based on sampled boundaries, row IDs or fitted models survive executor loss."""

import pytest

from showtally.plans import models, rankings
from tests.compare import assert_rows


def simulate_executor_loss(spark) -> None:
    """Discard the executor's shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [rankings.studio_ranking, models.score_prediction, models.vote_shape_clusters],
)
def test_result_is_unchanged_after_executor_loss(spark, odd_tables, uncoalesced, query):
    result_df = query(spark, odd_tables)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)
