"""Queries that fit a model. Predictive queries also publish holdout evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from showtally.models import fair_scores, genre_graph, score_effects, vote_shapes
from showtally.models.drop_risk import predict_drop_risk
from showtally.models.genre_suggestion import suggest_genres
from showtally.models.recommendations import recommend_titles
from showtally.sources.tables import read_list_events, read_titles


def score_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of length, source and each genre on score, controlling for the others."""
    return score_effects.factor_effects(read_titles(spark, data_dir))


def voter_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title scores adjusted for voter bias."""
    return fair_scores.voter_adjusted_scores(read_list_events(spark, data_dir))


def genre_closeness_to_comedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's proximity to Comedy via paths in the co-occurrence graph."""
    return genre_graph.closeness(read_titles(spark, data_dir))


def genre_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently co-occurring genres."""
    return genre_graph.detect_communities(read_titles(spark, data_dir))


def vote_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into five clusters by vote distribution."""
    return vote_shapes.cluster_vote_distributions(read_titles(spark, data_dir))


def score_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict scores for all titles, including unrated ones, from pre-release features."""
    model = score_effects.predict_scores(read_titles(spark, data_dir))
    return model.reported(output, "score_prediction_evaluation")


def drop_risk_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that a member drops rather than completes each title they started."""
    model = predict_drop_risk(
        read_list_events(spark, data_dir), read_titles(spark, data_dir)
    )
    return model.reported(output, "drop_risk_evaluation")


def genre_suggestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest three genres for each untagged title so it can be included in the genre reports."""
    model = suggest_genres(read_titles(spark, data_dir))
    return model.reported(output, "genre_suggestion_evaluation")


def title_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten personalized title recommendations for each member."""
    model = recommend_titles(read_list_events(spark, data_dir))
    return model.reported(output, "recommendation_evaluation")
