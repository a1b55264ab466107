"""Per-title metrics and rankings, using lenient numeric parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    nullifzero,
    try_divide,
    when,
)

from showtally.functions import ratings
from showtally.functions.means import mean_score, score_totals
from showtally.functions.numbers import lenient_double, lenient_int, row_sum
from showtally.functions.tags import known_tags
from showtally.functions.text import normalized_value
from showtally.operators.ordering import with_rank_counts
from showtally.operators.ranking import DEFAULT_TOP_K, top_k
from showtally.operators.versions import get_latest_rows
from showtally.schema import COUNTERS, VOTES
from showtally.sources.scratch import stage

# A title is eligible for ranking once more than this many members have completed it.
COMPLETED_THRESHOLD = 10


def normalize_text(titles: DataFrame) -> DataFrame:
    """Normalize all string columns using the same rules as the CSV loader."""
    string_columns = [
        column for column, data_type in titles.dtypes if data_type == "string"
    ]
    return titles.withColumns(
        {column: normalized_value(column) for column in string_columns}
    )


def with_numeric_columns(titles: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns leniently: ``episodes`` as an integer, all others as doubles."""
    return titles.withColumns(
        {c: lenient_int(c) if c == "episodes" else lenient_double(c) for c in columns}
    )


def with_vote_counts(titles: DataFrame) -> DataFrame:
    """Parse the vote columns leniently, clamping negative counts to 0."""
    zero = lit(0.0)
    return titles.withColumns(
        {column: greatest(lenient_double(column), zero) for column in VOTES}
    )


def with_rating(titles: DataFrame) -> DataFrame:
    """Parse ``score`` and replace 0, the sentinel for unrated titles, with null."""
    return with_numeric_columns(titles, "score").withColumn(
        "score", nullifzero("score")
    )


def rated(titles: DataFrame) -> DataFrame:
    """Parse ``score`` and return the rows where it is nonzero."""
    return with_numeric_columns(titles, "score").filter("score != 0")


def filter_ranking_eligible(
    titles: DataFrame, completed_above: float = COMPLETED_THRESHOLD
) -> DataFrame:
    """Keep rows with more than ``completed_above`` completions, leaving column types unchanged."""
    return titles.filter(lenient_double("completed") > completed_above)


def with_median(df: DataFrame) -> DataFrame:
    """Add ``median_index`` and the drop-adjusted score. Votes and counters must be numeric."""
    medians = df.withColumn("median_index", ratings.median_index())
    return medians.withColumn(
        "adjusted_score", ratings.drop_adjusted_score("median_index")
    )


def with_metrics(titles: DataFrame) -> DataFrame:
    """Parse score, counters and votes, then add the median and the drop-adjusted score."""
    return with_median(with_numeric_columns(titles, "score", *COUNTERS, *VOTES))


def build_typed_catalog(titles: DataFrame) -> DataFrame:
    """Parse each row's numeric columns and pack its votes into a single histogram column."""
    numeric_columns = ("score", "episodes", *COUNTERS)
    return with_numeric_columns(titles, *numeric_columns, *VOTES).select(
        "item_id", *numeric_columns, ratings.vote_histogram().alias("votes")
    )


def title_metrics(titles: DataFrame) -> DataFrame:
    """Return each row's score, median, counters and drop-adjusted score.

    ``median_index`` is zero-based and is also 0 when there are no votes. ``median_score`` is the
    rating itself and is null when there are no votes.
    """
    median_score = when(row_sum(VOTES) > 0, col("median_index") + 1).alias(
        "median_score"
    )
    return with_metrics(titles).select(
        "item_id",
        "name",
        "score",
        "median_index",
        median_score,
        *COUNTERS,
        "adjusted_score",
    )


def top_titles(
    titles: DataFrame,
    k: int = DEFAULT_TOP_K,
    completed_above: float = COMPLETED_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` eligible titles by score. Unrated titles are ranked with score 0."""
    columns = ("item_id", "name", "score", "median_index", "adjusted_score")
    order = [desc("score"), *(asc_nulls_last(c) for c in columns if c != "score")]
    eligible = with_metrics(filter_ranking_eligible(titles, completed_above)).select(
        *columns
    )
    return top_k(eligible, k, order).select("position", *columns)


def get_vote_weighted_top_titles(
    titles: DataFrame, k: int = DEFAULT_TOP_K, prior_votes: float = 100
) -> DataFrame:
    """Return the top ``k`` rated titles by Bayesian average score.

    The prior is the global mean, weighted by ``prior_votes``. Rows are deduplicated by
    ``item_id``, keeping the row with the most votes.
    """
    rated_titles = with_vote_counts(rated(titles)).withColumn("n_votes", row_sum(VOTES))
    rated_titles = rated_titles.select("item_id", "name", "score", "n_votes")
    deduplicated = stage(
        get_latest_rows(rated_titles, ["item_id"], ["n_votes", "score"])
    )
    global_mean = deduplicated.agg(*score_totals()).select(mean_score()).scalar()
    weighted_sum = expr("n_votes * score") + prior_votes * global_mean
    total_weight = col("n_votes") + prior_votes
    weighted = deduplicated.withColumn(
        "weighted_score", try_divide(weighted_sum, total_weight)
    )
    ranked = top_k(weighted, k, [desc("weighted_score"), "item_id"])
    return ranked.select("position", *rated_titles.columns, "weighted_score")


def rank_by_drop_adjusted_score(
    titles: DataFrame, completed_above: float = COMPLETED_THRESHOLD
) -> DataFrame:
    """Rank eligible titles by published score and by drop-adjusted score. Ties share a rank."""
    columns = ("item_id", "score", "median_index", "adjusted_score")
    eligible = with_metrics(filter_ranking_eligible(titles, completed_above))
    metrics = stage(eligible.select(*columns, *COUNTERS))
    sort_key = ratings.drop_adjusted_sort_key("median_index").alias("adjusted")
    by_score = stage(
        with_rank_counts(metrics, ["score"]).select(
            *columns, "score_standing", sort_key
        )
    )
    return with_rank_counts(by_score, ["adjusted"]).selectExpr(
        *columns,
        "score_standing.above + 1 AS score_rank",
        "adjusted_standing.above + 1 AS adjusted_rank",
        "score_standing.above - adjusted_standing.above AS places_gained",
    )


def compute_vote_spread(titles: DataFrame) -> DataFrame:
    """Compute the quartiles, mean, mode and share of extreme votes for each row with votes."""
    parsed = with_vote_counts(with_numeric_columns(titles, "score"))
    # Drop rows without votes using a generator. A filter would be pushed below the parsing and
    # duplicate its expressions in a generated method too large for the JVM to compile.
    n_votes = explode(when(row_sum(VOTES) > 0, array(row_sum(VOTES))))
    return parsed.withColumn("n_votes", n_votes).select(
        "item_id",
        "score",
        "n_votes",
        ratings.mean_vote().alias("mean_vote"),
        ratings.vote_quantile(0.25).alias("lower_quartile"),
        ratings.vote_quantile(0.5).alias("median_score"),
        ratings.vote_quantile(0.75).alias("upper_quartile"),
        ratings.commonest_vote().alias("commonest_vote"),
        (row_sum((VOTES[0], VOTES[-1])) / col("n_votes")).alias("extreme_share"),
    )


def top_titles_per_genre(
    titles: DataFrame,
    k: int = DEFAULT_TOP_K,
    completed_above: float = COMPLETED_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` eligible titles per genre, ranking each id once by its highest score."""
    scores = _get_best_score_per_genre(
        with_numeric_columns(filter_ranking_eligible(titles, completed_above), "score")
    )
    ranked = top_k(scores, k, [desc("score"), "item_id"], by=["tag"])
    return ranked.select("tag", "position", "item_id", "score")


def rank_within_genre(titles: DataFrame) -> DataFrame:
    """Rank rated titles within each genre and compute the fraction that score lower."""
    scores = stage(_get_best_score_per_genre(rated(titles)))
    rank_counts = with_rank_counts(scores, ["score"], by=["tag"]).select(
        "*", "score_standing.*"
    )
    return rank_counts.selectExpr(
        "tag",
        "item_id",
        "score",
        "below + equal + above AS n_titles",
        "above + 1 AS score_rank",
        "below / (below + equal + above) AS share_below",
    )


def _get_best_score_per_genre(scored_titles: DataFrame) -> DataFrame:
    exploded = scored_titles.select(
        explode(known_tags("genres")).alias("tag"), "item_id", "score"
    )
    return exploded.groupBy("tag", "item_id").agg(F.max("score").alias("score"))
