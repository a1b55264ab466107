"""Watch list state and activity metrics derived from the change event feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    least,
    lit,
    try_divide,
    unix_date,
)

from showtally.functions import ratings
from showtally.functions.dates import utc_date
from showtally.functions.episodes import episode_bucket
from showtally.functions.numbers import lenient_int
from showtally.operators.ordering import (
    SKEWED_GROUP_ROWS,
    apply_with_skew_handling,
    with_previous,
)
from showtally.operators.totals import sum_by_key
from showtally.operators.versions import get_latest_rows
from showtally.schema import COUNTERS, RATINGS, REMOVED, VOTES
from showtally.sources.scratch import stage

# An entry is one title on one member's list. EVENT_ORDER sorts its changes from oldest to newest.
ENTRY_KEY = ("member_id", "item_id")
EVENT_ORDER = ("changed_at", "event_id")

_DEFAULT_STATE_COLUMNS = ("status", "vote")
_MICROS_PER_SECOND = 1_000_000


def select_entry_changes(
    events: DataFrame, state_cols: Sequence[str] = _DEFAULT_STATE_COLUMNS
) -> DataFrame:
    """Select the entry key, ordering and state columns, dropping events with a null member id."""
    return events.filter("member_id IS NOT NULL").select(
        *ENTRY_KEY, *EVENT_ORDER, *state_cols
    )


def get_current_entries(
    events: DataFrame, state_cols: Sequence[str] = _DEFAULT_STATE_COLUMNS
) -> DataFrame:
    """Return the latest state of each entry."""
    return get_latest_rows(
        select_entry_changes(events, state_cols), ENTRY_KEY, EVENT_ORDER
    )


def aggregate_entry_totals(entries: DataFrame) -> DataFrame:
    """Count each title's entries by status and by vote, including only the five list statuses."""
    return (
        entries.filter(col("status").isin(*COUNTERS))
        .groupBy("item_id")
        .agg(
            count("*").alias("n_entries"),
            *(
                expr(f"count_if(status = '{status}') AS {status}")
                for status in COUNTERS
            ),
            *(
                expr(f"count_if(vote = {r}) AS {vote_col}")
                for r, vote_col in zip(RATINGS, VOTES)
            ),
        )
    )


def catalog_figures(events: DataFrame) -> DataFrame:
    """Compute the audience counters, vote histogram and mean vote for each listed title."""
    return aggregate_entry_totals(get_current_entries(events)).select(
        "item_id",
        *COUNTERS,
        ratings.vote_histogram().alias("votes"),
        ratings.mean_vote().alias("score"),
    )


def status_transitions(
    events: DataFrame, crowded_rows: int = SKEWED_GROUP_ROWS
) -> DataFrame:
    """Compute the count, share and mean elapsed time of each status transition."""
    changes = select_entry_changes(events, ["status"]).filter(
        col("status").isin(*COUNTERS, REMOVED)
    )
    transitions = apply_with_skew_handling(
        changes, ENTRY_KEY, _get_status_transitions, crowded_rows
    )
    totals = transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("n_moves"),
        F.sum(col("micros").cast("decimal(20, 0)")).alias("micros"),
    )
    n_moves = col("n_moves")
    return totals.select(
        "from_status",
        "to_status",
        n_moves,
        (n_moves / F.sum(n_moves).over(Window.partitionBy("from_status"))).alias(
            "share"
        ),
        (col("micros").cast("double") / n_moves / _MICROS_PER_SECOND).alias(
            "avg_seconds"
        ),
    )


def compute_drop_off_points(events: DataFrame, titles: DataFrame) -> DataFrame:
    """Count dropped entries by episode bucket and progress through the title, in tenths (0 to 9).

    Drops with unknown progress or an unknown episode count are excluded. Duplicate title ids use
    their maximum episode count.
    """
    episode_counts = titles.groupBy("item_id").agg(
        F.max(lenient_int("episodes")).alias("episodes")
    )
    progress_bin = expr("int(least(9, bigint(episodes_seen) * 10 DIV episodes))")
    return (
        get_current_entries(events, ["status", "episodes_seen"])
        .filter("status = 'dropped' AND episodes_seen >= 0")
        .join(stage(episode_counts.filter("episodes > 0")), "item_id")
        .groupBy(
            episode_bucket("episodes").alias("bucket"), progress_bin.alias("tenth")
        )
        .agg(count("*").alias("n_drops"))
        .withColumn("share", expr("n_drops / sum(n_drops) OVER (PARTITION BY bucket)"))
    )


def detect_activity_spikes(
    events: DataFrame,
    spike_factor: float = 5,
    min_events: int = 10,
    lookback_days: int = 28,
) -> DataFrame:
    """Find days when a title's event count is at least ``spike_factor`` times its trailing mean.

    The mean covers the previous ``lookback_days``, starting no earlier than the title's first
    event, and counts days without events as 0. A title's first day is therefore never a spike, and
    titles are evaluated independently. Redelivered events are deduplicated.
    """
    daily_counts = events.groupBy(
        "item_id", utc_date("changed_at").alias("activity_date")
    ).agg(count_distinct("event_id").alias("n_events"))
    epoch_day = unix_date("activity_date")
    window = Window.partitionBy("item_id").orderBy(epoch_day)
    prior_events = coalesce(
        F.sum("n_events").over(window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    prior_days = least(epoch_day - F.min(epoch_day).over(window), lit(lookback_days))
    return (
        daily_counts.withColumn("usual_events", try_divide(prior_events, prior_days))
        .filter(col("n_events") >= min_events)
        .filter(col("n_events") >= spike_factor * col("usual_events"))
    )


def aggregate_activity_totals(events: DataFrame, tags_by_title: DataFrame) -> DataFrame:
    """Aggregate events, completions, drops and votes by ``activity_date`` and genre.

    Events must already be deduplicated. Untagged titles are grouped under a null tag. Events are
    pre-aggregated by title and day before the tag join, so a trending title does not skew it.
    """
    vote = ratings.valid_vote("vote")
    title_totals = events.groupBy("item_id", "activity_date").agg(
        count("*").alias("n_events"),
        expr("count_if(status = 'completed')").alias("n_completed"),
        expr("count_if(status = 'dropped')").alias("n_dropped"),
        count(vote).alias("n_votes"),
        F.sum(vote).alias("vote_total"),
    )
    tagged = title_totals.join(tags_by_title, "item_id", "left")
    exploded = tagged.withColumn("tag", explode_outer("tags")).drop("item_id", "tags")
    return sum_by_key(["activity_date", "tag"], exploded)


def build_activity_report(totals: DataFrame) -> DataFrame:
    """Return counts and the mean vote from the output of :func:`aggregate_activity_totals`."""
    avg_vote = try_divide("vote_total", "n_votes")
    return totals.withColumn("avg_vote", avg_vote).drop("vote_total", "n_votes")


def _get_status_transitions(changes: DataFrame, sliced: bool) -> DataFrame:
    lagged = with_previous(
        changes.distinct(),
        ENTRY_KEY,
        EVENT_ORDER,
        ["status", "changed_at"],
        sliced=sliced,
    )
    return lagged.filter("previous IS NOT NULL").selectExpr(
        "previous.status AS from_status",
        "status AS to_status",
        "unix_micros(changed_at) - unix_micros(previous.changed_at) AS micros",
    )
