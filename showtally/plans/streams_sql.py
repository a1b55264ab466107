"""DuckDB reference SQL for :mod:`showtally.plans.streams`, expressed as batch queries."""

from showtally.plans import sql_parts as sql
from showtally.plans.deliveries_sql import LOADED_CATALOG
from showtally.schema import REPORT_COLUMNS

_PRESENT = f"(FROM {sql.LATEST_UPDATES} WHERE NOT removed)"

CATALOG_UPSERT = f"""
    SELECT item_id, update_id, {", ".join(REPORT_COLUMNS)} FROM {_PRESENT}
    UNION ALL
    SELECT item_id, NULL, {", ".join(REPORT_COLUMNS)}
    FROM titles ANTI JOIN title_updates USING (item_id)"""

GENRE_STATS_REFRESH = (
    f"FROM {sql.tag_stats(sql.filter_valid_rows(f'({CATALOG_UPSERT})'))}"
)

STREAM_CURRENT_TITLES = f"""
    SELECT item_id, update_id, captured_at, name, score, median_index, adjusted_score
    FROM {sql.with_typed_columns(_PRESENT)}"""

STREAM_EPISODE_BUCKET_SCORES = f"FROM {sql.bucket_scores(_PRESENT)}"

STREAM_CSV_SOURCE_SCORES = f"FROM {sql.source_scores(LOADED_CATALOG)}"

STREAM_GENRE_LEADERBOARD = (
    f"FROM {sql.ranked(sql.GENRE_METRICS, 'composite')} WHERE position <= 10"
)

STREAM_TITLE_MEDIANS = f"""
    SELECT item_id, n_entries, list_sum(votes)::BIGINT AS n_votes, median_index, adjusted_score
    FROM {sql.with_median(sql.ENTRY_COUNTS)}"""

STREAM_DAILY_GENRE_ACTIVITY = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS activity_date, tag, count(*) AS n_events,
           count(*) FILTER (status = 'completed') AS n_completed,
           count(*) FILTER (status = 'dropped') AS n_dropped,
           avg(vote) FILTER (vote BETWEEN 1 AND 10) AS avg_vote
    FROM (SELECT DISTINCT * FROM list_events) LEFT JOIN {sql.TITLE_TAGS} USING (item_id)
    GROUP BY ALL"""
