"""DuckDB reference queries for :mod:`showtally.plans.feeds`."""

from showtally.plans import sql_parts as sql

TITLE_SCORE_HISTORY = f"""
    WITH kept AS (
        SELECT item_id, captured_at, removed,
               CASE WHEN NOT removed THEN nullif(score, 0) END AS score
        FROM {sql.with_typed_columns("title_updates")}
        QUALIFY row_number() OVER (PARTITION BY item_id, captured_at ORDER BY update_id DESC) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY captured_at)
                - row_number() OVER (PARTITION BY item_id, removed, score ORDER BY captured_at)
                  AS run
        FROM kept)
    SELECT item_id, min(captured_at) AS valid_from,
           lead(min(captured_at)) OVER (PARTITION BY item_id ORDER BY min(captured_at)) AS valid_to,
           removed, score, count(*) AS n_captures
    FROM runs GROUP BY item_id, removed, score, run"""

WEEKLY_TOP_TITLES = f"""
    WITH captures AS (
        SELECT *, date_trunc('week', make_timestamp(epoch_us(captured_at)))::DATE AS week
        FROM {sql.with_typed_columns("title_updates")}),
    weeks AS (SELECT list(DISTINCT week) FROM captures),
    captured AS (
        FROM (SELECT *, unnest((FROM weeks)) AS week_start FROM captures) WHERE week <= week_start
        QUALIFY row_number() OVER (
            PARTITION BY week_start, item_id ORDER BY captured_at DESC, update_id DESC) = 1),
    catalogs AS (
        SELECT week_start, item_id, score, completed FROM captured WHERE NOT removed
        UNION ALL
        SELECT week_start, item_id, score, completed
        FROM (SELECT *, unnest((FROM weeks)) AS week_start FROM {sql.TYPED_TITLES})
        ANTI JOIN captured USING (week_start, item_id))
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY score DESC, item_id))::INT
               AS position,
           item_id, score
    FROM catalogs WHERE completed > 10 QUALIFY position <= 10"""

CATALOG_FIGURES_FROM_EVENTS = f"SELECT * EXCLUDE (n_entries) FROM {sql.ENTRY_COUNTS}"

LIST_STATUS_TRANSITIONS = """
    SELECT from_status, to_status, count(*) AS n_moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
           avg(micros) / 1e6 AS avg_seconds
    FROM (SELECT lag(status) OVER entry AS from_status, status AS to_status,
                 epoch_us(changed_at) - epoch_us(lag(changed_at) OVER entry) AS micros
          FROM (SELECT DISTINCT * FROM list_events)
          WHERE member_id IS NOT NULL AND status IN
                ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch', 'removed')
          WINDOW entry AS (PARTITION BY member_id, item_id ORDER BY changed_at, event_id))
    WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""

DROP_OFF_POINTS = f"""
    SELECT bucket, least(9, floor(10e0 * episodes_seen / episodes))::INT AS tenth,
           count(*) AS n_drops, count(*) / sum(count(*)) OVER (PARTITION BY bucket) AS share
    FROM {sql.CURRENT_ENTRIES}
    JOIN (SELECT item_id, max(episodes) AS episodes, max(bucket) AS bucket
          FROM {sql.TYPED_TITLES} WHERE episodes > 0 GROUP BY item_id) USING (item_id)
    WHERE status = 'dropped' AND episodes_seen >= 0 GROUP BY bucket, tenth"""

TITLE_ACTIVITY_SPIKES = """
    SELECT *, coalesce(sum(n_events) OVER (PARTITION BY item_id ORDER BY activity_date
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)
              / nullif(least(activity_date - min(activity_date) OVER (PARTITION BY item_id), 28), 0)
              AS usual_events
    FROM (SELECT item_id, make_timestamp(epoch_us(changed_at))::DATE AS activity_date,
                 count(*) AS n_events
          FROM (SELECT DISTINCT * FROM list_events) GROUP BY ALL)
    QUALIFY n_events >= 10 AND n_events >= 5 * usual_events"""

CO_COMPLETED_TITLES = f"""
    WITH done AS (
        SELECT member_id, item_id, count(*) OVER (PARTITION BY item_id) AS n
        FROM {sql.CURRENT_ENTRIES} WHERE status = 'completed')
    SELECT a.item_id,
           (row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id))::INT
               AS position,
           b.item_id AS partner_id, count(*) AS n_members, count(*) / a.n AS share
    FROM done a JOIN done b ON a.member_id = b.member_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, a.n, b.item_id QUALIFY position <= 10"""
