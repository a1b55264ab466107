"""DuckDB reference SQL for the queries in :mod:`showtally.plans.rankings`."""

from showtally.functions.student import critical_value_sql
from showtally.plans import sql_parts as sql

_ANCHORED = f"(SELECT *, unnest(list_distinct(tags)) AS anchor FROM {sql.VALID_TITLES})"
_PARTNERS = f"""(
    FROM {sql.tag_stats(_ANCHORED, "anchor")} WHERE tag <> anchor AND avg_score NOT NULL)"""

_DATED = f"""(
    SELECT *, premiered[-4:]::INT AS premiere_year FROM {sql.VALID_TITLES}
    WHERE regexp_full_match(premiered, '(Winter|Spring|Summer|Fall) [0-9]{{4}}'))"""


def _build_drilldown_cte(step: int) -> str:
    selected_tags = f"(SELECT coalesce(list(tag), []) FROM picks_{step - 1})"
    stats = sql.tag_stats(f"(FROM rows WHERE list_has_all(tags, {selected_tags}))")
    candidates = f"(FROM {stats} WHERE avg_score NOT NULL AND NOT list_contains({selected_tags}, tag))"
    return f"""picks_{step} AS MATERIALIZED (
        FROM picks_{step - 1} UNION ALL BY NAME
        SELECT {step} AS round_no, *
        FROM {sql.ranked(candidates, "composite")} WHERE position = 1)"""


GENRE_STATS = f"FROM {sql.with_composite(sql.GENRE_METRICS)}"

GENRE_RANKINGS = f"FROM {sql.rank_tags_by_measures(sql.GENRE_METRICS)}"

COMEDY_PARTNER_RANKINGS = (
    f"FROM {sql.rank_tags_by_measures(sql.comedy_partners('titles'))}"
)

GENRE_STATS_BY_SCOPE = f"""
    SELECT 'all' AS scope, * FROM {sql.GENRE_METRICS}
    UNION ALL SELECT 'comedy', * FROM {sql.comedy_stats("titles")}"""

GENRE_SCORE_INTERVALS = f"""
    SELECT tag, count(*) AS n_scored, favg(score) AS avg_score,
           avg_score - {critical_value_sql("n_scored - 1", 0.95)}
               * stddev(score) / sqrt(n_scored) AS lower_score,
           2 * avg_score - lower_score AS upper_score
    FROM (SELECT unnest(tags) AS tag, score FROM {sql.VALID_TITLES})
    WHERE score NOT NULL GROUP BY tag"""

PARTNERS_OF_EVERY_GENRE = f"""
    FROM {sql.ranked(_PARTNERS, "composite", "anchor")} WHERE position <= 10"""

LEADING_GENRE_PARTNERS = f"""
    {PARTNERS_OF_EVERY_GENRE}
    AND anchor = (
        SELECT tag FROM {sql.ranked(sql.GENRE_METRICS, "composite")} WHERE position = 1)"""

GENRE_RANKINGS_BY_YEAR = f"""
    FROM {sql.ranked(sql.tag_stats(_DATED, "premiere_year"), "composite", "premiere_year")}
    WHERE position <= 10"""

GENRE_DRILLDOWN = f"""
    WITH rows AS MATERIALIZED {sql.VALID_TITLES}, picks_0 AS (SELECT '' AS tag WHERE false),
    {", ".join(_build_drilldown_cte(step) for step in range(1, 6))}
    SELECT round_no, tag, {sql.METRIC_COLUMNS}, composite FROM picks_5"""

STUDIO_RANKING = f"""
    SELECT tag AS studio, position::BIGINT AS position, {sql.METRIC_COLUMNS}, composite
    FROM {sql.ranked(sql.tag_stats(sql.filter_valid_rows("titles", "studios")), "composite")}"""
