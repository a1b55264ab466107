"""DuckDB reference SQL for the queries in :mod:`showtally.plans.summaries`."""

from showtally.plans import sql_parts as sql

SCORE_BY_EPISODE_BUCKET = f"FROM {sql.bucket_scores('titles')}"

SCORE_BY_SOURCE = f"FROM {sql.source_scores('titles')}"

CLAMPED_EPISODE_GROUPS = f"""
    SELECT greatest(200, episodes) AS episode_key, count(*) AS n_items
    FROM {sql.TYPED_TITLES} GROUP BY ALL"""

EPISODE_SCORE_CURVE = f"""
    SELECT least(200, episodes) AS episode_key, count(*) AS n_items, favg(score) AS avg_score,
           min(score) AS min_score, list(score ORDER BY score)[count(*) // 2 + 1] AS median_score,
           max(score) AS max_score
    FROM {sql.RATED_TITLES} GROUP BY episode_key"""

SOURCE_LENGTH_BREAKDOWN = f"""
    SELECT CASE grouping(source, bucket) WHEN 0 THEN 'cell' WHEN 1 THEN 'source'
                WHEN 2 THEN 'bucket' ELSE 'total' END AS level,
           source, bucket, count(*) AS n_items, favg(score) AS avg_score
    FROM {sql.RATED_TITLES} GROUP BY CUBE (source, bucket) HAVING count(*) > 0"""

GENRE_SCORES_BY_SOURCE = f"""
    SELECT tag, source, count(*) AS n_items, favg(score) AS avg_score,
           count(*) / sum(count(*)) OVER genre AS share,
           sum(sum(score)) OVER genre / sum(count(*)) OVER genre AS tag_avg_score
    FROM (SELECT *, unnest(tags) AS tag FROM {sql.RATED_TITLES})
    GROUP BY tag, source WINDOW genre AS (PARTITION BY tag)"""

SCORE_CORRELATIONS = f"""
    WITH rows AS (SELECT *, watching + completed + on_hold + dropped AS views FROM {sql.RATED_TITLES}),
    points AS (
        SELECT 'episodes' AS factor, episodes::DOUBLE AS x, score FROM rows WHERE episodes > 0
        UNION ALL SELECT 'views', views, score FROM rows
        UNION ALL SELECT 'drop_share', dropped / (views + plan_to_watch), score
                  FROM rows WHERE views + plan_to_watch > 0),
    ranks AS (
        SELECT *,
               rank() OVER (PARTITION BY factor ORDER BY x)
                   + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS x_rank,
               rank() OVER (PARTITION BY factor ORDER BY score)
                   + (count(*) OVER (PARTITION BY factor, score) - 1) / 2 AS score_rank
        FROM points)
    SELECT factor, count(x) AS n_items, nullif(corr(x, score), 'NaN') AS pearson,
           nullif(corr(x_rank, score_rank), 'NaN') AS spearman
    FROM (VALUES ('episodes'), ('views'), ('drop_share')) factors(factor)
    LEFT JOIN ranks USING (factor) GROUP BY factor"""

_DAY = "[A-Z][a-z][a-z] [1-9][0-9]?, [1-9][0-9][0-9][0-9]"

AIRING_CALENDAR = f"""
    WITH runs AS (
        SELECT nullif(score, 0) AS score, year(began) * 4 + quarter(began) - 1 AS first_quarter,
               year(ended) * 4 + quarter(ended) - 1 AS last_quarter
        FROM (SELECT *, try_strptime(string_split(aired, ' to ')[1], '%b %d, %Y') AS began,
                     try_strptime(string_split(aired, ' to ')[-1], '%b %d, %Y') AS ended
              FROM {sql.TYPED_TITLES} WHERE regexp_full_match(aired, '{_DAY}( to ({_DAY}|[?]))?'))
        WHERE began <= ended OR began NOT NULL AND ends_with(aired, '?')
    ), quarters AS (
        SELECT unnest(range(min(first_quarter), max(greatest(first_quarter, last_quarter)) + 1)) q
        FROM runs)
    SELECT (q // 4)::INT AS air_year, (q % 4 + 1)::INT AS air_quarter,
           count(*) FILTER (q = first_quarter) AS n_starts,
           count(*) FILTER (q = last_quarter) AS n_ends,
           count(first_quarter) AS n_on_air, favg(score) AS avg_score
    FROM quarters LEFT JOIN runs ON q BETWEEN first_quarter AND coalesce(last_quarter, 99999)
    GROUP BY q"""
