"""DuckDB reference queries for :mod:`showtally.plans.genres`."""

from showtally.plans import sql_parts as sql
from showtally.schema import COUNTERS, VOTES

_POOLED_TOTALS = f"""(
    SELECT tag, [{", ".join(f"sum({votes})" for votes in VOTES)}] AS votes,
           {", ".join(f"sum({counter}) AS {counter}" for counter in COUNTERS)}
    FROM (SELECT *, unnest(tags) AS tag FROM {sql.TYPED_TITLES}) GROUP BY tag)"""

GENRE_VOCABULARY = f"""
    SELECT tag, tag <> 'Unknown' AS known, count(*) AS n_occurrences,
           count(DISTINCT item_id) AS n_titles
    FROM (SELECT item_id, unnest({sql.split_list("genres")}) AS tag FROM titles) GROUP BY tag"""

GENRE_PAIR_AFFINITY = f"""
    WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM {sql.TITLE_TAGS})
    SELECT a.tag AS tag_a, b.tag AS tag_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
           n_both / (a.n + b.n - n_both) AS jaccard,
           n_both * (SELECT count(DISTINCT item_id) FROM tagged) / (a.n * b.n) AS lift
    FROM tagged a JOIN tagged b ON a.item_id = b.item_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n"""

GENRE_SET_STATS = f"""
    SELECT array_to_string(list_sort(list_distinct(tags)), ', ') AS genre_set,
           len(list_distinct(tags))::INT AS n_tags, count(*) AS n_items,
           count(nullif(score, 0)) AS n_rated, favg(nullif(score, 0)) AS avg_score
    FROM {sql.TYPED_TITLES} WHERE len(tags) > 0 GROUP BY ALL"""

FREQUENT_GENRE_SETS = f"""
    WITH RECURSIVE tagged AS MATERIALIZED {sql.TITLE_TAGS},
    total AS (SELECT count(DISTINCT item_id) AS n FROM tagged),
    carried AS (
        SELECT DISTINCT item_id, []::VARCHAR[] AS chosen FROM tagged
        UNION ALL
        SELECT item_id, list_append(chosen, tag) FROM carried JOIN tagged USING (item_id)
        WHERE len(chosen) = 0 OR tag > chosen[-1]
        QUALIFY count(*) OVER (PARTITION BY chosen, tag) >= greatest(10, (FROM total) / 200))
    SELECT array_to_string(chosen, ', ') AS genre_set, len(chosen)::INT AS n_tags,
           count(*) AS n_titles, count(*) / (FROM total) AS support, favg(score) AS avg_score
    FROM carried
    LEFT JOIN (SELECT item_id, max(score) AS score FROM {sql.RATED_TITLES} GROUP BY ALL) USING (item_id)
    WHERE len(chosen) > 0 GROUP BY chosen"""

GENRE_POOLED_RATINGS = f"""
    SELECT tag, votes, list_sum(votes) AS n_votes,
           list_sum([n * rating FOR n, rating IN votes]) / nullif(n_votes, 0) AS mean_vote,
           median_index, adjusted_score, dropped / nullif({sql.NOT_DROPPED_COUNT} + dropped, 0) AS drop_share
    FROM {sql.with_median(_POOLED_TOTALS)}"""
