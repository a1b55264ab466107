"""DuckDB reference SQL for the queries in :mod:`showtally.plans.titles`."""

from showtally.plans import sql_parts as sql
from showtally.schema import AUDIENCE, COUNTERS

TOP_TITLES = f"FROM {sql.top_titles('titles')}"

TYPED_CATALOG = f"SELECT item_id, score, episodes, {', '.join(COUNTERS)}, votes FROM {sql.TYPED_TITLES}"

TITLE_METRICS = f"""
    SELECT item_id, name, score, median_index,
           CASE WHEN list_sum(votes) > 0 THEN median_index + 1 END AS median_score,
           {", ".join(COUNTERS)}, adjusted_score
    FROM {sql.TYPED_TITLES}"""

TAGGED_TITLES = f"""
    SELECT item_id, score, {sql.split_list("genres")} AS tags,
           CASE WHEN {" AND ".join(map(sql.is_well_formed, AUDIENCE))}
                THEN TRY_CAST({sql.VIEWS} AS BIGINT) END AS views
    FROM titles"""

TITLE_VOTE_SPREAD = f"""
    SELECT item_id, score, list_sum(counts) AS n_votes,
           list_sum([n * rating FOR n, rating IN counts]) / n_votes AS mean_vote,
           {sql.rating_quantile("counts", 0.25)} AS lower_quartile,
           {sql.rating_quantile("counts", 0.5)} AS median_score,
           {sql.rating_quantile("counts", 0.75)} AS upper_quartile,
           list_position(counts, list_max(counts)) AS commonest_vote,
           (counts[1] + counts[10]) / n_votes AS extreme_share
    FROM (SELECT *, [greatest(n, 0) FOR n IN votes] AS counts FROM {sql.TYPED_TITLES})
    WHERE n_votes > 0"""

VOTE_WEIGHTED_TOP_TITLES = f"""
    WITH entrants AS (
        SELECT item_id, name, score, list_sum([greatest(n, 0) FOR n IN votes]) AS n_votes
        FROM {sql.RATED_TITLES}
        QUALIFY row_number() OVER (
            PARTITION BY item_id ORDER BY n_votes DESC, score DESC, name DESC NULLS LAST) = 1)
    SELECT (row_number() OVER (ORDER BY weighted_score DESC, item_id))::INT AS position, *
    FROM (SELECT *, (n_votes * score + 100 * avg(score) OVER ()) / (n_votes + 100) AS weighted_score
          FROM entrants)
    QUALIFY position <= 10"""

DROP_ADJUSTED_RANKING = f"""
    SELECT item_id, score, median_index, adjusted_score,
           rank() OVER (ORDER BY score DESC) AS score_rank,
           CASE WHEN adjusted_score IS NOT NULL
                THEN rank() OVER (ORDER BY adjusted_score DESC NULLS LAST) END AS adjusted_rank,
           score_rank - adjusted_rank AS places_gained
    FROM {sql.TYPED_TITLES} WHERE completed > 10"""

TOP_TITLES_PER_GENRE = f"""
    SELECT tag,
           (row_number() OVER (PARTITION BY tag ORDER BY score DESC, item_id))::INT AS position,
           item_id, score
    FROM (SELECT tag, item_id, max(score) AS score
          FROM (SELECT *, unnest(tags) AS tag FROM {sql.TYPED_TITLES} WHERE completed > 10) GROUP BY ALL)
    QUALIFY position <= 10"""

TITLE_STANDING_IN_GENRE = f"""
    SELECT tag, item_id, score, count(*) OVER (PARTITION BY tag) AS n_titles,
           rank() OVER (PARTITION BY tag ORDER BY score DESC) AS score_rank,
           (rank() OVER (PARTITION BY tag ORDER BY score) - 1) / n_titles AS share_below
    FROM (SELECT tag, item_id, max(score) AS score
          FROM (SELECT *, unnest(tags) AS tag FROM {sql.RATED_TITLES}) GROUP BY ALL)"""

SIMILAR_TITLES = f"""
    WITH tagged AS (
        SELECT item_id, tag, score, count(*) OVER (PARTITION BY item_id) AS n_tags
        FROM {sql.TITLE_TAGS}
        JOIN (SELECT item_id, max(nullif(score, 0)) AS score FROM {sql.TYPED_TITLES} GROUP BY ALL)
        USING (item_id)
    ), pairs AS (
        SELECT a.item_id, b.item_id AS similar_id, count(*)::INT AS n_shared,
               count(*) / (a.n_tags + b.n_tags - count(*)) AS similarity, b.score AS similar_score
        FROM tagged a JOIN tagged b ON a.tag = b.tag AND a.item_id <> b.item_id
        GROUP BY a.item_id, a.n_tags, b.item_id, b.n_tags, b.score)
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id
               ORDER BY similarity DESC, similar_score DESC NULLS LAST, similar_id))::INT
               AS position,
           similar_id, n_shared, similarity, similar_score
    FROM pairs QUALIFY position <= 10"""
