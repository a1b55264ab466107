"""SQL fragments shared by the DuckDB reference queries.

The reference queries use the simplest approach, with whole-table windows and self-joins, so that
they share as little logic as possible with the Spark plans they validate.
"""

from showtally.schema import AUDIENCE, COUNTERS, VOTES

_WHITESPACE = r"[ \t\n\v\f\r]*"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

VOTE_LIST = f"[{', '.join(VOTES)}]"
NOT_DROPPED_COUNT = "(watching + completed + on_hold + plan_to_watch)"
METRIC_COLUMNS = "n_items, avg_views, avg_score"


def parse_decimal(column: str) -> str:
    """Parse a finite decimal, allowing surrounding whitespace. Invalid values become null."""
    value = f"TRY_CAST(regexp_extract({column}, '^{_WHITESPACE}({_DECIMAL}){_WHITESPACE}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer(column: str, sql_type: str, padded: bool = False) -> str:
    """Parse an integer as ``sql_type``. Invalid or out-of-range values become null."""
    padding = _WHITESPACE if padded else ""
    return f"TRY_CAST(regexp_extract({column}, '^{padding}([+-]?[0-9]+){padding}$', 1) AS {sql_type})"


def counter(column: str) -> str:
    """Parse a counter strictly. Missing or malformed values become null."""
    return parse_integer(column, "BIGINT", padded=True)


def split_list(column: str) -> str:
    """Split a delimited string into its non-empty elements."""
    return f"[p FOR p IN regexp_split_to_array(coalesce({column}, ''), '[,/] ') IF p <> '']"


def tags(column: str) -> str:
    """Split a delimited string into tags, excluding the ``Unknown`` placeholder."""
    return f"[t FOR t IN {split_list(column)} IF t <> 'Unknown']"


def rating_quantile(votes: str, quantile: float) -> str:
    """Find the lowest rating whose cumulative vote share exceeds ``quantile``, or null if none."""
    exceeds_quantile = f"list_sum({votes}[1:r]) > list_sum({votes}) * {quantile}"
    return f"[r FOR r IN range(1, 11) IF {exceeds_quantile}][1]::INT"


def with_median(table: str) -> str:
    """Add the median index and drop-adjusted score. Requires numeric ``votes`` and counters."""
    return f"""(
        SELECT *, coalesce({rating_quantile("votes", 0.5)} - 1, 0) AS median_index,
               median_index * {NOT_DROPPED_COUNT} / nullif({NOT_DROPPED_COUNT} + dropped, 0) AS adjusted_score
        FROM {table})"""


def with_typed_columns(table: str) -> str:
    """Cast the catalog's numeric columns, defaulting to 0, and add the derived columns."""
    cast_exprs = ", ".join(
        f"coalesce({parse_decimal(c)}, 0) AS {c}" for c in ("score", *COUNTERS, *VOTES)
    )
    return with_median(f"""(
        SELECT *, {VOTE_LIST} AS votes, {tags("genres")} AS tags,
               CASE WHEN episodes < 7 THEN 0 WHEN episodes <= 15 THEN 1 WHEN episodes <= 28 THEN 2
                    WHEN episodes <= 60 THEN 3 ELSE 4 END AS bucket
        FROM (SELECT * REPLACE ({cast_exprs}, coalesce({parse_integer("episodes", "INT")}, 0) AS episodes)
              FROM {table}))""")


def is_well_formed(column: str) -> str:
    """Build a predicate that checks whether a score or counter is valid for the genre reports."""
    if column == "score":
        return f"(score IS NULL OR score = 'Unknown' OR {parse_decimal('score')} IS NOT NULL)"
    return f"({column} IS NULL OR {counter(column)} IS NOT NULL)"


VIEWS = " + ".join(f"coalesce({counter(column)}, 0)::HUGEINT" for column in AUDIENCE)


def filter_valid_rows(table: str, tag_column: str = "genres") -> str:
    """Select rows valid for the genre reports, with ``tags``, ``views`` and a numeric score."""
    return f"""(
        SELECT * REPLACE ({parse_decimal("score")} AS score), {tags(tag_column)} AS tags, {VIEWS} AS views
        FROM (FROM {table} WHERE {" AND ".join(map(is_well_formed, ("score", *AUDIENCE)))}))"""


def tag_stats(rows: str, *by: str) -> str:
    """Aggregate validated rows into title count, average views and average score per tag."""
    return f"""(
        SELECT {", ".join((*by, "tag"))}, count(*) AS n_items,
               TRY_CAST(sum(views) // count(*) AS BIGINT) AS avg_views, favg(score) AS avg_score
        FROM (SELECT *, unnest(tags) AS tag FROM {rows}) GROUP BY ALL)"""


def with_composite(stats: str, *by: str) -> str:
    """Add the composite score and the maxima used to normalize it to the tag statistics."""
    return f"""(
        SELECT *, max(n_items) OVER w AS max_items, max(avg_views) OVER w AS max_views,
               10e0 * n_items / max_items + 10e0 * avg_views / nullif(max_views, 0) + avg_score
                   AS composite
        FROM {stats} WINDOW w AS ({_partition_clause(by)}))"""


def ranked(stats: str, column: str, *by: str) -> str:
    """Rank tag statistics by ``column``, adding ``position`` and the composite score."""
    order_clause = f"ORDER BY round({column}, 11) DESC NULLS LAST, tag"
    return f"""(
        SELECT {"".join(f"{key}, " for key in by)}
               (row_number() OVER ({_partition_clause(by)} {order_clause}))::INT AS position,
               tag, {METRIC_COLUMNS}, composite
        FROM {with_composite(stats, *by)})"""


def rank_tags_by_measures(stats: str) -> str:
    """Select the top ten tags by each of the four measures."""
    measure_columns = {
        "score": "avg_score",
        "count": "n_items",
        "views": "avg_views",
        "composite": "composite",
    }
    rankings = " UNION ALL ".join(
        f"SELECT '{measure}' AS measure, * FROM {ranked('figures', column)} WHERE position <= 10"
        for measure, column in measure_columns.items()
    )
    return f"(WITH figures AS {stats} {rankings})"


def comedy_stats(table: str) -> str:
    """Compute per-genre statistics over the Comedy titles."""
    return tag_stats(
        f"(FROM {filter_valid_rows(table)} WHERE list_contains(tags, 'Comedy'))"
    )


def comedy_partners(table: str) -> str:
    """Select statistics for genres that co-occur with Comedy and have an average score."""
    return (
        f"(FROM {comedy_stats(table)} WHERE tag <> 'Comedy' AND avg_score IS NOT NULL)"
    )


def top_titles(table: str) -> str:
    """Select the top ten titles by score among those with more than ten completions."""
    return f"""(
        SELECT (row_number() OVER (ORDER BY score DESC, item_id, name, median_index, adjusted_score)
               )::INT AS position, item_id, name, score, median_index, adjusted_score
        FROM {with_typed_columns(table)} WHERE completed > 10 QUALIFY position <= 10)"""


def bucket_scores(table: str) -> str:
    """Compute the count and average score of rated titles per episode bucket."""
    return f"""(
        SELECT bucket::INT AS bucket, count(score) AS n_items, favg(score) AS avg_score
        FROM range(5) buckets(bucket)
        LEFT JOIN (FROM {with_typed_columns(table)} WHERE score <> 0) USING (bucket) GROUP BY ALL)"""


def source_scores(table: str) -> str:
    """Compute the count and average score of rated titles per source material."""
    return f"""(
        SELECT source, count(*) AS n_items, favg(score) AS avg_score
        FROM {with_typed_columns(table)} WHERE score <> 0 GROUP BY ALL)"""


def _partition_clause(by: tuple[str, ...]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""


TYPED_TITLES = with_typed_columns("titles")
RATED_TITLES = f"(FROM {TYPED_TITLES} WHERE score <> 0)"
VALID_TITLES = filter_valid_rows("titles")
GENRE_METRICS = tag_stats(VALID_TITLES)
TITLE_TAGS = f"(SELECT DISTINCT item_id, unnest({tags('genres')}) AS tag FROM titles)"

LATEST_UPDATES = """(
    FROM title_updates
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY captured_at DESC, update_id DESC) = 1)"""

CURRENT_ENTRIES = """(
    FROM list_events WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, item_id ORDER BY changed_at DESC, event_id DESC) = 1)"""

ENTRY_COUNTS = f"""(
    SELECT item_id, count(*) AS n_entries,
           {", ".join(f"count(*) FILTER (status = '{status}') AS {status}" for status in COUNTERS)},
           [{", ".join(f"count(*) FILTER (vote = {rating})" for rating in range(1, 11))}] AS votes,
           avg(vote) FILTER (vote BETWEEN 1 AND 10) AS score
    FROM {CURRENT_ENTRIES} WHERE status IN {COUNTERS} GROUP BY item_id)"""
