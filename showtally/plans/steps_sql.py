"""DuckDB reference SQL for the queries in :mod:`showtally.plans.steps`."""

from showtally.plans import sql_parts as sql
from showtally.plans.deliveries_sql import (
    DATA_LINES,
    LOADED_CATALOG,
    build_all_reports_sql,
)
from showtally.plans.titles_sql import TAGGED_TITLES, TITLE_METRICS, TOP_TITLES
from showtally.schema import AUDIENCE, COUNTERS

_PARTNER_STATS = sql.comedy_partners("titles")
_GENRE_TAGS = sql.split_list("genres")


def _build_top_tags_sql(stats: str, column: str) -> str:
    select_list = "*" if column == "composite" else "* EXCLUDE (composite)"
    return f"SELECT {select_list} FROM {sql.ranked(stats, column)} WHERE position <= 10"


CSV_SCAN = f"SELECT * EXCLUDE (file_id, line_no) FROM {LOADED_CATALOG}"
DROP_HEADER_ROWS = f"SELECT file_id, line_no, line_text FROM {DATA_LINES}"
BIND_COLUMNS = f"FROM {LOADED_CATALOG}"
NORMALIZE_TEXT = """
    SELECT item_id,
           replace(replace(replace(COLUMNS(* EXCLUDE (item_id)), ';', '!'), ',', '/'), '"', '')
    FROM titles"""
REPORT_SINK = build_all_reports_sql("titles")

COERCE_DOUBLE = f"SELECT item_id, score, {', '.join(COUNTERS)} FROM {sql.TYPED_TITLES}"
COERCE_INT = f"SELECT item_id, episodes FROM {sql.TYPED_TITLES}"
CAST_STRICT = f"""
    SELECT item_id, score, {", ".join(f"{sql.counter(c)} AS {c}" for c in AUDIENCE)}
    FROM {sql.VALID_TITLES}"""
ITEM_METRICS = f"SELECT item_id, name, score, median_index, {', '.join(COUNTERS)} FROM {sql.TYPED_TITLES}"
TAGGED_ITEMS = (
    f"SELECT item_id, score, {_GENRE_TAGS} AS tags, {', '.join(AUDIENCE)} FROM titles"
)

FILTER_MIN_COMPLETED = (
    f"SELECT item_id, name, completed FROM {sql.TYPED_TITLES} WHERE completed > 10"
)
FILTER_RATED = f"SELECT item_id, name, score FROM {sql.RATED_TITLES}"
FILTER_HAS_TAG = f"""
    SELECT item_id, name, genres FROM titles WHERE list_contains({_GENRE_TAGS}, 'Comedy')"""
FILTER_PARTNER_TAGS = f"FROM {_PARTNER_STATS}"

VOTE_HISTOGRAM = f"SELECT item_id, votes FROM {sql.TYPED_TITLES}"
HISTOGRAM_MEDIAN = f"SELECT item_id, median_index, median_score FROM ({TITLE_METRICS})"
DROP_ADJUSTED_SCORE = f"SELECT item_id, adjusted_score FROM {sql.TYPED_TITLES}"
EPISODE_BUCKET = f"SELECT item_id, episodes, bucket FROM {sql.TYPED_TITLES}"
SPLIT_TAGS = f"SELECT item_id, genres, {_GENRE_TAGS} AS tags FROM titles"
EXPLODE_TAGS = f"SELECT item_id, unnest({_GENRE_TAGS}) AS tag FROM titles"
AUDIENCE_VIEWS = f"SELECT item_id, views FROM ({TAGGED_TITLES})"
DISTINCT_TAGS = f"SELECT DISTINCT tag FROM ({EXPLODE_TAGS})"
KNOWN_TAGS = f"{DISTINCT_TAGS} EXCEPT SELECT 'Unknown'"

TAG_STATS = f"FROM {sql.GENRE_METRICS}"
CO_TAG_STATS = f"FROM {sql.comedy_stats('titles')}"
UNION_TAG_STATS = " UNION ALL ".join(
    f"SELECT '{column}' AS kind, * FROM {sql.tag_stats(sql.filter_valid_rows('titles', column))}"
    for column in ("genres", "studios", "producers", "licensors")
)
TAG_MAXIMA = (
    f"SELECT max(n_items) AS max_items, max(avg_views) AS max_views {TAG_STATS}"
)
COMPOSITE_SCORE = f"SELECT tag, composite FROM {sql.with_composite(sql.GENRE_METRICS)}"

TOP_ITEMS = TOP_TITLES
TOP_TAGS_BY_SCORE = _build_top_tags_sql(sql.GENRE_METRICS, "avg_score")
TOP_TAGS_BY_COUNT = _build_top_tags_sql(sql.GENRE_METRICS, "n_items")
TOP_TAGS_BY_VIEWS = _build_top_tags_sql(sql.GENRE_METRICS, "avg_views")
TOP_TAGS_BY_COMPOSITE = _build_top_tags_sql(sql.GENRE_METRICS, "composite")
TOP_CO_TAGS_BY_SCORE = _build_top_tags_sql(_PARTNER_STATS, "avg_score")
TOP_CO_TAGS_BY_COUNT = _build_top_tags_sql(_PARTNER_STATS, "n_items")
TOP_CO_TAGS_BY_VIEWS = _build_top_tags_sql(_PARTNER_STATS, "avg_views")
TOP_CO_TAGS_BY_COMPOSITE = _build_top_tags_sql(_PARTNER_STATS, "composite")
