"""DuckDB reference queries for :mod:`showtally.plans.deliveries`."""

from showtally.plans import sql_parts as sql
from showtally.schema import CSV_HEADERS, REQUIRED_COLUMNS

_REQUIRED_HEADERS = [CSV_HEADERS[column] for column in REQUIRED_COLUMNS]

_LINES = """(
    SELECT *, first(fields) OVER file AS header, line_no = min(line_no) OVER file AS is_header
    FROM (SELECT *, string_split(replace(line_text, ';', '!'), '"') AS parts,
                 CASE WHEN len(parts) % 2 = 1 THEN string_split(array_to_string(
                     [CASE WHEN i % 2 = 0 THEN replace(p, ',', '/') ELSE p END FOR p, i IN parts],
                     ''), ',') END AS fields
          FROM catalog_lines)
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no))"""

_VALUES = ", ".join(
    f"nullif(fields[list_position(header, '{header}')], '') AS {column}"
    for column, header in CSV_HEADERS.items()
)

DATA_LINES = (
    f"(FROM {_LINES} WHERE trim(line_text, ' ') <> '' AND fields[1] <> header[1])"
)

LOADED_CATALOG = f"""(
    SELECT * REPLACE ({sql.parse_integer("item_id", "BIGINT")} AS item_id)
    FROM (SELECT file_id, line_no, {_VALUES}
          FROM {DATA_LINES} WHERE list_has_all(header, {_REQUIRED_HEADERS})))"""


def build_all_reports_sql(table: str) -> str:
    """Build a query that unions all eleven reports for a catalog table."""
    tag_columns = "position, tag, avg_score, n_items, avg_views, composite, NULL, NULL"
    return f"""
        WITH rows AS MATERIALIZED (FROM {table})
        SELECT 'top_titles' AS report, position, name AS label, score, NULL::BIGINT AS n_items,
               NULL::BIGINT AS avg_views, NULL::DOUBLE AS composite, median_index, adjusted_score
        FROM {sql.top_titles("rows")}
        UNION ALL
        SELECT 'episode_buckets', NULL, bucket::VARCHAR, avg_score, n_items, NULL, NULL, NULL, NULL
        FROM {sql.bucket_scores("rows")}
        UNION ALL
        SELECT 'sources', NULL, source, avg_score, n_items, NULL, NULL, NULL, NULL
        FROM {sql.source_scores("rows")}
        UNION ALL
        SELECT 'genres_by_' || measure, {tag_columns}
        FROM {sql.rank_tags_by_measures(sql.tag_stats(sql.filter_valid_rows("rows")))}
        UNION ALL
        SELECT 'partners_by_' || measure, {tag_columns}
        FROM {sql.rank_tags_by_measures(sql.comedy_partners("rows"))}"""


CATALOG_REPORT_RUN = build_all_reports_sql(LOADED_CATALOG)

CATALOG_CSV_LOAD = (
    f"SELECT file_id, line_no, {', '.join(REQUIRED_COLUMNS)} FROM {LOADED_CATALOG}"
)

CSV_HEADER_BINDING = f"""
    SELECT file_id, column_name, list_contains({_REQUIRED_HEADERS}, column_name) AS required,
           (list_position(header, column_name) - 1)::INT AS field_index
    FROM (SELECT *, unnest({list(CSV_HEADERS.values())}) AS column_name
          FROM {_LINES} WHERE is_header)"""

CSV_LINE_AUDIT = f"""
    SELECT file_id, count(kind) AS n_lines,
           count(*) FILTER (kind = 'blank') AS n_blank,
           count(*) FILTER (kind = 'unpaired') AS n_unpaired,
           count(*) FILTER (kind = 'header') AS n_headers,
           count(*) FILTER (kind = 'short') AS n_short,
           count(*) FILTER (kind = 'long') AS n_long,
           count(*) FILTER (kind = 'regular') AS n_regular
    FROM (SELECT file_id,
                 CASE WHEN is_header THEN NULL
                      WHEN trim(line_text, ' ') = '' THEN 'blank'
                      WHEN fields IS NULL OR header IS NULL THEN 'unpaired'
                      WHEN fields[1] = header[1] THEN 'header'
                      WHEN len(fields) < len(header) THEN 'short'
                      WHEN len(fields) > len(header) THEN 'long'
                      ELSE 'regular' END AS kind
          FROM {_LINES})
    GROUP BY file_id"""

CATALOG_CSV_ROUND_TRIP = (
    "SELECT item_id, nullif(COLUMNS(* EXCLUDE (item_id)), '') FROM titles"
)
