"""DuckDB reference SQL for the queries in :mod:`showtally.plans.quality`."""

from showtally.plans import sql_parts as sql
from showtally.schema import AUDIENCE, TEXT_COLUMNS

CATALOG_FIELD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS field, count(*) - count({column}) AS n_null,
               count(*) FILTER ({column} = 'Unknown') AS n_unknown,
               count({sql.parse_decimal(column)}) AS n_numeric,
               count({column}) - n_unknown - n_numeric AS n_other,
               count(DISTINCT {column}) AS n_distinct, max(length({column}))::INT AS max_length
        FROM titles""" for column in TEXT_COLUMNS
)

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in TEXT_COLUMNS
)

REPEATED_TITLE_IDS = f"""
    SELECT item_id, count(*) AS n_rows, count(DISTINCT [{", ".join(TEXT_COLUMNS)}]) AS n_versions,
           list_sort(list_distinct([{_DIFFERING_COLUMNS}])) AS differing
    FROM titles GROUP BY item_id HAVING count(*) > 1"""

STRICT_NUMBER_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT item_id, '{column}' AS field, {column} AS raw_value, count(*) AS n_rows
        FROM titles WHERE len({sql.tags("genres")}) > 0 AND NOT {sql.is_well_formed(column)}
        GROUP BY ALL""" for column in ("score", *AUDIENCE)
)
