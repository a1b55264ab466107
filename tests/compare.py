"""Helpers for comparing query results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

TABLES = ("titles", "catalog_lines", "title_updates", "list_events")


def run_sql(query: str, data_dir: str) -> pyarrow.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(query).arrow().read_all()


def to_sorted_rows(table: DataFrame | pyarrow.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow_table(table).columns)),
        key=_sort_key,
    )


def assert_rows(
    actual: DataFrame | pyarrow.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else to_sorted_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pyarrow.Table, query: str, data_dir: str
) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    actual_table = _to_arrow_table(actual)
    expected_table = run_sql(query, data_dir)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows(actual_table, expected_table)


def _to_arrow_table(table: DataFrame | pyarrow.Table) -> pyarrow.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pyarrow.DataType) -> str:
        if pyarrow.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pyarrow.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_floats = [repr(value) for value in flattened if not isinstance(value, float)]
    floats = [value for value in flattened if isinstance(value, float)]
    return non_floats, [float(f"{value:.7g}") for value in floats], floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) and math.isnan(expected):
            return True
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return actual == expected
