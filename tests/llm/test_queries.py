"""Tests that corpus queries match their DuckDB reference SQL and survive executor loss."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from showtally.llm import queries, queries_sql
from tests.compare import assert_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize("query", [queries.exact_copies, queries.boilerplate_lines])
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = (
            connection.sql(getattr(queries_sql, query.__name__.upper()))
            .arrow()
            .read_all()
        )
    actual = query(spark, medium_tables)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


@pytest.mark.parametrize("query", [queries.source_mix, queries.repeated_passages])
def test_result_survives_executor_loss(spark, small_tables, query):
    result = query(spark, small_tables)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_rows(result, expected)
