"""Test that every query with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from docmart.catalog import discover_queries, get_equivalent_sql
from tests.helpers import assert_rows_equal, run_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in discover_queries().items()
    if (sql := get_equivalent_sql(query))
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_equivalent_sql(result, data_dir, name):
    expected = run_sql(data_dir, SQL_BY_QUERY[name])
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected.to_pylist())
