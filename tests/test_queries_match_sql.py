"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest
from support import assert_same_rows, connect_duckdb

from cabtrail.plans.catalog import get_named_queries


def _get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, odd_dir, tiny_pieces, name
):
    query = QUERIES_WITH_SQL[name]
    expected = connect_duckdb(odd_dir).sql(_get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_dir).toArrow(), expected)
