"""Tests that each deterministic query returns the same rows and types as its reference SQL."""

import pytest

from stakeline.queries.catalog import all_queries, get_query_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("dataset", ["exported", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).count() == (
        13 if name == "column_profile" else 0
    )
