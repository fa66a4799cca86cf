"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from latchwork.catalog import get_all_queries, get_sql_definition
from tests.support.compare import assert_matches_sql, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample, query):
    assert_matches_sql(query(spark, sample), sample, get_sql_definition(query))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, awkward, query):
    sql = get_sql_definition(query)
    assert run_sql(awkward, sql).num_rows, "the tables give this query nothing to find"
    assert_matches_sql(query(spark, awkward), awkward, sql)
