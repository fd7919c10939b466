"""Check that every query with a SQL equivalent returns the same rows as DuckDB on the sample tables."""

import importlib
import importlib.util

import pytest

from shoplake.plans.index import named_queries
from tests.helpers import assert_same_rows, physical_plan, run_sql

QUERIES = named_queries()


def sql_of(name):
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_reference_sql(spark, data, name):
    result = QUERIES[name](spark, data)
    columns, expected = run_sql(data, sql_of(name))
    assert expected
    assert result.columns == columns
    assert_same_rows(result, expected)
    plan = physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]
