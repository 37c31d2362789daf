"""Tests that each deterministic query matches its reference SQL and has a scalable plan."""

import re

import pytest

from netlapse.queries import metrics
from tests.comparison import assert_same_rows, run_sql
from tests.plans import explain_plan
from tests.sql_equivalents import SQL_BY_QUERY

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1"
)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_with_scalable_plan(
    spark, awkward_dir, written_plans, query
):
    result = query(spark, awkward_dir)
    expected = run_sql(SQL_BY_QUERY[query], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        "".join([*written_plans, explain_plan(result)])
    )


@pytest.mark.parametrize(
    "query",
    [
        metrics.location_metric_grid,
    ],
)
def test_query_matches_sql_on_sample_data(spark, data_root, query):
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
