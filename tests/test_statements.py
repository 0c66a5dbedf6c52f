"""Compare each query with its reference SQL, where available, on edge-case data."""

import re

import pytest

from kerbtime.catalog import get_named_queries
from kerbtime.operators.joins import ROWS_PER_TASK_SETTING
from kerbtime.statements import has_statement
from tests.compare import assert_same_rows, run_reference_sql

QUERIES_WITH_STATEMENTS = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name in get_named_queries()
    if has_statement(name)
]


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(result, rough_data, name):
    expected = run_reference_sql(name, rough_data)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", ["overnight_arrivals", "terminus_punctuality", "curtailed_runs"]
)
def test_salting_every_trip_preserves_results(
    spark, settings, small_data, capsys, name
):
    settings(ROWS_PER_TASK_SETTING, 50)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = get_named_queries()[name](spark, small_data)
    result_df.explain()
    assert re.search(r"SortMergeJoin \[trip_id#\d+, _part#", capsys.readouterr().out)
    assert_same_rows(result_df, run_reference_sql(name, small_data))
