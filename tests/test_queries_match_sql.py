"""Tests that each query returns the same columns, types and rows as its reference SQL."""

import pytest

from credit_signals.queries.sql import load_statements
from tests.support.compare import assert_same_table, run_sql

SQL_STATEMENTS = load_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(results[name].result(), run_sql(data_dir, SQL_STATEMENTS[name]))
