"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from credit_signals.queries.sql import expand_query_references
from tests.support.datasets import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, converting timestamps to naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *[
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            ],
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, expected {expected_row} (among {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"{_column_names_and_types(actual)} != {_column_names_and_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, expanding each ``${name}`` to the named query."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(expand_query_references(sql)).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error only reorders otherwise equal rows."""
    exact_keys = [
        (index, str(value))
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    float_keys = [
        (math.isnan(value), float(f"{value:.7g}"))
        for value in row
        if isinstance(value, float)
    ]
    return (
        exact_keys,
        [value is None for value in row],
        [(is_nan, 0 if is_nan else value) for is_nan, value in float_keys],
    )


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
