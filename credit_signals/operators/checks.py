"""Data-quality checks.

A check is a set of aggregate expressions, so any number of checks run in a single pass over a table.
``run_checks`` reports every result; ``enforce_checks`` raises if any check fails.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    transform,
    try_divide,
)

from credit_signals.errors import CheckFailure, QualityGateError
from credit_signals.functions.numeric import is_finite
from credit_signals.schemas import INACTIVE_FLAG

MAX_NULL_RATE = 0.05
COLUMN_ABSENT = -1


@dataclass(frozen=True)
class Check:
    """A named column-level or table-level check. ``observed``, ``violations`` and ``passed`` are aggregates."""

    name: str
    column: str | None
    observed: Column
    violations: Column
    passed: Column


def run_checks(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, for the whole table or for each group in ``group_cols``."""
    return _aggregate_outcomes(df, checks, group_cols).select(
        *group_cols, inline("outcomes")
    )


def failed_checks(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with ``failures`` listing the name and column of each failed check, in order."""
    failed_outcomes = F.filter("outcomes", lambda outcome: ~outcome["passed"])
    failures = transform(
        failed_outcomes,
        lambda outcome: outcome.dropFields("observed", "violations", "passed"),
    )
    return _aggregate_outcomes(df, checks, group_cols).select(
        *group_cols, failures.alias("failures")
    )


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Raise ``QualityGateError`` if any check fails, listing each failed check and its violation count."""
    if failures := findings(_aggregate_outcomes(df, checks, ()).first().outcomes):
        raise QualityGateError(failures)


def check_outcomes(checks: Sequence[Check]) -> Column:
    """Build an aggregate expression that returns an array with one result struct per check."""
    outcomes = [
        struct(
            lit(check.name).alias("check_name"),
            lit(check.column).cast("string").alias("column_name"),
            check.observed.cast("double").alias("observed"),
            check.violations.cast("long").alias("violations"),
            check.passed.alias("passed"),
        )
        for check in checks
    ]
    return array(*outcomes)


def findings(outcomes: Sequence[Row]) -> list[CheckFailure]:
    """Return a ``CheckFailure`` for each failed check in the collected ``check_outcomes`` rows."""
    return [CheckFailure(*fields) for *fields, passed in outcomes if not passed]


def feature_checks(max_null_rate: float = MAX_NULL_RATE) -> list[Check]:
    """Return the checks that features must pass before they are published."""
    return [
        check_not_empty(),
        *[
            check_null_rate(column, max_null_rate)
            for column in ("spend_30d", "txn_count_30d", INACTIVE_FLAG)
        ],
        *[
            check_non_negative(column)
            for column in ("txn_count_30d", "spend_30d", "spend_per_txn_30d")
        ],
        check_allowed_values(INACTIVE_FLAG),
    ]


def pd_checks(scored: DataFrame, pd_col: str = "y_score") -> list[Check]:
    """Return the checks for model output. If the PD column is missing, return only the presence check."""
    presence_check = check_pd_present(scored, pd_col)
    if pd_col not in scored.columns:
        return [presence_check]
    return [
        presence_check,
        check_pd_missing(pd_col),
        check_pd_finite(pd_col),
        check_pd_lower_bound(pd_col),
        check_pd_upper_bound(pd_col),
    ]


def check_not_empty() -> Check:
    """Fails if the table is empty. The observed value is the row count."""
    row_count = count("*")
    return Check(
        "not_empty", "*", row_count, (row_count == 0).cast("int"), row_count > 0
    )


def check_null_rate(column: str, max_rate: float = MAX_NULL_RATE) -> Check:
    """Fails if the null rate exceeds ``max_rate``; exactly that rate passes."""
    return row_check("null_rate", column, col(column).isNull(), max_rate)


def check_non_negative(column: str) -> Check:
    """Fails on any value below 0. Nulls are ignored; use ``check_null_rate`` for those."""
    return row_check("non_negative", column, col(column) < 0)


def check_allowed_values(column: str, values: Sequence = (0, 1)) -> Check:
    """Fails on any value not in ``values``. Nulls are ignored; use ``check_null_rate`` for those."""
    return row_check("allowed_values", column, ~col(column).isin(*values))


def check_pd_present(scored: DataFrame, pd_col: str) -> Check:
    """Fails if the PD column does not exist, reporting ``COLUMN_ABSENT`` as the violation count."""
    is_present = pd_col in scored.columns
    return Check(
        "present",
        pd_col,
        count("*"),
        lit(0 if is_present else COLUMN_ABSENT),
        lit(is_present),
    )


def check_pd_missing(pd_col: str) -> Check:
    """Fails on null or NaN values."""
    return row_check("missing", pd_col, col(pd_col).isNull() | isnan(pd_col))


def check_pd_finite(pd_col: str) -> Check:
    """Fails on null, NaN or infinite values."""
    return row_check("finite", pd_col, col(pd_col).isNull() | ~is_finite(pd_col))


def check_pd_lower_bound(pd_col: str) -> Check:
    """Fails on a PD below 0."""
    return row_check("floor", pd_col, col(pd_col) < 0)


def check_pd_upper_bound(pd_col: str) -> Check:
    """Fails on a PD above 1. NaN, which Spark orders above every number, is excluded."""
    return row_check("ceiling", pd_col, (col(pd_col) > 1) & ~isnan(pd_col))


def rate_to_exact_count(rate: float, total: Column) -> Column:
    """Multiply ``total`` by ``rate`` in decimal arithmetic, so a rate exactly at its threshold compares as equal."""
    return total * Decimal(str(rate))


def row_check(
    name: str, column: str | None, is_violation: Column, max_rate: float = 0
) -> Check:
    """Build a row-level check that counts violations and reports the violation rate as its observed value."""
    violations = count_if(is_violation)
    row_count = count("*")
    passed = violations <= rate_to_exact_count(max_rate, row_count)
    return Check(name, column, try_divide(violations, row_count), violations, passed)


def _aggregate_outcomes(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(check_outcomes(checks).alias("outcomes"))
