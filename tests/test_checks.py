"""Tests for the feature quality gate, model output checks and layer contracts."""

import math
from datetime import date

import pytest

from credit_signals.errors import QualityGateError
from credit_signals.operators.checks import (
    enforce_checks,
    failed_checks,
    feature_checks,
    pd_checks,
    run_checks,
)
from credit_signals.operators.layer_checks import (
    FEATURE_CONTRACT,
    GOLD_CONTRACT,
    check_default_rate,
    check_layer_contract,
)
from tests.support.builders import gold, make_snapshot
from tests.support.compare import assert_same_rows

FEATURES_SCHEMA = "account_id long, spend_30d double, txn_count_30d long, spend_per_txn_30d double, recency_days_is_inactive_30d int"
VALID_ROW = (1, 10.0, 2, 5.0, 0)


@pytest.mark.parametrize(
    "odd_rows, failures",
    [
        ([], []),
        ([(1, None, 2, 5.0, 0)] * 5, []),
        ([(1, None, 2, 5.0, 0)] * 6, [("null_rate", "spend_30d")]),
        ([(1, 10.0, 2, None, 0)] * 100, []),
        ([(1, 10.0, 2, 5.0, None)], []),
        ([(1, 10.0, 2, 5.0, 2)], [("allowed_values", "recency_days_is_inactive_30d")]),
        (
            [(1, -1.0, -1, -1.0, 0)],
            [
                ("non_negative", name)
                for name in ("txn_count_30d", "spend_30d", "spend_per_txn_30d")
            ],
        ),
    ],
)
def test_feature_checks_report_expected_failures(table, odd_rows, failures):
    features_df = table(FEATURES_SCHEMA, odd_rows + [VALID_ROW] * (100 - len(odd_rows)))
    assert failed_checks(features_df, feature_checks()).first().failures == failures


def test_empty_table_fails_only_not_empty_check(table):
    with pytest.raises(QualityGateError) as exc_info:
        enforce_checks(table(FEATURES_SCHEMA, []), feature_checks())
    assert exc_info.value.failures == [("not_empty", "*")]


def test_one_value_can_violate_multiple_pd_checks(table):
    values = [0.0, 0.5, 1.0, -0.1, 1.1, None, math.nan, math.inf, -math.inf]
    scored_df = table("pd double", [(value,) for value in values])
    report_df = run_checks(scored_df, pd_checks(scored_df, "pd")).select(
        "check_name", "violations"
    )
    assert_same_rows(
        report_df,
        [("present", 0), ("missing", 2), ("finite", 4), ("floor", 2), ("ceiling", 2)],
    )


def test_missing_pd_column_skips_remaining_checks(table):
    scored_df = table("other double", [(0.5,)])
    report_df = run_checks(scored_df, pd_checks(scored_df, "pd")).select(
        "check_name", "violations", "passed"
    )
    assert_same_rows(report_df, [("present", -1, False)])


def test_contract_counts_missing_columns_and_validates_remaining_columns(spark):
    day = date(2024, 1, 31)
    invalid_df = gold(
        spark,
        make_snapshot(1, day),
        make_snapshot(1, day, spend=-1.0),
        make_snapshot(None, day, spend=math.nan),
    )
    report_df = check_layer_contract(
        invalid_df.drop("avg_amount_30d", "recency_days"), GOLD_CONTRACT
    )
    assert_same_rows(report_df, [("gold", day, 3, 2, 1, 1, 1, False)])


def test_layer_without_date_column_is_validated_as_one_group(table):
    report_df = check_layer_contract(
        table(FEATURES_SCHEMA, [VALID_ROW]), FEATURE_CONTRACT
    )
    assert_same_rows(report_df, [("features", 1, 0, 0, 0, 0, True)])


def test_default_rate_bounds_are_inclusive(table):
    rows = [
        (date(2021, 1, defaults), int(index < defaults))
        for defaults in (1, 2, 15, 16)
        for index in range(100)
    ]
    report_df = check_default_rate(
        table("process_date date, observed_default_flag int", rows)
    )
    assert_same_rows(
        report_df.select("defaults", "passed"),
        [(1, False), (2, True), (15, True), (16, False)],
    )
