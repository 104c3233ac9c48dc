"""Tests for the transformations from bronze to the training set, using hand-computed expected results."""

from datetime import date, datetime

import pytest

from credit_signals.errors import MissingColumnsError
from credit_signals.operators.cleaning import (
    clean_transactions,
    clean_transactions_for_dates,
)
from credit_signals.operators.features import account_features, training_set
from credit_signals.operators.point_in_time import add_point_in_time_features
from credit_signals.operators.silver_layout import judged_loads, select_rejected_rows
from credit_signals.periods import DateRange
from credit_signals.queries.tables import Tables
from credit_signals.settings import HOT_KEY_ROWS
from tests.support.builders import bronze, make_event
from tests.support.compare import assert_same_rows

AS_OF = date(2024, 3, 31)
EVENTS = [
    make_event(1, 1, 10.0, "2024-03-01T00:00:00+00:00"),
    make_event(2, 1, 10.0, "2024-03-09T12:00:00+00:00"),
    make_event(3, 1, 40.0, "2024-03-30T08:00:00+00:00", "M2"),
    make_event(4, 1, 999.0, "2024-02-29T23:59:59+00:00", "M3"),
    make_event(5, 2, 45000.0, "2024-03-25T02:00:00+05:30", None),
    make_event(6, 3, 40000.0, "2024-03-20T10:00:00+00:00"),
    make_event(7, 3, 40000.0, "2024-03-31T23:59:59+00:00", "M2"),
    make_event(8, 4, 0.0, "2024-03-15T10:00:00+00:00"),
    make_event(9, 4, -25.0, "2024-03-15T11:00:00+00:00"),
    make_event(10, 5, 38000.0, "2024-01-15T10:00:00+00:00"),
    make_event(11, 6, 70.0, "2024-04-02T10:00:00+00:00"),
    make_event(12, 7, 100.0, "2024-03-28T10:00:00+00:00"),
    make_event(12, 7, 100.0, "2024-03-28T10:00:00+00:00", landed="2024-04-06"),
    make_event(13, None, 5.0, "2024-03-28T10:00:00+00:00"),
    make_event(14, 8, 5.0, "not-a-time"),
    make_event(12, 9, 1.00, "2024-03-27T10:00:00+00:00"),
    make_event(15, 9, 1.01, "2024-03-29T10:00:00+00:00"),
]
EXPECTED_PROFILES = {
    1: (60.0, 3, 20.0, 300**0.5, 2, 1, 0, 1 / 3),
    2: (45000.0, 1, 45000.0, None, 0, 7, 1, 0.0),
    3: (80000.0, 2, 40000.0, 0.0, 2, 0, 1, 0.0),
    7: (100.0, 1, 100.0, None, 1, 3, 1, 0.0),
    9: (2.01, 2, 1.005, 0.00005**0.5, 1, 2, 1, 0.0),
}


@pytest.fixture(params=["no hot account", "some hot accounts", "only hot accounts"])
def any_skew(request, configure):
    thresholds = {
        "no hot account": "1000",
        "some hot accounts": "2",
        "only hot accounts": "0",
    }
    configure({HOT_KEY_ROWS.key: thresholds[request.param]})


def profiles_to_rows(profiles):
    return [(account_id, *signals) for account_id, signals in profiles.items()]


def test_silver_deduplicates_valid_events_and_keeps_distinct_events_with_same_id(spark):
    silver_df = clean_transactions(bronze(spark, *EVENTS)).select(
        "transaction_id", "is_weekend"
    )
    expected_ids = (1, 2, 3, 4, 5, 6, 7, 10, 11, 12, 12, 15)
    assert_same_rows(
        silver_df, [(txn_id, txn_id in (2, 3, 5, 7)) for txn_id in expected_ids]
    )


def test_rejected_rows_account_for_all_bronze_rows_missing_from_silver(spark):
    rejected_df = select_rejected_rows(judged_loads(bronze(spark, *EVENTS)))
    ingested_at = datetime(2024, 4, 5)
    replayed_at = datetime(2024, 4, 6)
    reasons = {8: "bad_amount", 9: "bad_amount", 13: "missing_id", 14: "bad_time"}
    expected = [(txn_id, ingested_at, reason) for txn_id, reason in reasons.items()] + [
        (12, replayed_at, "replay")
    ]
    assert_same_rows(
        rejected_df.select("transaction_id", "ingested_at", "reason"), expected
    )


def test_cleaning_reports_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="bronze lacks required columns: amount"
    ):
        clean_transactions(bronze(spark).drop("amount"))


def test_timestamp_string_prefilter_matches_filtering_after_parsing(spark, awkward_dir):
    bronze_df = Tables(spark, awkward_dir).bronze()
    march = DateRange.trailing(AS_OF)
    expected_df = clean_transactions(bronze_df).filter(march.contains("event_date"))
    assert_same_rows(clean_transactions_for_dates(bronze_df, march), expected_df)


def test_lookback_window_includes_start_and_excludes_end(spark, any_skew):
    events = [
        make_event(1, 1, 10.0, "2024-03-01T00:00:00"),
        make_event(2, 1, 30.0, "2024-03-01T00:00:00"),
        make_event(3, 1, 40.0, "2024-03-31T00:00:00"),
        make_event(4, 1, 79.99, "2024-03-31T00:00:00.000001"),
        make_event(5, 1, 500.0, "2024-06-01T00:00:00"),
    ]
    features_df = add_point_in_time_features(clean_transactions(bronze(spark, *events)))
    expected = [
        (1, 0, 0.0, None, 0),
        (2, 0, 0.0, None, 0),
        (3, 2, 40.0, datetime(2024, 3, 1), 1),
        (4, 1, 40.0, datetime(2024, 3, 31), 0),
        (5, 0, 0.0, None, 0),
    ]
    assert_same_rows(
        features_df.drop("account_id", "event_timestamp", "amount"), expected
    )
