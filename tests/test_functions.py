"""Tests for the shared event-time, money and risk functions."""

import hashlib
import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from credit_signals.functions.draws import keyed_uniform
from credit_signals.functions.event_time import (
    event_date,
    event_hour,
    event_month,
    parse_event_time,
    seconds_between,
    weekend_flag,
)
from credit_signals.functions.money import cast_amount, spend_per_txn, to_money
from credit_signals.functions.numeric import correlation, stable_mean, stable_variance
from credit_signals.functions.risk_rules import (
    StressRule,
    inactivity_flag,
    low_activity_flag,
    payment_channel,
    risk_grade,
)
from credit_signals.periods import DateRange, parse_date
from credit_signals.sources.small_tables import create_small_df
from tests.support.builders import parse_utc
from tests.support.compare import collect_rows

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            create_small_df(spark, rows, schema).select(expression)
        )
    ]


def assert_expression_results(spark, expression, schema, cases):
    """Assert the result of ``expression`` for each case, given as ``(*inputs, expected)``."""
    assert evaluate(spark, expression, schema, [case[:-1] for case in cases]) == [
        case[-1] for case in cases
    ]


def test_parses_valid_timestamps(spark):
    cases = [
        ("2024-03-10", datetime(2024, 3, 10)),
        ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        (" 2024-03-10T02:30:00Z  ", datetime(2024, 3, 10, 2, 30)),
        ("2024-03-10T02:30:00+05:30", datetime(2024, 3, 9, 21)),
        ("2024-03-10T02:30:00.5+18:01", datetime(2024, 3, 9, 8, 29, 0, 500000)),
        (" 2024-03-10 02:30:00-23:59 ", datetime(2024, 3, 11, 2, 29)),
        ("2024-02-29T23:00:00.9999999-01:00 ", datetime(2024, 3, 1, 0, 0, 0, 999999)),
    ]
    assert_expression_results(spark, parse_event_time("text"), "text string", cases)


def test_invalid_timestamps_are_null(spark):
    # Synthetic malformed timestamps.
    texts = [
        None,
        "",
        "2024",
        "2024-03",
        "2023-02-29",
        "0000-01-01",
        "2024-03-10Z",
        "2024-03-10T",
        "10/03/2024",
    ]
    texts += [
        "2024-03-10t02:30:00",
        "2024-03-10T02:30:60",
        "2024-03-10T02:30:00.",
        "2024-03-10T02:30:00 UTC",
    ]
    texts += [
        "2024-03-10T02:30:00+05",
        "2024-03-10T02:30:00+05:60",
        "\t2024-03-10",
        "2024-03-10\n",
        "1710037800000",
    ]
    texts += [
        "2024-03-10T02:30:00+24:00",
        "2023-02-29T02:30:00+20:00",
        "2024-03-10T02:30:61.1234567",
    ]
    assert_expression_results(
        spark, parse_event_time("text"), "text string", [(text, None) for text in texts]
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 2), datetime(2200, 1, 1)),
            st.integers(-18 * 60, 18 * 60),
        ),
        min_size=50,
    )
)
def test_date_parts_use_utc_for_any_offset(spark, cases):
    texts = [
        (
            ts.replace(tzinfo=UTC)
            .astimezone(timezone(timedelta(minutes=offset)))
            .isoformat(),
        )
        for ts, offset in cases
    ]
    event_time = parse_event_time("text")
    day = event_date(event_time)
    parts_df = create_small_df(spark, texts, "text string").select(
        event_time, day, event_hour(event_time), weekend_flag(day), event_month(day)
    )
    assert collect_rows(parts_df) == [
        (ts, ts.date(), ts.hour, ts.weekday() >= 5, f"{ts:%Y-%m}") for ts, _ in cases
    ]


def test_weekend_flag_is_false_for_null_date(spark):
    assert_expression_results(spark, weekend_flag("day"), "day date", [(None, False)])


def test_seconds_between_rounds_down(spark):
    start = parse_utc("2024-01-01T12:00")
    end = parse_utc("2024-01-01T12:00:01.5")
    cases = [(start, end, 1), (end, start, -2)]
    assert_expression_results(
        spark, seconds_between("a", "b"), "a timestamp, b timestamp", cases
    )


@hypothesis_settings
@given(
    st.lists(
        st.integers(-(10**12), 10**12).map(lambda thousandths: thousandths / 1000),
        min_size=50,
    )
)
def test_to_money_rounds_half_up_from_shortest_decimal_repr(spark, amounts):
    cases = [
        (amount, Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for amount in [1.005, *amounts]
    ]
    assert_expression_results(spark, to_money("amount"), "amount double", cases)


def test_invalid_amounts_are_null(spark):
    cases = [(value, None) for value in (None, math.nan, -math.inf, 1e16)]
    assert_expression_results(spark, to_money("amount"), "amount double", cases)
    assert_expression_results(
        spark,
        cast_amount("amount"),
        "amount string",
        [("12.5", 12.5), ("twelve", None)],
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 10**14), st.integers(1, 10**9)), min_size=50))
def test_spend_per_txn_is_rounded_exactly(spark, totals):
    cases = [
        (cents / 100, count, math.floor(Fraction(cents, count) + Fraction(1, 2)) / 100)
        for cents, count in totals
    ]
    assert_expression_results(
        spark, spend_per_txn("spend", "n"), "spend double, n long", cases
    )


def test_spend_per_txn_edge_cases(spark):
    cases = [
        (2.01, 2, 1.01),
        (-2.01, 2, -1.01),
        (5.0, 0, 0),
        (5.0, -1, 0),
        (None, None, 0),
        (None, 2, None),
    ]
    cases += [(math.nan, 2, None), (1e18, 4, 2.5e17), (1_005_000.99, 1_000_001, 1.0)]
    assert_expression_results(
        spark, spend_per_txn("spend", "n"), "spend double, n long", cases
    )


def test_activity_flags(spark):
    assert_expression_results(
        spark, low_activity_flag("n"), "n long", [(2, 1), (3, 0), (None, 0)]
    )
    assert_expression_results(
        spark, inactivity_flag("days"), "days int", [(30, 0), (31, 1), (None, 0)]
    )
    assert_expression_results(
        spark, inactivity_flag("days", after_days=14), "days int", [(14, 0), (15, 1)]
    )


def test_stress_rule(spark):
    cases = [
        (1, 5, 35000.00, 0),
        (1, 5, 35000.01, 1),
        (0, 2, 40000.00, 0),
        (0, 2, 40000.01, 1),
        (0, 3, 49000.00, 0),
        (None, 1, 45000.00, 1),
        (1, None, 45000.00, 1),
        (1, 1, None, 0),
        (1, 1, math.nan, 0),
        (1, 1, math.inf, 0),
    ]
    assert_expression_results(
        spark,
        StressRule().flag("ticket", "n", "inactive"),
        "inactive int, n long, ticket double",
        cases,
    )


def test_payment_channel_normalizes_only_spaces_and_ascii_case(spark):
    cases = [
        (" upi ", "UPI"),
        ("NetBanking", "NETBANKING"),
        ("upı", "OTHER"),
        ("\tATM", "OTHER"),
        (None, "OTHER"),
    ]
    assert_expression_results(spark, payment_channel("kind"), "kind string", cases)


def test_risk_grade_upper_bounds_are_inclusive(spark):
    assert_expression_results(
        spark,
        risk_grade("pd"),
        "pd double",
        [(0.0, 1), (0.02, 1), (0.021, 2), (0.15, 3), (1.0, 4)],
    )


def test_keyed_uniform_depends_only_on_purpose_seed_and_key(spark):
    cases = [
        (key, int(hashlib.md5(f"lottery:7:{key}".encode()).hexdigest()[:8], 16) / 2**32)
        for key in (-1, 0, 2**40)
    ]
    assert_expression_results(
        spark, keyed_uniform("lottery", 7, "key"), "key long", cases
    )


def test_moments_of_constant_column_have_no_floating_point_error(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("value", lit(0.1))
    moments_df = df.agg(
        stable_mean("value"), stable_variance("value"), correlation("value", "id")
    )
    assert collect_rows(moments_df) == [(0.1, 0, None)]


@pytest.mark.parametrize(
    "text", ["2024-3-1", "20240301", "2024-02-30", "2024-W09-5", "2024-03-01 "]
)
def test_parse_date_rejects_invalid_dates_and_other_formats(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_trailing_30_day_window_spans_31_dates():
    march = DateRange.trailing(date(2024, 3, 31))
    assert (march.first, len(march)) == (date(2024, 3, 1), 31)
    assert [len(chunk) for chunk in march.chunks(14)] == [14, 14, 3]
