"""Builders for test rows and small DataFrames in each layer. All values are synthetic."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from credit_signals.schemas import BRONZE_SCHEMA, EVENT_FIELDS, MESSAGE_SCHEMA
from credit_signals.sources.small_tables import create_small_df

GOLD_SCHEMA = (
    "account_id long, process_date date, spend_30d double, txn_count_30d long, recency_days int, "
    "avg_amount_30d double, spend_volatility_30d double, merchant_diversity_30d long, low_activity_flag_30d int, "
    "high_value_txn_ratio_30d double"
)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    txn_id: int | None,
    account_id: int | None,
    amount: float | None,
    event_time: str,
    merchant: str | None = "M1",
    landed: str = "",
) -> tuple:
    """Build a bronze row. ``landed`` is the ingestion time and defaults to 2024-04-05."""
    return (
        txn_id,
        account_id,
        amount,
        merchant,
        "CARD",
        event_time,
        parse_utc(landed or "2024-04-05"),
    )


def bronze(spark: SparkSession, *events: tuple) -> DataFrame:
    """Create a bronze DataFrame from the given rows."""
    return create_small_df(spark, events, BRONZE_SCHEMA.toDDL())


def messages(
    spark: SparkSession, *payloads: tuple | str | None, first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of messages in one topic partition. Each payload is a ``make_event`` row, raw text or None."""
    values = [
        (
            json.dumps(dict(zip(EVENT_FIELDS, payload)))
            if isinstance(payload, tuple)
            else payload
        )
        for payload in payloads
    ]
    rows = [
        (0, offset, parse_utc("2024-04-01T10:30"), value)
        for offset, value in enumerate(values, first_offset)
    ]
    return create_small_df(spark, rows, MESSAGE_SCHEMA.toDDL())


def make_snapshot(
    account_id: int | None,
    process_date: date,
    spend: float = 90.0,
    count: int = 3,
    recency_days: int = 1,
) -> tuple:
    """Build a gold snapshot row with a fixed average amount of 30."""
    return account_id, process_date, spend, count, recency_days, 30.0, 1.0, 1, 0, 0.0


def gold(spark: SparkSession, *snapshots: tuple) -> DataFrame:
    """Create a gold snapshot DataFrame from the given rows."""
    return create_small_df(spark, snapshots, GOLD_SCHEMA)
