"""Bronze-to-silver cleaning: type casting, calendar columns, validation and deduplication."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from credit_signals.functions.columns import with_columns_no_pushdown
from credit_signals.functions.event_time import (
    event_date,
    event_hour,
    parse_event_time,
    weekend_flag,
)
from credit_signals.functions.money import cast_amount, to_money
from credit_signals.periods import DateRange
from credit_signals.schemas import (
    ACCOUNT_ID,
    BRONZE_COLUMNS,
    EVENT_FIELDS,
    LANDED_AMOUNT,
    SILVER_COLUMNS,
    require_columns,
)


def clean_transactions(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Build silver: one row per valid event, with the amount rounded to cents and the earliest ``ingested_at``.

    With ``strict=False``, skip validation and deduplication; only cast the amount and add the time columns.
    """
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    if strict:
        return to_silver(filter_valid_events(dedupe_events(bronze)))
    typed_columns = {
        "amount": cast_amount("amount"),
        "event_timestamp": parse_event_time("timestamp"),
    }
    return with_calendar_columns(
        with_columns_no_pushdown(bronze, typed_columns)
    ).select(*SILVER_COLUMNS)


def enforce_types(events: DataFrame) -> DataFrame:
    """Cast the IDs to long, round ``amount`` to cents and add ``event_timestamp``. Invalid values become null."""
    return with_columns_no_pushdown(
        events.withColumns(
            {
                "transaction_id": col("transaction_id").try_cast("long"),
                ACCOUNT_ID: col(ACCOUNT_ID).try_cast("long"),
                LANDED_AMOUNT: cast_amount("amount"),
            }
        ),
        {
            "amount": to_money(LANDED_AMOUNT),
            "event_timestamp": parse_event_time("timestamp"),
        },
    )


def drop_missing_ids(typed_events: DataFrame) -> DataFrame:
    """Drop events with a null transaction ID, account ID or event timestamp."""
    return typed_events.dropna(subset=["transaction_id", ACCOUNT_ID, "event_timestamp"])


def drop_invalid_amounts(typed_events: DataFrame) -> DataFrame:
    """Drop events with a negative (refund), zero or null amount."""
    return typed_events.filter(col("amount") > 0)


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a typed event, or null if the event is valid."""
    return (
        when(col("transaction_id").isNull() | col(ACCOUNT_ID).isNull(), "missing_id")
        .when(col("event_timestamp").isNull(), "bad_time")
        .when(col("amount").isNull() | (col("amount") <= 0), "bad_amount")
    )


def filter_valid_events(bronze: DataFrame) -> DataFrame:
    """Cast bronze rows and keep the valid ones, including duplicates. Needs no shuffle and supports streaming."""
    return drop_invalid_amounts(drop_missing_ids(enforce_types(bronze)))


def dedupe_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate rows on the raw values of all six event fields, keeping the earliest ``ingested_at``.

    Producers generate transaction IDs at random, so the ID alone is not a safe deduplication key.
    """
    return bronze.groupBy(*EVENT_FIELDS).agg(F.min("ingested_at").alias("ingested_at"))


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add the UTC date, hour and weekend flag of ``event_timestamp``."""
    dated_events = events.withColumns(
        {
            "event_date": event_date("event_timestamp"),
            "event_hour": event_hour("event_timestamp"),
        }
    )
    return dated_events.withColumn("is_weekend", weekend_flag("event_date"))


def to_silver(valid_events: DataFrame) -> DataFrame:
    """Add calendar columns to valid events and project them to the clean silver schema."""
    return with_calendar_columns(valid_events).select(*SILVER_COLUMNS, LANDED_AMOUNT)


def prefilter_by_dates(bronze: DataFrame, dates: DateRange) -> DataFrame:
    """Filter out bronze rows whose event date cannot fall in ``dates``, without parsing timestamps.

    ISO-8601 strings sort by local date, which is within a day of the UTC date. The predicate is pushed down
    to the Parquet scan. Strings with leading spaces do not sort that way and are always kept.
    """
    raw_timestamp = col("timestamp")
    start = dates.first - timedelta(1)
    end_exclusive = dates.last + timedelta(2)
    return bronze.filter(
        (raw_timestamp >= start.isoformat())
        & (raw_timestamp < end_exclusive.isoformat())
        | raw_timestamp.startswith(" ")
    )


def valid_events_for_dates(bronze: DataFrame, dates: DateRange) -> DataFrame:
    """Return the ``filter_valid_events`` rows with an event date in ``dates``, adding calendar columns."""
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    return with_calendar_columns(
        filter_valid_events(prefilter_by_dates(bronze, dates))
    ).filter(dates.contains("event_date"))


def clean_transactions_for_dates(bronze: DataFrame, dates: DateRange) -> DataFrame:
    """Return the ``clean_transactions`` rows with an event date in ``dates``."""
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    return clean_transactions(prefilter_by_dates(bronze, dates)).filter(
        dates.contains("event_date")
    )
