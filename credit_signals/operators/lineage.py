"""Data lineage from an account's published metrics to their source events, loads and messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from credit_signals.distributed.skew import skew_aware_join
from credit_signals.operators.cleaning import prefilter_by_dates, valid_events_for_dates
from credit_signals.operators.decoding import decode_events
from credit_signals.operators.features import features_from_silver, with_stress_flag
from credit_signals.periods import WINDOW_DAYS, DateRange
from credit_signals.schemas import (
    ACCOUNT_ID,
    BRONZE_COLUMNS,
    EVENT_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    STRESS_FLAG,
    require_columns,
)
from credit_signals.sources.workspace import materialize


def compute_gold_lineage(
    bronze: DataFrame, messages: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per valid event in the window, from ``bronze`` or the topic's ``messages``.

    Each row has the event's occurrence count in each source, its first ingestion time (null if not in bronze), the
    partition and offset of its first message (null if not in the topic), and its account's spend and stress flag.
    """
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    window = DateRange.trailing(as_of, days)
    metadata_cols = ("broker_time", *MESSAGE_POSITION_COLUMNS)
    topic_events = decode_events(messages, keep=metadata_cols).select(
        *EVENT_FIELDS, struct(*metadata_cols).alias("message")
    )
    combined = prefilter_by_dates(
        bronze.select(*BRONZE_COLUMNS).unionByName(
            topic_events, allowMissingColumns=True
        ),
        window,
    )
    deduplicated = combined.groupBy(*EVENT_FIELDS).agg(
        count_if(col("message").isNull()).alias("bronze_copies"),
        count("message").alias("topic_copies"),
        F.min("ingested_at").alias("ingested_at"),
        F.min("message").alias("message"),
    )
    events = materialize(
        valid_events_for_dates(deduplicated, window).select(
            ACCOUNT_ID,
            "transaction_id",
            "event_timestamp",
            "amount",
            "bronze_copies",
            "topic_copies",
            col("ingested_at").alias("first_ingested_at"),
            *[f"message.{name}" for name in MESSAGE_POSITION_COLUMNS],
            "event_date",
        )
    )
    account_metrics = with_stress_flag(
        features_from_silver(events, as_of, days)
    ).select(ACCOUNT_ID, "spend_30d", STRESS_FLAG)
    return skew_aware_join(events.drop("event_date"), account_metrics, ACCOUNT_ID)
