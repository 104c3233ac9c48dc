"""Column names and schemas for the transaction feed and each data lake layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from credit_signals.errors import MissingColumnsError

ACCOUNT_ID = "account_id"
PROCESS_DATE = "process_date"
CORRUPT_RECORD = "_corrupt_record"
INACTIVE_FLAG = "recency_days_is_inactive_30d"
STRESS_FLAG = "behavioral_stress_flag"
LABEL = "observed_default_flag"
INTERCEPT = "intercept"

MONEY_TYPE = DecimalType(18, 2)

MESSAGE_POSITION_COLUMNS = ("topic_partition", "topic_offset")
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_partition", LongType()),
        StructField("topic_offset", LongType()),
        StructField("broker_time", TimestampType()),
        StructField("value", StringType()),
    ]
)

# The six fields of a transaction event, as sent by producers.
EVENT_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField(ACCOUNT_ID, LongType()),
        StructField("amount", DoubleType()),
        StructField("merchant_id", StringType()),
        StructField("transaction_type", StringType()),
        StructField("timestamp", StringType()),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

BRONZE_SCHEMA = StructType([*EVENT_SCHEMA, StructField("ingested_at", TimestampType())])
BRONZE_COLUMNS = tuple(BRONZE_SCHEMA.names)

# Bronze schema written by the streaming job, which also records each message's partition and offset.
LANDED_MESSAGE_SCHEMA = StructType(
    [
        *[MESSAGE_SCHEMA[name] for name in MESSAGE_POSITION_COLUMNS],
        *BRONZE_SCHEMA,
        StructField(CORRUPT_RECORD, StringType()),
    ]
)

SILVER_COLUMNS = (
    *BRONZE_COLUMNS,
    "event_timestamp",
    "event_date",
    "event_hour",
    "is_weekend",
)

# Output columns for transaction-level results.
TRANSACTION_COLUMNS = ("transaction_id", ACCOUNT_ID, "event_timestamp", "amount")

# Silver stores ``amount`` to the nearest cent and keeps the raw value for deduplication, because
# events that differ by less than a cent are still distinct.
LANDED_AMOUNT = "landed_amount"
EVENT_DEDUP_KEY = tuple(
    LANDED_AMOUNT if name == "amount" else name for name in EVENT_FIELDS
)
SILVER_SCHEMA = StructType(
    [
        *[
            StructField("amount", MONEY_TYPE) if field.name == "amount" else field
            for field in BRONZE_SCHEMA
        ],
        StructField("event_timestamp", TimestampType()),
        StructField("event_date", DateType()),
        StructField("event_hour", IntegerType()),
        StructField("is_weekend", BooleanType()),
        StructField(LANDED_AMOUNT, DoubleType()),
    ]
)

# These values rarely repeat within a file, so Parquet dictionary encoding is wasted work.
HIGH_CARDINALITY_COLUMNS = (
    "transaction_id",
    ACCOUNT_ID,
    "amount",
    LANDED_AMOUNT,
    "timestamp",
    "event_timestamp",
)

GOLD_SIGNALS = (
    "spend_30d",
    "txn_count_30d",
    "avg_amount_30d",
    "spend_volatility_30d",
    "merchant_diversity_30d",
    "recency_days",
    "low_activity_flag_30d",
    "high_value_txn_ratio_30d",
)
GOLD_COLUMNS = (ACCOUNT_ID, *GOLD_SIGNALS)

FEATURES = ("spend_30d", "txn_count_30d", "spend_per_txn_30d", INACTIVE_FLAG)
FEATURE_COLUMNS = (ACCOUNT_ID, *FEATURES)
MODEL_INPUTS = ("spend_per_txn_30d", "txn_count_30d", INACTIVE_FLAG, STRESS_FLAG)

# Identifies a scoring run: the scores produced by one model on one date.
SCORE_RUN_KEY = ("score_date", "model_version")


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the columns in ``required`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError``, naming ``table_name``, if ``df`` lacks any column in ``required``."""
    if missing := find_missing_columns(df, required):
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
