"""Feed audits: message schema profiling, ingestion completeness, ingestion lag and row reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    when,
)

from credit_signals.distributed.ranks import percentile_from_ranks, value_ranks
from credit_signals.functions.columns import flag, with_columns_no_pushdown
from credit_signals.functions.event_time import (
    MICROS_PER_SECOND,
    event_date,
    hour_start,
    micros_between,
    seconds_between,
)
from credit_signals.functions.json_objects import (
    is_blank,
    is_last_occurrence,
    member_name,
    member_type,
    object_members,
    parse_json_strict,
)
from credit_signals.functions.money import money_sum
from credit_signals.operators.cleaning import enforce_types, rejection_reason
from credit_signals.operators.decoding import decode_events
from credit_signals.operators.silver_layout import judged_loads
from credit_signals.periods import DateRange
from credit_signals.schemas import (
    ACCOUNT_ID,
    CORRUPT_RECORD,
    EVENT_FIELDS,
    MESSAGE_POSITION_COLUMNS,
)

LATE_AFTER_SECONDS = 86_400
MESSAGE_CLASSES = (
    "blank",
    "corrupt",
    "missing_id",
    "bad_time",
    "bad_amount",
    "late",
    "on_time",
)


def profile_message_fields(
    messages: DataFrame, declared_fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Count messages by top-level field name and JSON type, ignoring those that are not a single JSON object."""
    parsed = messages.select(
        "broker_time", parse_json_strict(col("value")).alias("parsed")
    )
    objects = with_columns_no_pushdown(
        parsed, {"members": object_members(col("parsed"))}
    )
    keys = map_keys("members")
    fields = objects.select(
        "broker_time",
        "members",
        when(size(array_distinct(keys)) < size(keys), keys).alias("repeating_names"),
    ).select(
        "broker_time",
        "repeating_names",
        posexplode("members").alias("position", "name", "value"),
    )
    keys_with_duplicates = col("repeating_names")
    field_stats = (
        fields.filter(
            keys_with_duplicates.isNull()
            | is_last_occurrence(keys_with_duplicates, col("position"))
        )
        .groupBy("name", member_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    field_name = member_name(col("name"))
    return field_stats.select(
        field_name.alias("field_name"),
        "json_type",
        "messages",
        "first_seen",
        "last_seen",
        field_name.isin(*declared_fields).alias("declared"),
    )


def compute_feed_health(
    messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count messages per hour by the first matching class in ``MESSAGE_CLASSES``. Supports streaming."""
    events = enforce_types(decode_events(messages, keep=["broker_time", "value"]))
    is_late = (
        micros_between("event_timestamp", "broker_time")
        > late_after_seconds * MICROS_PER_SECOND
    )
    message_class = coalesce(
        when(is_blank(col("value")), "blank").when(
            col(CORRUPT_RECORD).isNotNull(), "corrupt"
        ),
        rejection_reason(),
        when(is_late, "late").otherwise("on_time"),
    )
    return (
        events.select(
            hour_start("broker_time").alias("hour_start"),
            message_class.alias("verdict"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("messages"),
            *[count_if(col("verdict") == name).alias(name) for name in MESSAGE_CLASSES],
        )
    )


def audit_topic_ingestion(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the messages found in bronze, pending messages and missing offsets per topic partition.

    A message missing either ID cannot be matched and counts as unidentified. Both sides are deduplicated
    before the join, so a heavily resent message cannot skew or fan out the join.
    """
    join_keys = ["transaction_id", ACCOUNT_ID, "details"]
    topic_events = (
        decode_events(messages, keep=MESSAGE_POSITION_COLUMNS)
        .withColumn("details", _event_payload_key())
        .groupBy(*join_keys, "topic_partition")
        .agg(
            count("*").alias("copies"),
            F.min("topic_offset").alias("low"),
            F.max("topic_offset").alias("high"),
        )
    )
    bronze_events = (
        bronze.withColumn("details", _event_payload_key()).select(*join_keys).distinct()
    )
    joined = topic_events.join(
        bronze_events.withColumn("found", lit(True)), join_keys, "left"
    )

    is_unidentified = col("transaction_id").isNull() | col(ACCOUNT_ID).isNull()
    is_ingested = col("found").isNotNull()
    is_pending = ~is_unidentified & ~is_ingested
    message_count = col("copies")
    return joined.groupBy("topic_partition").agg(
        F.sum(message_count).alias("messages"),
        F.sum(message_count * flag(is_unidentified)).alias("unidentified"),
        F.sum(message_count * flag(is_ingested)).alias("landed"),
        F.sum(message_count * flag(is_pending)).alias("pending"),
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        (F.max("high") - F.min("low") - F.sum(message_count) + 1).alias(
            "missing_offsets"
        ),
        F.min(when(is_pending, col("low"))).alias("first_pending_offset"),
    )


def _event_payload_key() -> Column:
    """Combine the remaining event fields (besides the two IDs) into a null-safe, NaN-safe struct join key.

    Adding zero turns -0.0 into 0.0. Casting the amount to a string avoids Spark's floating-point normalisation,
    so the join can reuse the partitioning of the preceding aggregation.
    """
    amount = (col("amount") + 0.0).cast("string").alias("amount")
    return struct(amount, "merchant_id", "transaction_type", "timestamp")


def find_transaction_id_collisions(bronze: DataFrame) -> DataFrame:
    """Find transaction IDs shared by multiple distinct events, including invalid events."""
    events = (
        bronze.filter(col("transaction_id").isNotNull())
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    id_stats = events.groupBy("transaction_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("event_count"),
        count_distinct(ACCOUNT_ID).alias("account_count"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )
    return id_stats.filter(col("event_count") > 1)


def compute_ingestion_lag(
    silver: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute exact percentiles of ingestion lag, in whole seconds, per event date."""
    lags = silver.select(
        "event_date", seconds_between("event_timestamp", "ingested_at").alias("lag")
    )
    tie_count = col("last_rank") - col("first_rank") + 1
    return (
        value_ranks(lags, ["event_date"], "lag")
        .groupBy("event_date")
        .agg(
            F.sum(tie_count).alias("txn_count"),
            F.sum(tie_count * flag(col("lag") > late_after_seconds)).alias(
                "late_count"
            ),
            percentile_from_ranks("lag", 50).alias("median_lag"),
            percentile_from_ranks("lag", 95).alias("p95_lag"),
            percentile_from_ranks("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def reconcile_layers(bronze: DataFrame, window: DateRange) -> DataFrame:
    """Reconcile bronze row counts per load date as rejected, replayed (duplicate) or accepted into silver.

    Rows are classified by the same pass that builds silver and its quarantine. Accepted rows are split by whether
    their event date falls in the gold ``window``.
    """
    is_accepted = col("is_accepted")
    in_window = window.contains("event_date")
    is_rejected = rejection_reason().isNotNull()
    loads = judged_loads(bronze).withColumn("event_date", event_date("event_timestamp"))
    return loads.groupBy(event_date("ingested_at").alias("load_date")).agg(
        F.sum("copies").alias("bronze_rows"),
        F.sum(col("copies") * flag(is_rejected)).alias("rejected_rows"),
        F.sum(col("copies") * flag(~is_rejected) - flag(is_accepted)).alias(
            "replayed_rows"
        ),
        count_if(is_accepted & ~in_window).alias("outside_rows"),
        count_if(is_accepted & in_window).alias("window_rows"),
        money_sum(when(is_accepted & in_window, col("amount"))).alias("window_spend"),
    )
