"""Streaming jobs that consume topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from credit_signals.operators.cleaning import to_silver, enforce_types, rejection_reason
from credit_signals.operators.decoding import raw_transactions
from credit_signals.operators.feed_audit import compute_feed_health
from credit_signals.plans.bronze import require_no_file_sink_log
from credit_signals.schemas import MESSAGE_POSITION_COLUMNS, MESSAGE_SCHEMA
from credit_signals.sources.event_tables import insert_new_events
from credit_signals.sources.layers import append_idempotent, overwrite_layer
from credit_signals.sources.workspace import materialized
from credit_signals.streaming.runner import start, start_upsert_stream, get_stream_id


def ingest_incremental(
    messages: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each message into bronze exactly once, along with its position in the topic.

    Bronze remains a plain folder of files, so the batch job and other streams can also append to it.
    """
    require_no_file_sink_log(messages.sparkSession, target)
    stream_id = get_stream_id(messages.sparkSession, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(batch_df, target, f"{stream_id}/{batch_id}")

    events_df = raw_transactions(messages, keep=MESSAGE_POSITION_COLUMNS)
    return start(events_df.writeStream.foreachBatch(write_batch), checkpoint, interval)


def stream_clean_transactions(
    messages: DataFrame,
    silver: str,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge valid events directly into silver and quarantine invalid messages with their ``reason``.

    Events are deduplicated against silver itself, so the stream has no unbounded state and can take
    over a table built by the batch job. ``quarantine`` is partitioned by batch ID, so a new checkpoint
    requires a new quarantine path.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as checked_df:
            invalid_df = checked_df.filter(col("reason").isNotNull()).select(
                *MESSAGE_SCHEMA.names, "reason"
            )
            overwrite_layer(invalid_df, f"{quarantine}/batch={batch_id}")
            insert_new_events(
                to_silver(checked_df.filter(col("reason").isNull())),
                silver,
                "event_date",
            )

    # The raw payload is only needed downstream for rejected messages.
    events_df = enforce_types(
        raw_transactions(messages, keep=MESSAGE_SCHEMA.names)
    ).withColumns(
        {
            "reason": rejection_reason(),
            "value": when(rejection_reason().isNotNull(), col("value")),
        }
    )
    return start(events_df.writeStream.foreachBatch(write_batch), checkpoint, interval)


def stream_feed_health(
    messages: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of blank, corrupt, unusable, late and on-time messages. State is one row per hour."""
    return start_upsert_stream(
        compute_feed_health(messages), ["hour_start"], target, checkpoint, interval
    )
