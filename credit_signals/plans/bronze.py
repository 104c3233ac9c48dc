"""Jobs that ingest topic messages into the append-only bronze layer."""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from credit_signals.errors import CreditSignalsError
from credit_signals.operators.decoding import raw_transactions
from credit_signals.operators.offsets import (
    find_pending_blocks,
    select_pending_messages,
)
from credit_signals.schemas import LANDED_MESSAGE_SCHEMA, MESSAGE_POSITION_COLUMNS
from credit_signals.sources.files import Location
from credit_signals.sources.layers import append_layer, read_layer
from credit_signals.sources.workspace import materialized


def ingest_messages(
    messages: DataFrame, target: str, run_time: datetime | None = None
) -> DataFrame:
    """Decode all messages, append them to bronze stamped with ``run_time``, and return the full bronze table.

    Re-ingesting the same messages creates duplicates in bronze; they are deduplicated in silver.
    """
    require_no_file_sink_log(messages.sparkSession, target)
    events = raw_transactions(messages, run_time)
    append_layer(events, target)
    return read_layer(messages.sparkSession, target, events.schema)


def ingest_new_messages(
    messages: DataFrame, target: str, run_time: datetime | None = None
) -> None:
    """Append only messages whose topic position is not yet in bronze, so reruns are idempotent."""
    spark = messages.sparkSession
    position_cols = list(MESSAGE_POSITION_COLUMNS)
    require_no_file_sink_log(spark, target)
    with ExitStack() as stack:
        if Location(spark, target).exists():
            ingested_positions = (
                read_layer(spark, target, LANDED_MESSAGE_SCHEMA)
                .select(*position_cols)
                .dropna()
            )
            if not ingested_positions.isEmpty():
                pending_blocks = stack.enter_context(
                    materialized(find_pending_blocks(messages, ingested_positions))
                )
                messages = select_pending_messages(messages, pending_blocks)
        append_layer(raw_transactions(messages, run_time, keep=position_cols), target)


def require_no_file_sink_log(spark: SparkSession, target: str) -> None:
    """Raise if ``target`` has a streaming file sink log, since Spark ignores files not listed in that log."""
    if Location(spark, f"{target}/_spark_metadata").exists():
        raise CreditSignalsError(
            f"the _spark_metadata log in {target} would hide new files; copy the rows elsewhere"
        )
