"""Helpers for starting streaming queries and managing their checkpoints."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from credit_signals.errors import CreditSignalsError
from credit_signals.sources.files import Location
from credit_signals.sources.versioned import VersionedTable


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, by default, processes all available data and stops."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_upsert_stream(
    agg_df: DataFrame,
    key_columns: Sequence[str],
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into the versioned table ``target``, writing only each batch's changed rows.

    Rows hold cumulative totals rather than increments, so replaying a micro-batch is idempotent.
    """
    table = VersionedTable(agg_df.sparkSession, target)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, key_columns)
    )
    return start(writer, checkpoint, interval)


def get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return a stable, unique ID for a checkpoint. Batch IDs alone are not unique, as each checkpoint starts at 0."""
    folder = Location(spark, checkpoint)
    if not folder.names("stream_*"):
        (folder / f"stream_{uuid4().hex}").touch()
    return folder.names("stream_*")[0]


def bind_checkpoint(spark: SparkSession, checkpoint: str, window: str) -> None:
    """Record the ``window`` that a checkpoint's state was built for, and raise if it is reused with another."""
    folder = Location(spark, checkpoint)
    marker = f"window_{window}"
    if conflicting_markers := set(folder.names("window_*")) - {marker}:
        raise CreditSignalsError(
            f"{checkpoint} holds state for {conflicting_markers.pop()}; use a new checkpoint and target"
        )
    (folder / marker).touch()
