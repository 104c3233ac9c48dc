"""Run the streaming jobs by replaying an archive in arrival order.

Archived rows are fed to a job unchanged, in a few batches. After each batch, the job starts from its
checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from credit_signals.periods import start_of_day
from credit_signals.queries.tables import AS_OF, Tables
from credit_signals.schemas import (
    BRONZE_SCHEMA,
    EVENT_FIELDS,
    LANDED_MESSAGE_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)
from credit_signals.session import overridden
from credit_signals.settings import SHUFFLE_PARTITIONS
from credit_signals.sources.layers import append_layer, read_layer, read_layer_stream
from credit_signals.sources.versioned import read_current_table
from credit_signals.sources.workspace import create_work_folder
from credit_signals.streaming import accounts, feed

# Cutoff dates at which a new replay batch starts.
INGEST_RESTART_DATES = (date(2024, 4, 15),)
MESSAGE_BATCH_CUTOFFS = (date(2024, 4, 12), date(2024, 4, 21))
BRONZE_BATCH_CUTOFFS = (date(2024, 3, 10), date(2024, 3, 25))

type StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into bronze, restarting the job halfway through, and return the bronze table."""
    bronze_path = create_work_folder(spark, "bronze")
    _replay_messages(
        Tables(spark, data_dir),
        lambda messages, checkpoint: feed.ingest_incremental(
            messages, bronze_path, checkpoint
        ),
        INGEST_RESTART_DATES,
    )
    return read_layer(spark, bronze_path, LANDED_MESSAGE_SCHEMA).drop("ingested_at")


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned silver table directly from the message feed."""
    silver_path = create_work_folder(spark, "silver")
    quarantine_path = create_work_folder(spark, "quarantine")
    _replay_messages(
        Tables(spark, data_dir),
        lambda messages, checkpoint: feed.stream_clean_transactions(
            messages, silver_path, quarantine_path, checkpoint
        ),
    )
    return read_layer(spark, silver_path, SILVER_SCHEMA).select(
        *EVENT_FIELDS, "event_timestamp", "event_date"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages per hour by data quality issue."""
    output_path = create_work_folder(spark, "feed-health")
    _replay_messages(
        Tables(spark, data_dir),
        lambda messages, checkpoint: feed.stream_feed_health(
            messages, output_path, checkpoint
        ),
    )
    return read_current_table(spark, output_path)


def stream_account_profiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally update each account's 30-day signals and stress flag as bronze rows arrive."""
    output_path = create_work_folder(spark, "profiles")
    _replay_bronze(
        Tables(spark, data_dir),
        lambda bronze, checkpoint: accounts.stream_account_profiles(
            bronze, output_path, checkpoint, as_of
        ),
    )
    return read_current_table(spark, output_path)


def stream_sliding_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's spend over 30-day windows that slide by 10 days."""
    output_path = create_work_folder(spark, "sliding-spend")
    _replay_bronze(
        Tables(spark, data_dir),
        lambda bronze, checkpoint: accounts.stream_sliding_spend(
            bronze, output_path, checkpoint
        ),
    )
    return read_current_table(spark, output_path)


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for transactions of at least twice the account's last published mean amount."""
    tables = Tables(spark, data_dir)
    output_path = create_work_folder(spark, "alerts")
    gold = tables.gold()
    _replay_bronze(
        tables,
        lambda bronze, checkpoint: accounts.stream_high_value_alerts(
            bronze, gold, output_path, checkpoint
        ),
    )
    return accounts.read_alerts(spark, output_path)


def _replay_messages(
    tables: Tables, job: StreamingJob, cutoffs: Sequence[date] = MESSAGE_BATCH_CUTOFFS
) -> None:
    _replay_as_stream(tables.messages(), MESSAGE_SCHEMA, "broker_time", cutoffs, job)


def _replay_bronze(tables: Tables, job: StreamingJob) -> None:
    _replay_as_stream(
        tables.bronze(), BRONZE_SCHEMA, "ingested_at", BRONZE_BATCH_CUTOFFS, job
    )


def _replay_as_stream(
    archive: DataFrame,
    schema: StructType,
    arrival_column: str,
    cutoffs: Sequence[date],
    job: StreamingJob,
) -> None:
    spark = archive.sparkSession
    input_path = create_work_folder(spark, "inbox")
    checkpoint = create_work_folder(spark, "checkpoint")
    cutoff_filters = [
        lit(False),
        *[col(arrival_column) < start_of_day(day) for day in cutoffs],
        lit(True),
    ]
    # AQE does not coalesce state store partitions, and each one costs a commit per micro-batch regardless of size.
    max_parallelism = max(
        spark.sparkContext.defaultParallelism, archive.rdd.getNumPartitions()
    )
    num_partitions = min(max_parallelism, SHUFFLE_PARTITIONS.of(spark))
    for before_start, before_end in pairwise(cutoff_filters):
        append_layer(archive.filter(before_end & ~before_start), input_path)
        with overridden(spark, {SHUFFLE_PARTITIONS.key: str(num_partitions)}):
            query = job(read_layer_stream(spark, input_path, schema), checkpoint)
        query.awaitTermination()
