"""Kafka readers for the transaction topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from credit_signals.settings import BATCH_MESSAGES, SHUFFLE_PARTITIONS


def read_kafka_batch(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the topic from the earliest to the latest offset. ``options`` are passed to the connector."""
    reader_options = {
        **_kafka_source_options(spark, servers, topic),
        "endingOffsets": "latest",
        **(options or {}),
    }
    return records_to_messages(
        spark.read.format("kafka").options(**reader_options).load()
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the topic from the earliest offset, or resume from the query's checkpoint."""
    rate_limit = {"maxOffsetsPerTrigger": str(BATCH_MESSAGES.of(spark))}
    reader_options = {
        **_kafka_source_options(spark, servers, topic),
        **rate_limit,
        **(options or {}),
    }
    return records_to_messages(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema: partition, offset, broker timestamp and UTF-8 payload."""
    return records.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("broker_time"),
        make_valid_utf8(col("value").cast("string")).alias("value"),
    )


def _kafka_source_options(
    spark: SparkSession, servers: str, topic: str
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Without this, each topic partition is read by a single task regardless of its size.
        "minPartitions": str(SHUFFLE_PARTITIONS.of(spark)),
    }
