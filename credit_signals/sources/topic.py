"""The transaction topic by address: ``kafka://SERVERS/TOPIC``, or the path of a Parquet archive of it."""

from pyspark.sql import DataFrame, SparkSession

from credit_signals.errors import CreditSignalsError
from credit_signals.schemas import MESSAGE_SCHEMA
from credit_signals.sources.kafka import read_kafka_batch, read_kafka_stream
from credit_signals.sources.layers import read_layer, read_layer_stream

_KAFKA_SCHEME = "kafka://"


def read_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read all messages at ``address`` as a batch DataFrame."""
    if address.startswith(_KAFKA_SCHEME):
        return read_kafka_batch(spark, *_parse_kafka_address(address))
    return read_layer(spark, address)


def stream_topic(spark: SparkSession, address: str) -> DataFrame:
    """Read the messages at ``address`` as a streaming DataFrame."""
    if address.startswith(_KAFKA_SCHEME):
        return read_kafka_stream(spark, *_parse_kafka_address(address))
    return read_layer_stream(spark, address, MESSAGE_SCHEMA)


def _parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise CreditSignalsError(
            f"{address!r} is not of the form {_KAFKA_SCHEME}SERVERS/TOPIC"
        )
    return servers, topic
