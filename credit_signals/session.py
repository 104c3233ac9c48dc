"""Spark session setup for the CLI.

The library itself works with any session: results do not depend on the session time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Legacy INT96 timestamps are slow to write and have no statistics, so filters on ``ingested_at`` cannot skip files.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **PARQUET_TIMESTAMP_CONF,
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# In local mode, tables are small and listing files on the driver is cheaper than launching a Spark job.
_LOCAL_DEFAULT_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
}


def build_session(
    name: str = "credit-signals", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one that defaults to UTC. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for development and tests."""
    resources = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    return build_session(conf={**_LOCAL_DEFAULT_CONF, **resources, **(conf or {})})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
