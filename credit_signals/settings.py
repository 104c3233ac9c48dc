"""Tuning thresholds that control how work is distributed. They affect query plans, never results.

Each can be overridden like any Spark setting, for example ``--conf spark.credit_signals.hotKeyRows=500000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Skew threshold: a key with more rows is split across tasks, unless its share of all rows is under 1 / BROADCAST_ROWS.
HOT_KEY_ROWS = IntSetting("spark.credit_signals.hotKeyRows", 50_000)

# Rows per band (range bucket) in a distributed running total.
BAND_ROWS = IntSetting("spark.credit_signals.bandRows", 65_536)

# Maximum number of keys, summary rows or models to broadcast at a time.
BROADCAST_ROWS = IntSetting("spark.credit_signals.broadcastRows", 10_000)

# Maximum number of ids or Bloom filter words (8 bytes each) to broadcast.
BROADCAST_IDS = IntSetting("spark.credit_signals.broadcastIds", 2_000_000)

# Maximum number of files or Kafka messages per micro-batch, so that a backlog is committed incrementally.
BATCH_FILES = IntSetting("spark.credit_signals.batchFiles", 2_000)
BATCH_MESSAGES = IntSetting("spark.credit_signals.batchMessages", 500_000_000)

# Number of superseded table versions a running job retains. Applies only to versions it wrote; -1 retains all.
RETAINED_VERSIONS = IntSetting("spark.credit_signals.keptVersions", -1)
