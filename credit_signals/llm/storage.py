"""Save and load a sharded index or model, so that one job can build it and later jobs can reuse it.

The directory holds two Parquet tables: ``shards``, which grows with the data, and a single-row ``header`` with the
metadata needed to read the shards. The header is written last, so an incomplete save cannot be loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from credit_signals.sources.layers import read_layer
from credit_signals.sources.small_tables import create_small_df


def save_sharded(
    path: str, shards: DataFrame, header: Sequence, header_schema: str
) -> None:
    """Write the shards and the header. Fails without overwriting if ``path`` already holds saved data."""
    shards.write.parquet(f"{path}/shards")
    create_small_df(shards.sparkSession, [header], header_schema).write.parquet(
        f"{path}/header"
    )


def load_sharded(spark: SparkSession, path: str) -> tuple[DataFrame, Row]:
    """Load the shards and the header written by ``save_sharded``."""
    return (
        read_layer(spark, f"{path}/shards"),
        read_layer(spark, f"{path}/header").first(),
    )
