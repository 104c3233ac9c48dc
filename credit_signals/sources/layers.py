"""Read and write data lake layers stored as plain Parquet directories."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from credit_signals.schemas import HIGH_CARDINALITY_COLUMNS
from credit_signals.session import PARQUET_TIMESTAMP_CONF, overridden
from credit_signals.settings import BATCH_FILES
from credit_signals.sources.files import Location

# With Spark's default of one split per core, a few leftover splits leave most cores idle for half of an expensive scan.
_SPLITS_PER_CORE = 4
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# By default, Spark launches one task per partition directory when listing files.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in HIGH_CARDINALITY_COLUMNS
}


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet directory. Passing ``schema`` skips schema inference and allows an empty directory."""
    with overridden(spark, _parallelism_conf(spark, _LISTING_PARALLELISM_KEY, 1)):
        if schema is None:
            return spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_layer_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory as a streaming file source."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", BATCH_FILES.of(spark))
        .parquet(path)
    )


def append_layer(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``df`` to a directory as new files, leaving existing files untouched."""
    with _override_write_conf(df.sparkSession):
        _build_writer(df, partition_by).mode("append").parquet(path)


def append_idempotent(df: DataFrame, path: str, batch_id: str) -> None:
    """Append ``df`` exactly once per ``batch_id``, even if the write is interrupted and retried.

    Rows are written to a hidden staging directory, and the files of the first completed attempt are moved into place.
    That attempt's emptied directory remains as the commit marker for the batch.
    """
    layer_dir = Location(df.sparkSession, path)
    attempts_dir = layer_dir / f"_deliveries/{batch_id}"
    completed_attempts = [
        name
        for name in attempts_dir.names()
        if (attempts_dir / f"{name}/_COMPLETE").exists()
    ]
    staging_dir = attempts_dir / (
        completed_attempts[0] if completed_attempts else uuid4().hex
    )
    if not completed_attempts:
        df.write.parquet(staging_dir.path)
        (staging_dir / "_COMPLETE").touch()
    for name in staging_dir.names("part-*"):
        (staging_dir / name).move_to(layer_dir / name)


def overwrite_layer(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire directory with ``df`` and return the data read back from storage.

    Disable ``rebalance`` to avoid a shuffle when every task already has plenty of rows for each partition.
    """
    writer = _build_writer(df, [partition_by] if partition_by else [], rebalance)
    with _override_write_conf(df.sparkSession):
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
    return read_layer(df.sparkSession, path, df.schema)


def overwrite_date_partitions(
    df: DataFrame, path: str, partition_by: str, dates: Iterable[date]
) -> None:
    """Overwrite only the partitions for ``dates``, truncating any for which ``df`` has no rows."""
    table_dir = Location(df.sparkSession, path)
    existing_partitions = {f"{partition_by}={day}" for day in dates}.intersection(
        table_dir.names()
    )
    files_before = {name: (table_dir / name).names() for name in existing_partitions}
    _build_writer(df, [partition_by]).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    for name, files in files_before.items():
        if (table_dir / name).names() == files:
            overwrite_layer(df.drop(partition_by).limit(0), f"{path}/{name}")


def _parallelism_conf(
    spark: SparkSession, key: str, tasks_per_core: int
) -> dict[str, str]:
    """Return a parallelism setting scaled to the cluster size, unless the session already sets ``key``."""
    return {
        key: spark.conf.get(key, None)
        or str(tasks_per_core * spark.sparkContext.defaultParallelism)
    }


def _override_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    return overridden(
        spark,
        PARQUET_TIMESTAMP_CONF
        | _parallelism_conf(spark, _MIN_PARTITIONS_KEY, _SPLITS_PER_CORE),
    )


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    if not partition_by:
        return df.write.options(**_NO_DICTIONARY_OPTIONS)
    # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    return output_df.write.options(**_NO_DICTIONARY_OPTIONS).partitionBy(*partition_by)
