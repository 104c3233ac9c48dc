"""Work folders under ``spark.checkpoint.dir``, the shared folder that outlives any executor."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from credit_signals.errors import CreditSignalsError
from credit_signals.sources.files import TempFolder
from credit_signals.sources.layers import read_layer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not sc.master.startswith("local"):
        raise CreditSignalsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def create_work_folder(spark: SparkSession, name: str) -> str:
    """Create an empty folder under the checkpoint directory that lasts for the lifetime of the application."""
    return _create_temp_folder(spark, name).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss, and allows column pruning in downstream steps.
    """
    return _write_and_reload(rows, _create_temp_folder(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that long-running streams do not accumulate them."""
    with _create_temp_folder(rows.sparkSession, "step") as folder:
        yield _write_and_reload(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _create_local_temp_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="credit-signals-")


def _create_temp_folder(spark: SparkSession, name: str) -> TempFolder:
    return TempFolder(spark, get_checkpoint_dir(spark), f"credit-signals-{name}")


def _write_and_reload(rows: DataFrame, folder: TempFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path)
    return read_layer(rows.sparkSession, path, rows.schema)
