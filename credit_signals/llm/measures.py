"""Helpers for processing full document texts in Python workers with bounded memory."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from credit_signals.llm.text import null_to_empty
from credit_signals.session import overridden
from credit_signals.settings import IntSetting
from credit_signals.sources.workspace import materialize

# Soft size limit for Arrow batches sent to Python: a batch ends with the row that pushes it over the limit.
BATCH_BYTES = IntSetting("spark.credit_signals.pythonBatchBytes", 3 * 2**20)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to about ``BATCH_BYTES`` for actions run inside it.

    Each batch is copied several times off-heap, and some copies are not freed until the next garbage collection. With
    document-sized rows, Spark's default limit lets this add up to hundreds of megabytes per executor.
    """
    return overridden(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES.of(spark))},
    )


def compute_text_metric(
    docs: DataFrame,
    metric_fn: Callable[[bytes], int],
    output_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Apply ``metric_fn`` to each row's UTF-8 text and materialize ``id`` and the 64-bit result ``output_col``.

    Null text is treated as empty. This uses ``mapInArrow`` because with a scalar UDF the executor buffers each input
    row until its result is returned.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [metric_fn(text.as_py()) for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch({"id": batch["id"], output_col: values})

    texts_df = docs.select(
        col(id_col).alias("id"), null_to_empty(text_col).cast("binary").alias("text")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(
            texts_df.mapInArrow(
                process_batches,
                texts_df.select("id").schema.add(output_col, LongType()),
            )
        )
