"""Create small DataFrames from driver-side data, such as model coefficients or a run's status."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow keeps the data in the JVM and avoids Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def objects_to_df(
    spark: SparkSession, objects: Iterable[object], schema: str
) -> DataFrame:
    """Create a small DataFrame from the object attributes named in ``schema``."""
    field_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [[getattr(obj, name) for name in field_names] for obj in objects], schema
    )
