"""Exact ranks and order statistics for groups of any size, with any number of ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from credit_signals.distributed.running import running_totals
from credit_signals.functions.columns import ColumnOrName


def value_ranks(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank range in ascending order.

    Rows with that value occupy the 1-based ranks ``first_rank`` through ``last_rank``, out of ``group_rows``.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(count("*").alias("tied"))
    )
    return running_totals(counts_df, group, [value_col], ["tied"]).select(
        *group,
        value_col,
        (col("running_tied") - col("tied") + 1).alias("first_rank"),
        col("running_tied").alias("last_rank"),
        col("total_tied").alias("group_rows"),
    )


def percentile_from_ranks(value_col: str, percent: int) -> Column:
    """Aggregate ``value_ranks`` output to the smallest value that at least ``percent`` % of rows do not exceed."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_rows") * percent, col(value_col))
    )


def with_ranks(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    tiebreaker_col: str,
    descending: bool = False,
) -> DataFrame:
    """Rank rows within each group by a non-null ``value_col``, then by a unique, non-null ``tiebreaker_col``.

    Adds the row's own ``position``, the ``first_rank`` and ``last_rank`` of the rows that share its
    value, and ``group_rows``. A marker row holding the tie count is sorted just before each run of equal values.
    This avoids a join on the value, which would send all rows of a frequent value to one task.
    """
    markers_df = df.groupBy(*group, value_col).agg(
        count("*").alias("tied"), count("*").alias("tie_size")
    )
    combined_df = df.withColumn("ranked", lit(1)).unionByName(
        markers_df, allowMissingColumns=True
    )
    order_by = [
        desc(value_col) if descending else asc(value_col),
        asc_nulls_first(tiebreaker_col),
    ]
    totals_df = running_totals(
        combined_df, group, order_by, ["ranked", "tied"], latest=["tie_size"]
    )
    return totals_df.filter(col("ranked").isNotNull()).select(
        *df.columns,
        col("running_ranked").alias("position"),
        (col("running_tied") - col("latest_tie_size") + 1).alias("first_rank"),
        col("running_tied").alias("last_rank"),
        col("total_ranked").alias("group_rows"),
    )


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int = 5,
    group: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based ``position`` column.

    For small ``n``, Spark's window group limit keeps only each task's top ``n`` rows before the shuffle. That
    optimization does not apply above its threshold, so rows are numbered with banded running totals instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "position", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        )
    else:
        totals_df = running_totals(
            df.withColumn("ranked", lit(1)), group, order_by, ["ranked"]
        )
        ranked_df = totals_df.withColumnRenamed("running_ranked", "position")
    return ranked_df.filter(col("position") <= n).select(
        *df.columns, col("position").cast("int")
    )
