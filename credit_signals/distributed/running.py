"""Exact running totals over groups of any size.

An ordered window processes each group in a single task. This module splits the sorted rows into bands (contiguous
ranges of bounded size) and accumulates each independently, so the per-group window sees only one summary row per band.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    first,
    last,
    max_by,
    monotonically_increasing_id,
    when,
)

from credit_signals.functions.columns import ColumnOrName
from credit_signals.settings import BAND_ROWS
from credit_signals.sources.workspace import materialize

BAND = "_band"
SEQUENCE = "_sequence"


def range_partition_into_bands(
    df: DataFrame, group: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally and add ``SEQUENCE`` and ``BAND`` columns, both monotonic in the sort order.

    Bands span groups, since a sort is fastest when its leading key has the highest cardinality. The result is
    materialized so that every consumer, and every retried task, sees the same bands.
    """
    sorted_df = df.orderBy(*order_by, *group).withColumn(
        SEQUENCE, monotonically_increasing_id()
    )
    return materialize(sorted_df).withColumn(
        BAND, expr(f"{SEQUENCE} div {BAND_ROWS.of(df.sparkSession)}")
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative aggregates within each group, ordered by ``order_by``.

    Each column ``c`` in ``sum_cols`` produces ``running_c``, its cumulative sum through the current row, and
    ``total_c``, its group total. Each column ``c`` in ``latest``, which must not overlap ``sum_cols``, produces
    ``latest_c``, its last non-null value through the current row.

    Pre-aggregate ties or add a tiebreaker to ``order_by``: a sort cannot split equal keys across partitions.
    """
    banded_df = range_partition_into_bands(df, group, order_by)
    band_summaries_df = banded_df.groupBy(*group, BAND).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        *[
            max_by(name, when(col(name).isNotNull(), col(SEQUENCE))).alias(name)
            for name in latest
        ],
    )
    group_window = Window.partitionBy(*group).orderBy(BAND)
    preceding_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend a seed row to each band that carries the aggregates of all preceding bands.
    seed_rows_df = band_summaries_df.select(
        *group,
        BAND,
        *[F.sum(name).over(preceding_bands).alias(name) for name in sum_cols],
        *[F.sum(name).over(all_bands).alias(f"total_{name}") for name in sum_cols],
        *[
            last(name, ignorenulls=True).over(preceding_bands).alias(name)
            for name in latest
        ],
    )
    running_window = (
        Window.partitionBy(BAND, *group)
        .orderBy(asc_nulls_first(SEQUENCE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = banded_df.unionByName(
        seed_rows_df, allowMissingColumns=True
    ).withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
        | {
            f"total_{name}": first(f"total_{name}").over(running_window)
            for name in sum_cols
        }
        | {
            f"latest_{name}": last(name, ignorenulls=True).over(running_window)
            for name in latest
        }
    )
    return cumulative_df.filter(col(SEQUENCE).isNotNull()).drop(BAND, SEQUENCE)
