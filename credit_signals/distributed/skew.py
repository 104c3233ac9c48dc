"""Data skew helpers that spread hot keys across tasks and avoid broadcasting unbounded tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from credit_signals.functions.columns import is_true
from credit_signals.settings import BROADCAST_ROWS, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from credit_signals.sources.workspace import materialize


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that have too many rows for one task.

    With a broadcast limit of N, only the N most frequent are returned, so any other holds under 1/N of the rows.
    """
    spark = df.sparkSession
    hot_keys_df = df.groupBy(key).count().filter(col("count") > HOT_KEY_ROWS.of(spark))
    return [
        row[key]
        for row in hot_keys_df.orderBy(desc("count"))
        .limit(BROADCAST_ROWS.of(spark))
        .collect()
    ]


def isolate_hot_keys(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply a per-key ``transform(df, is_hot)`` to regular and hot keys separately, and union the results.

    Regular keys have few rows each, so ``transform`` may use window functions on them. Hot keys are few in
    number, so it may broadcast their aggregates. ``df`` is scanned more than once and should be materialized.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return transform(df, False)
    is_hot = _null_safe_isin(key, hot_keys)
    return transform(df.filter(~is_true(is_hot)), False).unionByName(
        transform(df.filter(is_hot), True)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: dict[str, Column],
    is_hot: bool,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add group-level aggregates to each row, within one branch of ``isolate_hot_keys``.

    For hot keys, the aggregates are broadcast if small enough, which avoids shuffling the rows. Regular keys
    use a window that shares one pass with any preceding window over the same ``keys`` and ``order_by``.
    """
    if not is_hot:
        ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: agg.over(group_window) for name, agg in aggs.items()}
        )
    agg_df = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        broadcast_if_small(agg_df.withColumnsRenamed(key_aliases)), join_condition
    ).drop(*key_aliases.values())


def skew_aware_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join ``df`` to a ``lookup_df`` of any size that has one row per join key.

    Only the lookup rows for hot keys are broadcast. Both tables are scanned more than once.
    """
    hot_keys = find_hot_keys(df, join_key)
    if not hot_keys:
        return df.join(lookup_df, join_key)
    is_hot = _null_safe_isin(join_key, hot_keys)
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_key
    )
    return df.filter(~is_hot).join(lookup_df, join_key).unionByName(hot_joined_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for a join with a much larger, possibly skewed table.

    It is broadcast if it fits within the broadcast limit. Otherwise it is materialized, so both sides of the
    join are plain shuffles: the plan shape that adaptive query execution (AQE) needs to split a skewed partition.
    """
    spark = df.sparkSession
    limit = BROADCAST_ROWS.of(spark)
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return materialize(df)
    return broadcast(spark.createDataFrame(arrow_table, df.schema))


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts into chunks that are spread across tasks."""
    chunk_size = HOT_KEY_ROWS.of(df.sparkSession)
    n_copies = col(count_col)
    chunk_starts = explode(sequence(lit(0), n_copies - 1, lit(chunk_size)))
    chunks_df = df.filter(n_copies > 0).withColumn("_start", chunk_starts)
    copies = array_repeat(
        lit(True), least(n_copies - col("_start"), lit(chunk_size)).cast("int")
    )
    exploded_df = hash_repartition(chunks_df, *chunks_df.columns).withColumn(
        "_copy", explode(copies)
    )
    return exploded_df.drop(count_col, "_start", "_copy")


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    AQE would otherwise size the partitions by the bytes before that step, and use too few.
    """
    return df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), *keys)


def _null_safe_isin(key: str, values: list) -> Column:
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | col(key).isNull() if None in values else in_values
