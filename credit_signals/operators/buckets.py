"""Quantile bucketing of scores. Edges are exact, and tied scores always share a bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    desc,
    expr,
    get,
    least,
    lit,
    size,
    try_divide,
    when,
)

from credit_signals.distributed.ranks import value_ranks
from credit_signals.distributed.skew import broadcast_if_small
from credit_signals.functions.columns import flag, nested_literal


def quantile_edges(
    scored: DataFrame, group_cols: Sequence[str] = (), q: int = 10
) -> DataFrame:
    """Compute each group's distinct quantile ``edges``, from its minimum score to its maximum.

    Edge k is at position ``(n - 1) * k / q`` of the n sorted scores, with linear interpolation.
    """

    def score_at_rank(rank: Column) -> Column:
        return F.min(when(col("last_rank") >= rank, col("y_score")))

    def interpolate_edge(k: int) -> Column:
        rank = expr(f"(group_rows - 1) * {k} div {q} + 1")
        lower = score_at_rank(rank)
        upper = score_at_rank(least(rank + 1, "group_rows"))
        return lower + (upper - lower) * ((F.max("group_rows") - 1) * k % q / q)

    edges = array_distinct(array(*map(interpolate_edge, range(q + 1))))
    return (
        value_ranks(scored, group_cols, "y_score")
        .groupBy(*group_cols)
        .agg(edges.alias("edges"))
    )


def score_buckets(
    scored: DataFrame, group_cols: Sequence[str] = (), q: int = 10
) -> DataFrame:
    """Add each score's zero-based ``bucket`` within its group, with ``lower_edge`` and ``upper_edge``.

    Buckets are right-inclusive, and bucket 0 also includes its lower edge. Edges are deduplicated, so there may
    be fewer than ``q`` buckets; a group with one distinct score has none, and all three columns are null.
    """
    edges = col("edges")
    n_edges_below = sum(
        (flag(col("y_score") > get(edges, k)) for k in range(1, q)), lit(0)
    )
    bucket = col("bucket")
    edges_df = quantile_edges(scored, group_cols, q)
    if group_cols:
        with_edges = scored.join(broadcast_if_small(edges_df), list(group_cols))
    else:
        with_edges = scored.withColumn(
            "edges", nested_literal(edges_df.first().edges, "array<double>")
        )
    return with_edges.withColumn("bucket", when(size(edges) > 1, n_edges_below)).select(
        *scored.columns,
        bucket,
        get(edges, bucket).alias("lower_edge"),
        get(edges, bucket + 1).alias("upper_edge"),
    )


def bucket_gains_table(
    scored: DataFrame, group_cols: Sequence[str] = (), q: int = 10
) -> DataFrame:
    """Compute each non-empty bucket's default rate, mean PD, lift, and share of defaults in that bucket or higher."""
    bucket_stats = (
        score_buckets(scored, group_cols, q)
        .groupBy(*group_cols, "bucket")
        .agg(
            count("*").alias("row_count"),
            F.sum("y_true").alias("defaults"),
            avg("y_true").alias("default_rate"),
            avg("y_score").alias("mean_pd"),
        )
        .filter(col("bucket").isNotNull())
    )
    group_window = Window.partitionBy(*group_cols)
    total_defaults = F.sum("defaults").over(group_window)
    cumulative_defaults = F.sum("defaults").over(group_window.orderBy(desc("bucket")))
    return bucket_stats.withColumns(
        {
            "lift": try_divide(
                "default_rate", total_defaults / F.sum("row_count").over(group_window)
            ),
            "captured_share": try_divide(cumulative_defaults, total_defaults),
        }
    )
