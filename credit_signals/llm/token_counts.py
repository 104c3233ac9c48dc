"""Exact token statistics for a corpus, computed from a single histogram of document token lengths.

A corpus of ``T`` tokens has at most ``sqrt(2 T) + 1`` distinct lengths, so the histogram is small. Its suffix sums are
enough to compute totals, quantiles and truncation at any context limit without another pass over the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, when

from credit_signals.distributed.running import running_totals
from credit_signals.sources.workspace import materialize


def length_histogram(lengths_df: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer. ``quantile`` is the fraction
    of documents of this length or shorter, and ``truncated_tokens`` is the token total after truncating every document
    to this length. ``total_docs`` and ``total_tokens`` are the same in every row. Every input row is counted, with a
    null length treated as 0. An empty input returns no rows.
    """
    length = coalesce(col(length_col).cast("long"), lit(0))
    doc_counts = materialize(
        lengths_df.groupBy(length.alias("n_tokens")).agg(count("*").alias("docs"))
    )
    token_counts = doc_counts.withColumn("tokens", col("n_tokens") * col("docs"))
    shorter_docs = col("total_docs") - col("running_docs")
    shorter_tokens = col("total_tokens") - col("running_tokens")
    return running_totals(
        token_counts, [], [desc("n_tokens")], ["docs", "tokens"]
    ).select(
        "n_tokens",
        col("docs").alias("n_docs"),
        col("running_docs").alias("docs_at_least"),
        col("running_tokens").alias("tokens_at_least"),
        ((shorter_docs + col("docs")) / col("total_docs")).alias("quantile"),
        (shorter_tokens + col("n_tokens") * col("running_docs")).alias(
            "truncated_tokens"
        ),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` after truncating to each distinct ``context_limit``."""
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    is_truncated = col("n_tokens") > col("context_limit")
    over_limit_df = exploded_df.groupBy("context_limit", "total_tokens").agg(
        F.max(when(is_truncated, col("docs_at_least")).otherwise(0)).alias("docs_cut"),
        F.max(when(is_truncated, col("tokens_at_least")).otherwise(0)).alias(
            "their_tokens"
        ),
    )
    tokens_lost = col("their_tokens") - col("docs_cut") * col("context_limit")
    tokens_kept = col("total_tokens") - tokens_lost
    return over_limit_df.select(
        "context_limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each distinct probability ``share``, return the smallest ``n_tokens`` whose empirical CDF reaches it."""
    exact_probabilities = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    exploded_df = histogram.withColumn("share", explode(exact_probabilities))
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates_df = exploded_df.filter(
        cumulative_docs >= col("share") * col("total_docs")
    )
    return candidates_df.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
