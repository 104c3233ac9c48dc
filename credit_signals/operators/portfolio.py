"""Portfolio-level spend rollups and PD-weighted spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    last,
    trunc,
    when,
    zeroifnull,
)

from credit_signals.functions.columns import flag
from credit_signals.functions.event_time import event_month
from credit_signals.functions.money import money_sum
from credit_signals.functions.risk_rules import payment_channel
from credit_signals.operators.score_runs import deduplicate_account_scores
from credit_signals.schemas import ACCOUNT_ID


def rollup_portfolio_spend(silver_df: DataFrame) -> DataFrame:
    """Roll up spend by month, channel and weekday/weekend; subtotal rows hold ``ALL`` in the rolled-up columns."""
    dimensions = {
        "event_month": trunc("event_date", "month"),
        "channel": payment_channel("transaction_type"),
        "day_kind": when(col("is_weekend"), "weekend").otherwise("weekday"),
    }
    account_totals_df = (
        silver_df.withColumns(dimensions)
        .groupBy(*dimensions, ACCOUNT_ID)
        .agg(count("*").alias("txns"), F.sum("amount").alias("amount"))
    )
    rollup_df = account_totals_df.rollup(*dimensions).agg(
        F.sum("txns").alias("txn_count"),
        money_sum("amount").alias("spend"),
        count_distinct(ACCOUNT_ID).alias("account_count"),
    )
    return rollup_df.withColumn("event_month", event_month("event_month")).fillna(
        "ALL", list(dimensions)
    )


def compute_spend_at_risk(
    silver_df: DataFrame, scores_df: DataFrame, model_version: str = "champion"
) -> DataFrame:
    """Compute spend per event date, weighted by each account's latest PD on or before that date.

    The as-of join unions spend and scores, then forward-fills the score within each account.
    Both are first aggregated to one row per account and date, so window size does not depend on transaction volume.
    """
    daily_spend_df = silver_df.groupBy(ACCOUNT_ID, "event_date").agg(
        count("*").alias("txns"), F.sum("amount").alias("amount")
    )
    daily_scores_df = deduplicate_account_scores(
        scores_df.filter(col("model_version") == model_version)
    ).select(ACCOUNT_ID, col("score_date").alias("event_date"), "y_score")
    as_of_window = (
        Window.partitionBy(ACCOUNT_ID)
        .orderBy("event_date", asc_nulls_last("y_score"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline_df = daily_spend_df.unionByName(daily_scores_df, allowMissingColumns=True)
    scored_df = timeline_df.withColumn(
        "known_score", last("y_score", ignorenulls=True).over(as_of_window)
    )
    is_unscored = col("known_score").isNull()
    return (
        scored_df.filter(col("txns").isNotNull())
        .groupBy("event_date")
        .agg(
            F.sum("txns").alias("txn_count"),
            money_sum("amount").alias("spend"),
            F.sum(col("txns") * flag(is_unscored)).alias("unscored_count"),
            money_sum(when(is_unscored, col("amount"))).alias("unscored_spend"),
            zeroifnull(F.sum(col("amount") * col("known_score"))).alias(
                "pd_weighted_spend"
            ),
        )
    )
