"""Account behaviour features that supplement the gold signals. All functions take cleaned silver transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from credit_signals.functions import signals
from credit_signals.functions.money import money_sum
from credit_signals.functions.risk_rules import (
    CHANNELS,
    INACTIVE_AFTER_DAYS,
    OTHER_CHANNEL,
    STANDARD_STRESS_RULE,
    StressRule,
    payment_channel,
)
from credit_signals.operators.features import features_from_silver
from credit_signals.operators.profiles import trailing_window
from credit_signals.periods import WINDOW_DAYS
from credit_signals.schemas import ACCOUNT_ID, INACTIVE_FLAG, STRESS_FLAG

LONG_WINDOW_DAYS = 90
COMPARED_WINDOWS = (7, WINDOW_DAYS, LONG_WINDOW_DAYS)


def dormancy_stress_flags(
    silver: DataFrame,
    as_of: date,
    days: int = LONG_WINDOW_DAYS,
    rule: StressRule = STANDARD_STRESS_RULE,
) -> DataFrame:
    """Compute features, the stress flag and its reason over a window long enough to include dormant accounts.

    An account with no transactions for over 30 days has no row in the 30-day gold table, so the rule's
    inactivity condition can only trigger over a longer window.
    """
    features = features_from_silver(silver, as_of, days).withColumnsRenamed(
        {
            "spend_30d": "spend",
            "txn_count_30d": "txn_count",
            "spend_per_txn_30d": "spend_per_txn",
            INACTIVE_FLAG: "inactive_flag",
        }
    )
    is_inactive = rule.inactive("spend_per_txn", "inactive_flag")
    is_sparse = rule.sparse("spend_per_txn", "txn_count")
    reason = (
        when(is_inactive & is_sparse, "both")
        .when(is_inactive, "inactive")
        .when(is_sparse, "sparse")
        .otherwise("none")
    )
    return features.withColumns(
        {
            "stress_reason": reason,
            STRESS_FLAG: rule.flag("spend_per_txn", "txn_count", "inactive_flag"),
        }
    )


def multi_window_profiles(
    silver: DataFrame, as_of: date, windows: Sequence[int] = COMPARED_WINDOWS
) -> DataFrame:
    """Return one row of metrics per account and window length, including windows with no transactions.

    ``spend_pace`` is the window's average daily spend divided by that of the longest window. A value above 1
    means spending is accelerating.
    """
    max_window_days = max(windows)
    window_days = explode(lit(list(windows))).alias("window_days")
    metrics = struct(
        signals.account_spend().alias("spend"),
        signals.account_txn_count().alias("txn_count"),
        signals.merchant_diversity().alias("merchant_diversity"),
        signals.spend_volatility().alias("spend_volatility"),
    )
    active_windows_df = (
        trailing_window(silver, as_of, max_window_days)
        .select(ACCOUNT_ID, "amount", "merchant_id", "event_date", window_days)
        .filter(datediff(lit(as_of), "event_date") <= col("window_days"))
        .groupBy(ACCOUNT_ID, "window_days")
        .agg(metrics.alias("figures"))
    )
    metrics_by_window = map_from_entries(
        collect_list(struct("window_days", "figures"))
    ).alias("by_length")
    all_windows_df = (
        active_windows_df.groupBy(ACCOUNT_ID)
        .agg(metrics_by_window)
        .select(ACCOUNT_ID, "by_length", window_days)
    )

    window_metrics = try_element_at("by_length", col("window_days"))
    baseline_daily_spend = col("by_length")[max_window_days]["spend"] / (
        max_window_days + 1
    )
    return (
        all_windows_df.withColumn("own", window_metrics)
        .select(
            ACCOUNT_ID,
            "window_days",
            "own.*",
            (
                window_metrics["spend"]
                / (col("window_days") + 1)
                / baseline_daily_spend
            ).alias("spend_pace"),
        )
        .fillna(0, ["spend", "txn_count", "merchant_diversity", "spend_pace"])
    )


def spending_mix(silver: DataFrame, as_of: date, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute each account's payment-channel and weekend spend shares, and its peak hour (earliest on ties)."""

    def spend_share(condition: Column) -> Column:
        return money_sum(when(condition, col("amount"))) / signals.account_spend()

    # Fixed counters keep this a hash aggregation; ``mode`` would make Spark sort the rows.
    hourly_counts = array(*[count_if(col("event_hour") == hour) for hour in range(24)])
    return (
        trailing_window(silver, as_of, days)
        .withColumn("channel", payment_channel("transaction_type"))
        .groupBy(ACCOUNT_ID)
        .agg(
            signals.account_spend().alias("spend_30d"),
            *[
                spend_share(col("channel") == channel).alias(f"{channel.lower()}_share")
                for channel in (*CHANNELS, OTHER_CHANNEL)
            ],
            spend_share(col("is_weekend")).alias("weekend_share"),
            (array_position(hourly_counts, array_max(hourly_counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
        )
    )


def merchant_concentration(
    silver: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each account's top merchant and Herfindahl index (the sum of squared merchant spend shares).

    Rows with a null merchant are excluded. Ties for top merchant go to the lowest ID in code point order.
    """
    merchant_spend_df = (
        trailing_window(silver, as_of, days)
        .filter(col("merchant_id").isNotNull())
        .groupBy(ACCOUNT_ID, "merchant_id")
        .agg(F.sum("amount").alias("spend"))
    )
    spend = col("spend").cast("double")
    total_spend = money_sum("spend")
    return merchant_spend_df.groupBy(ACCOUNT_ID).agg(
        count("*").alias("merchant_count"),
        F.min(struct(-col("spend"), "merchant_id"))["merchant_id"].alias(
            "top_merchant_id"
        ),
        (F.max(spend) / total_spend).alias("top_share"),
        (F.sum(spend * spend) / (total_spend * total_spend)).alias("concentration"),
    )


def inactivity_spells(
    silver: DataFrame,
    as_of: date,
    days: int = LONG_WINDOW_DAYS,
    gap_threshold_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Find activity gaps longer than ``gap_threshold_days``, with the date and spend at which activity resumed.

    A gap still open at ``as_of`` has a null ``resumed_date``. Transactions are pre-aggregated, so the window
    function processes one row per account and date.
    """
    daily_spend_df = (
        trailing_window(silver, as_of, days)
        .groupBy(ACCOUNT_ID, "event_date")
        .agg(signals.account_spend().alias("spend"))
    )
    account_window = Window.partitionBy(ACCOUNT_ID).orderBy("event_date")
    next_active_date = lead("event_date").over(account_window)
    return daily_spend_df.select(
        ACCOUNT_ID,
        col("event_date").alias("last_active_date"),
        next_active_date.alias("resumed_date"),
        datediff(coalesce(next_active_date, lit(as_of)), "event_date").alias(
            "gap_days"
        ),
        lead("spend").over(account_window).alias("resumed_spend"),
    ).filter(col("gap_days") > gap_threshold_days)
