"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive.

Distinct counts use theta sketches, which are exact for small sets and insensitive to row order and
duplicates. They can therefore read valid events directly, without a deduplication shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from credit_signals.functions.columns import flag, nested_literal
from credit_signals.functions.event_time import event_month
from credit_signals.functions.risk_rules import payment_channel
from credit_signals.operators.discrimination import area_under_curve, max_cdf_gap
from credit_signals.operators.profiles import trailing_window
from credit_signals.periods import WINDOW_DAYS, DateRange
from credit_signals.schemas import ACCOUNT_ID, PROCESS_DATE

# A sketch of 2^k entries has a relative standard error of 2^(-k/2): 1.6% and 0.8%.
ACCOUNT_SKETCH_BITS = 12
PORTFOLIO_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000


def approx_merchant_diversity(
    events: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate the number of distinct merchants per account in the trailing window."""
    sketch = theta_sketch_agg(_merchant_hash(), ACCOUNT_SKETCH_BITS)
    window_events = trailing_window(events, as_of, days)
    return window_events.groupBy(ACCOUNT_ID).agg(
        theta_sketch_estimate(sketch).alias("merchant_estimate")
    )


def approx_rolling_active_accounts(
    events: DataFrame, dates: DateRange, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct account and merchant counts in the trailing window of each date in ``dates``.

    Events are scanned once to build daily sketches, which are then unioned for each window.
    """
    sketch_keys = {
        "account_estimate": col(ACCOUNT_ID),
        "merchant_estimate": _merchant_hash(),
    }
    daily_sketches = (
        events.filter(dates.with_lookback(days).contains("event_date"))
        .groupBy("event_date")
        .agg(
            *[
                theta_sketch_agg(key, PORTFOLIO_SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ]
        )
    )
    unions = {
        name: theta_union_agg(name, PORTFOLIO_SKETCH_BITS) for name in sketch_keys
    }
    window_estimates = (
        daily_sketches.withColumn(
            PROCESS_DATE, explode(dates.windows_holding("event_date", days))
        )
        .groupBy(PROCESS_DATE)
        .agg(
            *[
                theta_sketch_estimate(union).alias(name)
                for name, union in unions.items()
            ]
        )
    )
    date_spine = events.sparkSession.range(0, 1, 1, 1).select(
        explode(dates.as_array()).alias(PROCESS_DATE)
    )
    return date_spine.join(window_estimates, PROCESS_DATE, "left").fillna(0)


def _merchant_hash() -> Column:
    """Hash non-null merchant IDs, because sketches ignore empty strings."""
    return when(col("merchant_id").isNotNull(), xxhash64("merchant_id"))


def approx_amount_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate transaction amount percentiles by month and payment channel."""
    amounts = silver.select(
        trunc("event_date", "month").alias("event_month"),
        payment_channel("transaction_type").alias("channel"),
        col("amount").cast("double"),
    )
    estimates = _approx_quantiles_by_group(
        amounts, ["event_month", "channel"], "amount", percentiles, out_of=100
    )
    renames = {"step": "pct", "row_count": "txn_count", "estimate": "amount_estimate"}
    return estimates.withColumn(
        "event_month", event_month("event_month")
    ).withColumnsRenamed(renames)


def approx_score_deciles(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the nine decile boundaries of ``y_score`` for each group."""
    estimates = _approx_quantiles_by_group(
        scored, group_cols, "y_score", range(1, 10), out_of=10
    )
    return estimates.withColumnsRenamed({"step": "decile", "estimate": "edge_estimate"})


def _approx_quantiles_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    steps: Sequence[int],
    out_of: int,
) -> DataFrame:
    estimates = percentile_approx(
        value_col, [step / out_of for step in steps], QUANTILE_ACCURACY
    )
    summary = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), estimates.alias("estimates")
    )
    step_estimates = explode(map_from_arrays(lit(list(steps)), "estimates")).alias(
        "step", "estimate"
    )
    return summary.select(*group_cols, "row_count", step_estimates).select(
        *group_cols, "step", "row_count", "estimate"
    )


def approx_auc_ks(
    scored: DataFrame, group_cols: Sequence[str], num_quantiles: int = 1_000
) -> DataFrame:
    """Estimate ROC AUC and KS in one pass, without sorting the scores.

    Each class is approximated by ``num_quantiles`` evenly spaced quantiles, with a CDF error of at most
    ``0.5 / num_quantiles + 1 / QUANTILE_ACCURACY``. The error in either metric is at most twice that.
    """
    quantile_grid = nested_literal(
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)],
        "array<double>",
    )
    class_quantiles = scored.groupBy(*group_cols, "y_true").agg(
        count("*").alias("class_rows"),
        percentile_approx("y_score", quantile_grid, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    is_default = col("y_true") == 1
    curve = (
        class_quantiles.withColumn("y_score", explode("quantiles"))
        .groupBy(*group_cols, "y_score")
        .agg(
            count_if(is_default).alias("defaults"),
            count_if(~is_default).alias("non_defaults"),
            F.max(col("class_rows") * flag(is_default)).alias("default_rows"),
            F.max(col("class_rows") * flag(~is_default)).alias("non_default_rows"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    for name in ("defaults", "non_defaults"):
        running_total = F.sum(name).over(group_window.orderBy(desc("y_score")))
        curve = curve.withColumns(
            {
                f"running_{name}": running_total,
                f"total_{name}": F.sum(name).over(group_window),
            }
        )
    return curve.groupBy(*group_cols).agg(
        F.max("default_rows").alias("defaults"),
        F.max("non_default_rows").alias("non_defaults"),
        area_under_curve().alias("auc_estimate"),
        max_cdf_gap().alias("ks_estimate"),
    )
