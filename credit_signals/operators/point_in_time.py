"""Point-in-time features computed from an account's history before each transaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from credit_signals.distributed.running import running_totals
from credit_signals.distributed.skew import isolate_hot_keys
from credit_signals.functions.columns import flag
from credit_signals.functions.event_time import MICROS_PER_DAY
from credit_signals.functions.risk_rules import is_high_value
from credit_signals.periods import WINDOW_DAYS
from credit_signals.schemas import ACCOUNT_ID, TRANSACTION_COLUMNS, require_columns

_HISTORY_COLUMNS = ("prior_count", "prior_spend", "previous")


def add_point_in_time_features(
    silver_df: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Add the count, spend and latest timestamp of the account's prior transactions to each transaction.

    The lookback window runs from exactly ``days`` times 24 hours before the transaction up to, but excluding,
    its own timestamp, so neither simultaneous nor later events can leak in. Pass a materialized silver table.
    """
    require_columns(silver_df, TRANSACTION_COLUMNS, "silver")
    lookback_micros = days * MICROS_PER_DAY

    def add_history(txns_df: DataFrame, hot: bool) -> DataFrame:
        history_df = (
            _history_by_sweep(txns_df, lookback_micros)
            if hot
            else _history_by_window(txns_df, lookback_micros)
        )
        return history_df.select(*TRANSACTION_COLUMNS, *_HISTORY_COLUMNS)

    timestamped_df = silver_df.select(
        *TRANSACTION_COLUMNS, unix_micros("event_timestamp").alias("at")
    )
    return isolate_hot_keys(timestamped_df, ACCOUNT_ID, add_history).select(
        *TRANSACTION_COLUMNS,
        "prior_count",
        col("prior_spend").cast("double"),
        when(col("prior_count") > 0, timestamp_micros("previous")).alias(
            "previous_timestamp"
        ),
        flag(is_high_value("amount", "prior_spend", "prior_count")).alias(
            "is_high_value_txn"
        ),
    )


def _history_by_window(txns_df: DataFrame, lookback_micros: int) -> DataFrame:
    """Compute lookback totals as the total of all prior rows minus the total of the expired rows.

    Both window frames only grow, so each row is added once; Spark would recompute a sliding frame for every row.
    """
    account_window = Window.partitionBy(ACCOUNT_ID).orderBy("at")
    prior_window = account_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = account_window.rangeBetween(
        Window.unboundedPreceding, -lookback_micros - 1
    )

    def lookback_total(agg_expr: Column) -> Column:
        return zeroifnull(agg_expr.over(prior_window)) - zeroifnull(
            agg_expr.over(expired_window)
        )

    return txns_df.withColumns(
        {
            "prior_count": lookback_total(F.count("*")),
            "prior_spend": lookback_total(F.sum("amount")),
            "previous": F.max("at").over(prior_window),
        }
    )


def _history_by_sweep(txns_df: DataFrame, lookback_micros: int) -> DataFrame:
    """Compute lookback totals as a running sum of deltas, which can be distributed across many tasks.

    Each timestamp's totals are added just after that timestamp and subtracted again ``lookback_micros`` later.
    """
    totals_df = txns_df.groupBy(ACCOUNT_ID, "at").agg(
        F.count("*").alias("count"), F.sum("amount").alias("spend")
    )
    event_micros = col("at")
    count = col("count")
    spend = col("spend")
    deltas = array(
        struct(event_micros, count, spend, event_micros.alias("entered")),
        struct(
            (event_micros + lookback_micros).alias("at"),
            (-count).alias("count"),
            (-spend).alias("spend"),
            lit(None).cast("long").alias("entered"),
        ),
    )
    timeline_df = txns_df.unionByName(
        totals_df.select(ACCOUNT_ID, inline(deltas)), allowMissingColumns=True
    )
    is_delta = count.isNotNull()
    order_cols = ["at", is_delta, "transaction_id", "amount"]
    running_df = running_totals(
        timeline_df, [ACCOUNT_ID], order_cols, ["count", "spend"], latest=["entered"]
    )
    return running_df.filter(~is_delta).withColumns(
        {
            "prior_count": zeroifnull("running_count"),
            "prior_spend": zeroifnull("running_spend"),
            "previous": col("latest_entered"),
        }
    )
