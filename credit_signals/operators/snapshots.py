"""Incremental updates to stored account metrics for new dates, new snapshots and late-arriving events."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, pmod, struct, when

from credit_signals.distributed.skew import hash_repartition
from credit_signals.functions.columns import flag
from credit_signals.functions.event_time import event_date
from credit_signals.functions.money import money_sum, spend_per_txn
from credit_signals.functions.numeric import clamp, finite_or_null
from credit_signals.functions.risk_rules import STANDARD_STRESS_RULE, StressRule
from credit_signals.periods import WINDOW_DAYS, DateRange, start_of_day
from credit_signals.schemas import ACCOUNT_ID, PROCESS_DATE

TOTALS_INPUT_COLUMNS = (ACCOUNT_ID, "amount", "event_date", "ingested_at")
_CURRENT_PROFILE_COLUMNS = (PROCESS_DATE, "spend_30d", "txn_count_30d", "recency_days")


def get_latest_profiles(
    snapshots: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Return the latest profile per account from gold ``snapshots`` and an optional previous result, ``current``.

    Ties on date are broken by highest count, then highest spend, then lowest recency, with nulls last.
    This is a total order, so the result is unaffected by out-of-order or replayed batches.
    """
    profiles = (
        snapshots.filter(col(ACCOUNT_ID).isNotNull())
        .select(
            ACCOUNT_ID,
            *_CURRENT_PROFILE_COLUMNS,
            col(PROCESS_DATE).alias("first_process_date"),
        )
        .withColumn("spend_30d", finite_or_null("spend_30d"))
    )
    if current is not None:
        profiles = profiles.unionByName(current)
    negated_recency = -col("recency_days").cast("long")
    sort_key = struct(
        PROCESS_DATE, "txn_count_30d", "spend_30d", negated_recency, "recency_days"
    )
    return profiles.groupBy(ACCOUNT_ID).agg(
        *[F.max(sort_key)[name].alias(name) for name in _CURRENT_PROFILE_COLUMNS],
        F.min("first_process_date").alias("first_process_date"),
    )


def is_in_window_as_of(as_of: date, days: int = WINDOW_DAYS) -> Column:
    """Return a predicate for silver events in the trailing window that were ingested by the end of ``as_of``."""
    is_ingested = col("ingested_at") < start_of_day(as_of + timedelta(1))
    return DateRange.trailing(as_of, days).contains("event_date") & is_ingested


def compute_account_totals(
    silver: DataFrame, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute exact ``spend`` and ``txn_count`` per account in the window, as known at the end of ``as_of``."""
    window_events = silver.filter(is_in_window_as_of(as_of, days))
    return window_events.groupBy(ACCOUNT_ID).agg(
        F.sum("amount").alias("spend"), F.count("*").alias("txn_count")
    )


def totals_match_events(totals: DataFrame, events: DataFrame) -> bool:
    """Check that account ``totals`` reconcile with ``events``, using control totals to avoid a shuffle.

    One control total weights spend by a hash of the account ID, to detect amounts assigned to the wrong account.
    """
    signed_amounts = totals.union(events.select(ACCOUNT_ID, -col("amount"), lit(-1)))
    weighted_spend = col("spend") * (pmod(F.hash(ACCOUNT_ID), 997) + 1).cast(
        "decimal(3)"
    )
    return not any(
        signed_amounts.agg(
            F.sum("txn_count"), F.sum("spend"), F.sum(weighted_spend)
        ).first()
    )


def update_totals_incrementally(
    totals: DataFrame, silver: DataFrame, old_filter: Column, new_filter: Column
) -> DataFrame:
    """Update ``totals`` from ``old_filter`` to ``new_filter``, adding events that enter and subtracting those that leave."""
    sign = when(new_filter, 1).otherwise(-1)
    deltas = silver.filter(
        (old_filter & ~new_filter) | (new_filter & ~old_filter)
    ).select(ACCOUNT_ID, col("amount") * sign, sign)
    spend = F.sum("spend").cast(totals.schema["spend"].dataType)
    updated = (
        totals.union(deltas)
        .groupBy(ACCOUNT_ID)
        .agg(spend.alias("spend"), F.sum("txn_count").alias("txn_count"))
    )
    return updated.filter(col("txn_count") != 0)


def diff_account_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each account's ``change_type`` with its old and new totals, which are null where it is absent."""
    before = old.toDF(ACCOUNT_ID, "old_spend", "old_count")
    after = new.toDF(ACCOUNT_ID, "new_spend", "new_count")
    joined = before.join(after, ACCOUNT_ID, "full")
    is_unchanged = (col("old_spend") == col("new_spend")) & (
        col("old_count") == col("new_count")
    )
    change_type = (
        when(col("old_count").isNull(), "insert")
        .when(col("new_count").isNull(), "delete")
        .when(is_unchanged, "same")
        .otherwise("update")
    )
    changes = joined.select(
        ACCOUNT_ID, change_type.alias("change_type"), *joined.columns[1:]
    )
    return changes.withColumns(
        {name: col(name).cast("double") for name in ("old_spend", "new_spend")}
    )


def find_late_restatements(
    silver: DataFrame,
    dates: DateRange,
    days: int = WINDOW_DAYS,
    rule: StressRule = STANDARD_STRESS_RULE,
) -> DataFrame:
    """Find account metrics published on ``dates`` that need restating because of late-arriving events.

    Events are pre-aggregated by event date and ingestion date, so an account has at most one row per date
    pair in range. Those rows are exploded only over the period in which the account had late events outstanding.
    """
    ingestion_date = clamp(
        event_date("ingested_at"), col("event_date"), lit(dates.last + timedelta(1))
    )
    daily_totals = (
        silver.filter(dates.with_lookback(days).contains("event_date"))
        .groupBy(ACCOUNT_ID, "event_date", ingestion_date.alias("landed"))
        .agg(F.count("*").alias("txns"), F.sum("amount").alias("amount"))
    )
    is_late = col("landed") > col("event_date")
    account_window = Window.partitionBy(ACCOUNT_ID)
    outstanding_bounds = {
        "outstanding_from": F.min(when(is_late, col("event_date"))).over(
            account_window
        ),
        "outstanding_until": F.max(when(is_late, date_sub("landed", 1))).over(
            account_window
        ),
    }
    exploded = (
        hash_repartition(daily_totals, ACCOUNT_ID)
        .withColumns(outstanding_bounds)
        .filter(col("outstanding_until") >= dates.first)
        .withColumn(PROCESS_DATE, explode(dates.windows_holding("event_date", days)))
        .filter(
            col(PROCESS_DATE).between(col("outstanding_from"), col("outstanding_until"))
        )
    )

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        amount = when(condition, col("amount"))
        count = F.sum(col("txns") * flag(condition))
        return [
            count.alias(f"{prefix}_count"),
            money_sum(amount).alias(f"{prefix}_spend"),
            flag(rule.sparse(spend_per_txn(F.sum(amount), count), count)).alias(
                f"{prefix}_stress"
            ),
        ]

    comparison = exploded.groupBy(PROCESS_DATE, ACCOUNT_ID).agg(
        *build_aggregates("old", col("landed") <= col(PROCESS_DATE)),
        *build_aggregates("new", lit(True)),
    )
    return comparison.filter(col("new_count") > col("old_count"))
