"""Queries for account-level and portfolio-level spending behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators import behaviour, point_in_time, portfolio
from credit_signals.operators.behaviour import LONG_WINDOW_DAYS
from credit_signals.operators.profiles import high_value_flag
from credit_signals.periods import DateRange
from credit_signals.queries.tables import AS_OF, Tables
from credit_signals.schemas import TRANSACTION_COLUMNS


def high_value_transactions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return transactions in the gold window, flagging those of at least twice the account's mean amount."""
    return high_value_flag(
        Tables(spark, data_dir).stored_silver(
            TRANSACTION_COLUMNS, DateRange.trailing(as_of)
        )
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's 30-day features as of just before the transaction."""
    return point_in_time.add_point_in_time_features(
        Tables(spark, data_dir).stored_silver(TRANSACTION_COLUMNS)
    )


def dormancy_stress_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute features and stress flags over a 90-day window, so that dormant accounts are included."""
    return behaviour.dormancy_stress_flags(
        _read_long_window(spark, data_dir, as_of), as_of
    )


def multi_window_profiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate each account's activity over 7-, 30- and 90-day windows."""
    return behaviour.multi_window_profiles(
        _read_long_window(spark, data_dir, as_of), as_of
    )


def inactivity_spells(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find periods of inactivity longer than 30 days within the last 90 days."""
    return behaviour.inactivity_spells(_read_long_window(spark, data_dir, as_of), as_of)


def spending_mix(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Break down each account's 30-day spend by channel and weekend, and find its peak hour."""
    return behaviour.spending_mix(
        Tables(spark, data_dir).silver(DateRange.trailing(as_of)), as_of
    )


def merchant_concentration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the merchant concentration of each account's 30-day spend."""
    return behaviour.merchant_concentration(
        Tables(spark, data_dir).silver(DateRange.trailing(as_of)), as_of
    )


def portfolio_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up portfolio totals by month, channel and day type, with subtotals."""
    return portfolio.rollup_portfolio_spend(Tables(spark, data_dir).silver())


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend weighted by the champion model's PD as of that day."""
    tables = Tables(spark, data_dir)
    return portfolio.compute_spend_at_risk(tables.silver(), tables.scores())


def _read_long_window(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return Tables(spark, data_dir).silver(DateRange.trailing(as_of, LONG_WINDOW_DAYS))
