"""Single-pass approximate queries for frequent monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators import sketches
from credit_signals.operators.cleaning import valid_events_for_dates
from credit_signals.operators.score_runs import filter_valid_scores
from credit_signals.periods import WINDOW_DAYS, DateRange
from credit_signals.queries.tables import AS_OF, Tables
from credit_signals.schemas import SCORE_RUN_KEY

FULL_WINDOW_DATES = DateRange(date(2024, 1, 31), date(2024, 4, 7))


def approx_merchant_diversity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each account's distinct merchant count in the gold window."""
    events = valid_events_for_dates(
        Tables(spark, data_dir).bronze(), DateRange.trailing(as_of)
    )
    return sketches.approx_merchant_diversity(events, as_of)


def approx_rolling_active_accounts(
    spark: SparkSession, data_dir: str, dates: DateRange = FULL_WINDOW_DATES
) -> DataFrame:
    """Estimate the number of active accounts and merchants in the gold window for each date in ``dates``."""
    events = valid_events_for_dates(
        Tables(spark, data_dir).bronze(), dates.with_lookback(WINDOW_DAYS)
    )
    return sketches.approx_rolling_active_accounts(events, dates)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per month and channel."""
    return sketches.approx_amount_quantiles(Tables(spark, data_dir).silver())


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score decile boundaries for each scoring run."""
    return sketches.approx_score_deciles(
        filter_valid_scores(Tables(spark, data_dir).scores()), SCORE_RUN_KEY
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC and KS statistic for each scoring run."""
    return sketches.approx_auc_ks(Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY)
