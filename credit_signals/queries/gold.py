"""Queries for gold account profiles: full builds, backfills and incremental updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from credit_signals.operators.cleaning import clean_transactions, prefilter_by_dates
from credit_signals.operators.profiles import (
    PROFILE_INPUTS,
    positive_amounts,
    trailing_window,
)
from credit_signals.operators.snapshots import (
    TOTALS_INPUT_COLUMNS,
    find_late_restatements,
)
from credit_signals.periods import WINDOW_DAYS, DateRange
from credit_signals.plans import gold
from credit_signals.queries.tables import (
    AS_OF,
    LAST_MESSAGE_DATE,
    REPORTING_MONTH,
    Tables,
)
from credit_signals.schemas import PROCESS_DATE
from credit_signals.sources.versioned import VersionedTable
from credit_signals.sources.workspace import materialize, create_work_folder

INITIAL_LOAD_DATES = DateRange(date(2023, 12, 1), date(2023, 12, 28))


def account_risk_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gold from cleaned silver, with eight 30-day signals per account."""
    silver = Tables(spark, data_dir).stored_silver(
        PROFILE_INPUTS, DateRange.trailing(as_of)
    )
    return gold.build_gold(silver, create_work_folder(spark, "gold"), as_of)


def account_risk_profile_as_landed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build gold from unfiltered silver, including replayed duplicates and rows with missing IDs."""
    bronze = prefilter_by_dates(
        Tables(spark, data_dir).bronze(), DateRange.trailing(as_of)
    )
    silver = clean_transactions(bronze, strict=False).select(*PROFILE_INPUTS)
    window_df = materialize(positive_amounts(trailing_window(silver, as_of)))
    return gold.build_gold(window_df, create_work_folder(spark, "gold"), as_of)


def rolling_profiles(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORTING_MONTH
) -> DataFrame:
    """Backfill a gold snapshot for each date in ``dates``."""
    silver = Tables(spark, data_dir).stored_silver(
        PROFILE_INPUTS, dates.with_lookback(WINDOW_DAYS)
    )
    return gold.backfill_gold(silver, create_work_folder(spark, "gold"), dates)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Initialize account totals for the day before ``as_of``, refresh them incrementally, and return the changes."""
    input_dates = DateRange.trailing(as_of).with_lookback(1)
    silver = Tables(spark, data_dir).stored_silver(TOTALS_INPUT_COLUMNS, input_dates)
    totals_table = VersionedTable(spark, create_work_folder(spark, "totals"))
    gold.start_totals(silver, totals_table, as_of - timedelta(1))
    return gold.refresh_totals(silver, totals_table, as_of)


def gold_late_restatement(
    spark: SparkSession, data_dir: str, dates: DateRange = REPORTING_MONTH
) -> DataFrame:
    """Find the metrics and stress flags published on ``dates`` that need restating due to late-arriving events."""
    return find_late_restatements(
        Tables(spark, data_dir).silver(dates.with_lookback(WINDOW_DAYS)), dates
    )


def gold_current_upsert(
    spark: SparkSession, data_dir: str, first_load: DateRange = INITIAL_LOAD_DATES
) -> DataFrame:
    """Upsert ``first_load``, then later dates, then earlier ones, and return each account's latest profile."""
    snapshots = Tables(spark, data_dir).gold()
    process_date = col(PROCESS_DATE)
    current_table = VersionedTable(spark, create_work_folder(spark, "current"))
    for batch_filter in (
        first_load.contains(PROCESS_DATE),
        process_date > first_load.last,
        process_date < first_load.first,
    ):
        gold.upsert_current_profiles(snapshots.filter(batch_filter), current_table)
    return current_table.read()


def gold_lineage(
    spark: SparkSession, data_dir: str, as_of: date = LAST_MESSAGE_DATE
) -> DataFrame:
    """Trace each account's 30-day spend and stress flag to their source events, bronze loads and topic messages."""
    tables = Tables(spark, data_dir)
    return gold.publish_lineage(
        tables.bronze(), tables.messages(), create_work_folder(spark, "lineage"), as_of
    )
