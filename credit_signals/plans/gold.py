"""Jobs that build gold from silver and maintain its derived tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from credit_signals.errors import NotReadyError
from credit_signals.operators.checks import enforce_checks
from credit_signals.operators.layer_checks import (
    GOLD_CONTRACT,
    check_date_ready,
    contract_checks,
)
from credit_signals.operators.lineage import compute_gold_lineage
from credit_signals.operators.profiles import account_risk_profile, rolling_profiles
from credit_signals.operators.snapshots import (
    compute_account_totals,
    is_in_window_as_of,
    get_latest_profiles,
    update_totals_incrementally,
    diff_account_totals,
    totals_match_events,
)
from credit_signals.operators.stress import daily_stress, stress_periods
from credit_signals.periods import WINDOW_DAYS, DateRange, parse_date
from credit_signals.schemas import ACCOUNT_ID, PROCESS_DATE, require_columns
from credit_signals.sources.layers import (
    read_layer,
    overwrite_date_partitions,
    overwrite_layer,
)
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.versioned import VersionedTable
from credit_signals.sources.workspace import materialized

# Number of dates per backfill batch. Limits the size of each write and the work lost on failure.
BACKFILL_DATES = 31

# The daily stress flags are read only for late-arriving dates, so their versions are rarely worth compacting.
_MAX_FLAG_VERSIONS = 366


def build_gold(
    silver: DataFrame, target: str, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Overwrite all of gold with the account profiles for ``as_of``, stored with that date, and return them."""
    profiles = account_risk_profile(silver, as_of, days)
    return overwrite_layer(profiles.withColumn(PROCESS_DATE, lit(as_of)), target).drop(
        PROCESS_DATE
    )


def publish_gold(
    silver: DataFrame, target: str, as_of: date, days: int = WINDOW_DAYS
) -> None:
    """Overwrite one gold date partition if it satisfies the gold contract; otherwise raise ``QualityGateError``."""
    profiles = account_risk_profile(silver, as_of, days)
    partition = PublishedFolder(silver.sparkSession, f"{target}/{PROCESS_DATE}={as_of}")
    partition.publish(
        profiles,
        gate=lambda staged_df: enforce_checks(
            staged_df, contract_checks(staged_df, GOLD_CONTRACT)
        ),
    )


def publish_lineage(
    bronze: DataFrame, messages: DataFrame, target: str, as_of: date
) -> DataFrame:
    """Overwrite and return the gold lineage partition for ``as_of``, leaving other dates unchanged."""
    lineage = compute_gold_lineage(bronze, messages, as_of)
    return PublishedFolder(bronze.sparkSession, f"{target}/as_of={as_of}").publish(
        lineage
    )


def backfill_gold(
    silver: DataFrame, target: str, dates: DateRange, days: int = WINDOW_DAYS
) -> DataFrame:
    """Overwrite only the gold partitions for ``dates``, and return their rows."""
    for chunk in dates.chunks(BACKFILL_DATES):
        profiles = rolling_profiles(silver, chunk, days)
        overwrite_date_partitions(profiles, target, PROCESS_DATE, chunk)
    return read_layer(silver.sparkSession, target, profiles.schema).filter(
        dates.contains(PROCESS_DATE)
    )


def require_gold_ready(gold: DataFrame, dates: DateRange) -> None:
    """Raise ``NotReadyError`` listing the missing dates unless gold has rows for all of ``dates``."""
    require_columns(gold, [PROCESS_DATE], "dated gold")
    readiness = check_date_ready(gold.filter(dates.contains(PROCESS_DATE)), dates)
    if missing := readiness.filter(~col("ready")).collect():
        raise NotReadyError(
            "gold has no rows for "
            + ", ".join(str(row[PROCESS_DATE]) for row in missing)
        )


def start_totals(
    silver: DataFrame, table: VersionedTable, as_of: date, days: int = WINDOW_DAYS
) -> None:
    """Fully rebuild the stored account totals as of the end of ``as_of``."""
    table.publish(
        compute_account_totals(silver, as_of, days),
        _build_totals_label(silver, as_of, days),
    )


def refresh_totals(
    silver: DataFrame, table: VersionedTable, as_of: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Incrementally update stored totals to ``as_of`` using the same ``days``, and return the changes per account.

    The as-of date and ingestion high-water mark are committed with the rows, so a day is never applied twice
    and events that reach silver after a run are picked up by the next one. Totals are fully rebuilt if they
    no longer reconcile with silver, because it was corrected or loaded out of order.
    """
    stored_totals = table.read()
    label = _build_totals_label(silver, as_of, days)
    stored_as_of, _, high_water_mark = table.label().partition("_")
    is_counted = is_in_window_as_of(parse_date(stored_as_of), days) & (
        unix_micros("ingested_at") <= int(high_water_mark or 0)
    )
    if not totals_match_events(stored_totals, silver.filter(is_counted)):
        table.publish(compute_account_totals(silver, as_of, days), label)
    elif label != table.label():
        table.publish(
            update_totals_incrementally(
                stored_totals, silver, is_counted, is_in_window_as_of(as_of, days)
            ),
            label,
        )
    return diff_account_totals(stored_totals, table.read())


def upsert_current_profiles(snapshots: DataFrame, table: VersionedTable) -> None:
    """Upsert gold snapshots into the table of latest account profiles, creating it if needed."""
    table.publish(
        get_latest_profiles(snapshots, table.read() if table.exists() else None)
    )


def merge_stress_history(snapshots: DataFrame, table: VersionedTable) -> None:
    """Merge gold snapshots for any dates, in any order, into the stress period table, creating it if needed.

    Dates after the last merged date affect only open periods. A late or corrected date can split or merge closed
    periods, so it triggers a rebuild from the daily flags stored under the table's directory.
    """
    flags_table = VersionedTable(table.spark, f"{table.path}/flags")
    if table.exists() and not flags_table.exists():
        raise NotReadyError(
            f"{table.path} has no daily flags; build the history anew in another folder"
        )
    with materialized(daily_stress(snapshots)) as flags:
        flags_table.upsert(flags, [ACCOUNT_ID, PROCESS_DATE], _MAX_FLAG_VERSIONS)
        date_str = col(PROCESS_DATE).cast("string")
        min_date, max_date = flags.agg(F.min(date_str), F.max(date_str)).first()
        if not table.exists():
            table.publish(stress_periods(flags), max_date or "", part_by="valid_to")
        elif min_date and min_date > table.label():
            open_periods = table.read().filter(col("valid_to").isNull())
            table.replace_parts(
                stress_periods(flags, open_periods), max_date, part_by="valid_to"
            )
        elif min_date:
            latest_date = max(max_date, table.label())
            table.publish(
                stress_periods(flags_table.read().filter(date_str <= latest_date)),
                latest_date,
                part_by="valid_to",
            )


def _build_totals_label(silver: DataFrame, as_of: date, days: int) -> str:
    """Build a version label from ``as_of`` and the ingestion high-water mark of its events, in microseconds."""
    high_water_mark = (
        silver.filter(is_in_window_as_of(as_of, days))
        .agg(F.max(unix_micros("ingested_at")))
        .first()[0]
    )
    return f"{as_of}_{high_water_mark or 0}"
