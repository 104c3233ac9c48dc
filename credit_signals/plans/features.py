"""Jobs that validate and publish features, and build the corresponding training set and labels."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from credit_signals.functions.risk_rules import STANDARD_STRESS_RULE, StressRule
from credit_signals.operators.checks import (
    Check,
    enforce_checks,
    failed_checks,
    feature_checks,
)
from credit_signals.operators.features import (
    account_features,
    training_set,
    with_features,
)
from credit_signals.operators.labels import forward_default_labels
from credit_signals.periods import parse_date
from credit_signals.schemas import FEATURE_COLUMNS, PROCESS_DATE, require_columns
from credit_signals.sources.layers import overwrite_layer
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.small_tables import create_small_df
from credit_signals.sources.workspace import create_work_folder

_PUBLISH_LOG_SCHEMA = (
    "process_date date, published boolean, failed_check string, failed_column string, "
    "live_date date, live_rows long"
)


def filter_gold_by_date(gold: DataFrame, process_date: date) -> DataFrame:
    """Return the gold rows for ``process_date``."""
    require_columns(gold, [PROCESS_DATE], "dated gold")
    return gold.filter(col(PROCESS_DATE) == process_date)


def publish_if_valid(
    df: DataFrame, checks: Sequence[Check], table: PublishedFolder, label: str = ""
) -> None:
    """Publish ``df`` if all checks pass; otherwise raise ``QualityGateError`` and leave the live table unchanged."""
    table.publish(df, label, gate=lambda staged_df: enforce_checks(staged_df, checks))


def publish_features(
    gold: DataFrame, table: PublishedFolder, process_date: date
) -> DataFrame:
    """Compute, validate and publish the features for one date, and return the published table."""
    features = account_features(filter_gold_by_date(gold, process_date))
    publish_if_valid(features, feature_checks(), table, process_date.isoformat())
    return table.read()


def backfill_features(gold: DataFrame, table: PublishedFolder) -> DataFrame:
    """Publish features for every date in gold, oldest first, and return a log of the live version after each.

    Gold is scanned once to write features partitioned by date. All dates are validated in one pass, and each is
    published from its own partition. A date that fails validation is logged with its first failure and skipped.
    """
    computed_features = with_features(gold).select(PROCESS_DATE, *FEATURE_COLUMNS)
    features = overwrite_layer(
        computed_features,
        create_work_folder(gold.sparkSession, "features"),
        PROCESS_DATE,
        rebalance=False,
    )
    check_results = failed_checks(features, feature_checks(), [PROCESS_DATE]).collect()
    live_stats = _get_live_date_and_count(table)
    log_rows = []
    for process_date, failures in sorted(check_results):
        if not failures:
            table.publish(
                filter_gold_by_date(features, process_date).select(*FEATURE_COLUMNS),
                process_date.isoformat(),
            )
            live_stats = _get_live_date_and_count(table)
        first_failure = failures[0] if failures else (None, None)
        log_rows.append((process_date, not failures, *first_failure, *live_stats))
    return create_small_df(gold.sparkSession, log_rows, _PUBLISH_LOG_SCHEMA)


def _get_live_date_and_count(table: PublishedFolder) -> tuple[date | None, int]:
    return (
        (parse_date(table.label()), table.read().count())
        if table.exists()
        else (None, 0)
    )


def build_training_set(
    features: DataFrame, target: str, rule: StressRule = STANDARD_STRESS_RULE
) -> DataFrame:
    """Overwrite the training set with ``features`` and their stress flag, and return it."""
    return overwrite_layer(training_set(features, rule), target)


def build_labels(
    gold: DataFrame, notices: DataFrame, target: str, reported_before: datetime
) -> DataFrame:
    """Overwrite the forward default labels, partitioned by process date, and return them.

    Labels are stored separately from features because they keep changing for months as notices arrive.
    """
    return overwrite_layer(
        forward_default_labels(gold, notices, reported_before), target, PROCESS_DATE
    )
