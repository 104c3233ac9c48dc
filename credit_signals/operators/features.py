"""Derive model features and the behavioural stress flag from gold."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, when

from credit_signals.functions import signals
from credit_signals.functions.money import spend_per_txn
from credit_signals.functions.numeric import finite_or_null, is_finite
from credit_signals.functions.risk_rules import (
    INACTIVE_AFTER_DAYS,
    STANDARD_STRESS_RULE,
    StressRule,
    inactivity_flag,
)
from credit_signals.operators.profiles import trailing_window
from credit_signals.periods import WINDOW_DAYS
from credit_signals.schemas import (
    ACCOUNT_ID,
    FEATURE_COLUMNS,
    GOLD_COLUMNS,
    GOLD_SIGNALS,
    INACTIVE_FLAG,
    STRESS_FLAG,
    require_columns,
)

LOG_SIGNALS = tuple(f"log_{name}" for name in GOLD_SIGNALS)


def with_features(
    gold: DataFrame, inactive_after_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Add the derived features to gold rows; non-finite spend becomes null."""
    require_columns(
        gold, [ACCOUNT_ID, "spend_30d", "txn_count_30d", "recency_days"], "gold"
    )
    return gold.withColumns(
        {
            "spend_30d": finite_or_null("spend_30d"),
            "spend_per_txn_30d": spend_per_txn("spend_30d", "txn_count_30d"),
            INACTIVE_FLAG: inactivity_flag("recency_days", inactive_after_days),
        }
    )


def account_features(
    gold: DataFrame, inactive_after_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Build the feature layer: the account ID and its four features, one row per gold row."""
    require_columns(gold, GOLD_COLUMNS, "gold")
    return with_features(gold, inactive_after_days).select(*FEATURE_COLUMNS)


def features_from_silver(
    silver: DataFrame,
    as_of: date,
    days: int = WINDOW_DAYS,
    inactive_after_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Compute each account's features and ``recency_days`` directly from clean silver, without building gold."""
    txn_count = signals.account_txn_count()
    recency = signals.account_recency(lit(as_of))
    return (
        trailing_window(silver, as_of, days)
        .groupBy(ACCOUNT_ID)
        .agg(
            signals.account_spend().alias("spend_30d"),
            txn_count.alias("txn_count_30d"),
            spend_per_txn(F.sum("amount"), txn_count).alias("spend_per_txn_30d"),
            recency.alias("recency_days"),
            inactivity_flag(recency, inactive_after_days).alias(INACTIVE_FLAG),
        )
    )


def with_stress_flag(
    features: DataFrame, rule: StressRule = STANDARD_STRESS_RULE
) -> DataFrame:
    """Add ``behavioral_stress_flag``. It is an input to the model, never its target."""
    required_cols = ("spend_per_txn_30d", "txn_count_30d", INACTIVE_FLAG)
    require_columns(features, required_cols, "the feature table")
    return features.withColumn(STRESS_FLAG, rule.flag(*required_cols))


def training_set(
    features: DataFrame, rule: StressRule = STANDARD_STRESS_RULE
) -> DataFrame:
    """Select the feature layer's columns and add the stress flag."""
    require_columns(features, FEATURE_COLUMNS, "the feature table")
    return with_stress_flag(features.select(*FEATURE_COLUMNS), rule)


def with_log_signals(gold: DataFrame) -> DataFrame:
    """Add ``LOG_SIGNALS``: ln(1 + x) of each gold signal, treating null, negative or non-finite x as 0."""
    require_columns(gold, GOLD_COLUMNS, "gold")
    return gold.withColumns(
        {
            log_name: when((col(name) > 0) & is_finite(name), log1p(name)).otherwise(
                0.0
            )
            for name, log_name in zip(GOLD_SIGNALS, LOG_SIGNALS, strict=True)
        }
    )
