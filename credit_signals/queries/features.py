"""Queries for features, labels and univariate feature analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.errors import QualityGateError
from credit_signals.operators import feature_analysis, features, labels
from credit_signals.periods import start_of_day
from credit_signals.plans.features import (
    build_labels,
    build_training_set,
    backfill_features,
    publish_features,
)
from credit_signals.plans.promotion import promote_layers, promotions_to_df
from credit_signals.queries.tables import LAST_SNAPSHOT_DATE, Tables
from credit_signals.schemas import ACCOUNT_ID, STRESS_FLAG
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.workspace import create_work_folder

LABEL_CUTOFF_DATE = date(2025, 3, 1)


def account_features(
    spark: SparkSession, data_dir: str, process_date: date = LAST_SNAPSHOT_DATE
) -> DataFrame:
    """Publish one date's features to a new table and return them. The result is empty if the quality gate fails."""
    gold = Tables(spark, data_dir).gold()
    try:
        return publish_features(gold, _create_feature_table(spark), process_date)
    except QualityGateError:
        return features.account_features(gold).limit(0)


def publish_if_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish each date's features to a single live table, and report its state after each attempt."""
    return backfill_features(
        Tables(spark, data_dir).gold(), _create_feature_table(spark)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from the development sample's features and the behavioural stress flag."""
    return build_training_set(
        Tables(spark, data_dir).labelled(), create_work_folder(spark, "training-set")
    )


def proxy_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic proxy default label for each account."""
    stress_flags = Tables(spark, data_dir).flagged().select(ACCOUNT_ID, STRESS_FLAG)
    return labels.proxy_outcome(stress_flags, label="proxy_default_flag")


def forward_default_labels(
    spark: SparkSession, data_dir: str, cut_on: date = LABEL_CUTOFF_DATE
) -> DataFrame:
    """Build 6- and 12-month default labels for each snapshot from the notices reported before ``cut_on``."""
    tables = Tables(spark, data_dir)
    return build_labels(
        tables.gold(),
        tables.notices(),
        create_work_folder(spark, "labels"),
        start_of_day(cut_on),
    )


def enforce_layer_contracts(
    spark: SparkSession, data_dir: str, cut_on: date = LABEL_CUTOFF_DATE
) -> DataFrame:
    """Promote each date through the gold, feature and training layers, and report any data contract violations."""
    tables = Tables(spark, data_dir)
    lake_path = create_work_folder(spark, "lake")
    return promotions_to_df(
        spark,
        promote_layers(
            tables.gold(), tables.notices(), lake_path, start_of_day(cut_on)
        ),
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weight of evidence (WoE) per bin and its information value (IV)."""
    return feature_analysis.feature_information_value(
        Tables(spark, data_dir).labelled()
    )


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the first cohort."""
    return feature_analysis.feature_stability(Tables(spark, data_dir).labelled())


def _create_feature_table(spark: SparkSession) -> PublishedFolder:
    return PublishedFolder(spark, f"{create_work_folder(spark, 'lake')}/features")
