"""Data, model and score quality reports. Failed checks are reported as rows, never raised."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators import (
    feature_analysis,
    layer_checks,
    model_validation,
    score_runs,
)
from credit_signals.operators.checks import feature_checks, pd_checks, run_checks
from credit_signals.operators.features import with_features
from credit_signals.periods import DateRange
from credit_signals.queries.tables import Tables
from credit_signals.schemas import PROCESS_DATE, SCORE_RUN_KEY

YEAR_END_DATES = DateRange(date(2023, 12, 1), date(2024, 1, 1))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all feature quality checks for each process date."""
    return run_checks(
        with_features(Tables(spark, data_dir).gold()), feature_checks(), [PROCESS_DATE]
    )


def check_date_ready(
    spark: SparkSession, data_dir: str, dates: DateRange = YEAR_END_DATES
) -> DataFrame:
    """Check that gold data is available for each date in ``dates``."""
    return layer_checks.check_date_ready(Tables(spark, data_dir).gold(), dates)


def check_layer_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the gold table and the development sample against their data contracts."""
    tables = Tables(spark, data_dir)
    gold_report = layer_checks.check_layer_contract(
        tables.gold(), layer_checks.GOLD_CONTRACT
    )
    return gold_report.unionByName(
        layer_checks.check_layer_contract(
            tables.labelled(), layer_checks.TRAINING_CONTRACT
        )
    )


def check_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cohort's default rate is plausible."""
    return layer_checks.check_default_rate(Tables(spark, data_dir).labelled())


def check_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage: any single feature that predicts default suspiciously well."""
    return feature_analysis.check_feature_leakage(Tables(spark, data_dir).flagged())


def validate_pd_outputs(
    spark: SparkSession, data_dir: str, pd_columns: Sequence[str] = ("y_score", "pd")
) -> DataFrame:
    """Run the output checks per scoring run, for each PD column name that downstream consumers expect."""
    scores = Tables(spark, data_dir).scores()
    checks = [check for name in pd_columns for check in pd_checks(scores, name)]
    return run_checks(scores, checks, SCORE_RUN_KEY).select(
        *SCORE_RUN_KEY, "column_name", "check_name", "violations", "passed"
    )


def check_pd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's scores vary and have a plausible mean."""
    return score_runs.check_pd_distribution(Tables(spark, data_dir).scores())


def check_risk_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored model scores stressed accounts as riskier than unstressed ones."""
    tables = Tables(spark, data_dir)
    return model_validation.check_risk_ordering(tables.flagged(), tables.coefficients())


def check_model_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored model has the expected coefficient signs and plausible discriminatory power."""
    tables = Tables(spark, data_dir)
    return model_validation.check_model_sanity(tables.flagged(), tables.coefficients())
