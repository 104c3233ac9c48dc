"""Monitoring queries for scoring runs from external models."""

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators import (
    bootstrap,
    buckets,
    calibration,
    discrimination,
    score_runs,
)
from credit_signals.queries.tables import Tables
from credit_signals.schemas import ACCOUNT_ID, SCORE_RUN_KEY


def order_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts in each run by descending risk."""
    return score_runs.rank_by_risk(Tables(spark, data_dir).scores())


def riskiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 riskiest accounts in each run, with their previous score."""
    return score_runs.get_riskiest_accounts(Tables(spark, data_dir).scores())


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid score to a decile bucket within its run."""
    scores = score_runs.filter_valid_scores(Tables(spark, data_dir).scores())
    return buckets.score_buckets(
        scores.select(*SCORE_RUN_KEY, ACCOUNT_ID, "y_score"), SCORE_RUN_KEY
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each model's score distribution between runs."""
    return score_runs.compute_score_stability(Tables(spark, data_dir).scores())


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk grade migration between runs."""
    return score_runs.compute_score_migration(Tables(spark, data_dir).scores())


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discrimination and rank agreement for the champion and challenger on accounts scored by both."""
    return discrimination.champion_challenger(Tables(spark, data_dir).outcomes())


def cumulative_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return discrimination.cumulative_class_shares(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and its standard error for each run."""
    return discrimination.roc_auc(Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact KS statistic for each run, and the score at which it occurs."""
    return discrimination.ks_statistic(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% bootstrap confidence intervals for each run's ROC AUC and KS statistic."""
    return bootstrap.bootstrap_metric_intervals(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )


def bucket_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate, lift and captured defaults per decile for each run."""
    return buckets.bucket_gains_table(Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY)


def calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults for each run."""
    return calibration.calibration_metrics(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intercept and slope that recalibrate each run to its observed defaults."""
    return calibration.recalibrate_scores(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )


def monotone_pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run's scores to monotonically non-decreasing observed default rates."""
    return calibration.monotone_pd_calibration(
        Tables(spark, data_dir).outcomes(), SCORE_RUN_KEY
    )
