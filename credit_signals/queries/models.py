"""Queries for training, validating and scoring with PD models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from credit_signals.operators import model_validation, sampling, scoring
from credit_signals.operators.labels import proxy_outcome
from credit_signals.operators.logistic import fit_pd_model
from credit_signals.periods import DateRange
from credit_signals.plans import modelling
from credit_signals.plans.daily_run import daily_results_to_df, run_daily_pipelines
from credit_signals.plans.release import release_scores
from credit_signals.plans.topic_run import run_topic_to_metrics, topic_results_to_df
from credit_signals.queries.tables import (
    AS_OF,
    LAST_MESSAGE_DATE,
    LAST_SNAPSHOT_DATE,
    Tables,
)
from credit_signals.schemas import ACCOUNT_ID, LABEL
from credit_signals.sources.layers import append_layer
from credit_signals.sources.workspace import create_work_folder

DAILY_RUN_DATES = DateRange(date(2023, 12, 25), date(2023, 12, 28))
TOPIC_RUN_DATES = DateRange(date(2024, 4, 28), LAST_MESSAGE_DATE)
LAST_TRAINING_COHORT = date(2021, 8, 31)


def pd_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline model's coefficients, and its ROC AUC and KS statistic on a 30% holdout set."""
    return modelling.pd_model_report(
        Tables(spark, data_dir).flagged(),
        create_work_folder(spark, "model"),
        strict=False,
    )


def proxy_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``pd_model_report`` with proxy labels, as used for portfolios without observed defaults."""
    labelled = proxy_outcome(Tables(spark, data_dir).flagged())
    return modelling.pd_model_report(
        labelled, create_work_folder(spark, "model"), strict=False
    )


def daily_pd_run(
    spark: SparkSession, data_dir: str, dates: DateRange = DAILY_RUN_DATES
) -> DataFrame:
    """Run the daily pipeline for each date in ``dates`` and report the status of each run."""
    tables = Tables(spark, data_dir)
    results = run_daily_pipelines(
        tables.gold(), tables.notices(), create_work_folder(spark, "daily"), dates
    )
    return daily_results_to_df(spark, results)


def topic_to_metrics_run(
    spark: SparkSession, data_dir: str, dates: DateRange = TOPIC_RUN_DATES
) -> DataFrame:
    """Run the end-to-end pipeline for each date in ``dates`` in order, on a lake seeded with a copy of bronze."""
    tables = Tables(spark, data_dir)
    lake_path = create_work_folder(spark, "lake")
    append_layer(tables.bronze(), f"{lake_path}/bronze")
    return topic_results_to_df(
        spark,
        [run_topic_to_metrics(tables.messages(), lake_path, day) for day in dates],
    )


def gated_score_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid date with every stored model, and report the release status or rejection reason for each."""
    tables = Tables(spark, data_dir)
    releases = release_scores(
        tables.gold(),
        tables.coefficients(),
        tables.flagged(),
        create_work_folder(spark, "release"),
    )
    return releases.drop("outcomes")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable account's assignment in the stratified 70/30 train/test split."""
    return sampling.stratified_split(
        sampling.filter_trainable_rows(Tables(spark, data_dir).flagged()).select(
            ACCOUNT_ID, LABEL
        )
    )


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all trainable accounts, save the model, and return its coefficients with standard errors."""
    model = fit_pd_model(
        sampling.filter_trainable_rows(Tables(spark, data_dir).flagged())
    )
    return modelling.save_model(
        spark, model, "baseline", create_work_folder(spark, "model")
    ).drop("model_version")


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients from leave-one-cohort-out refits."""
    return model_validation.coefficient_stability(Tables(spark, data_dir).flagged())


def cross_validated_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model with five-fold stratified cross-validation."""
    return model_validation.cross_validated_pd(Tables(spark, data_dir).flagged())


def out_of_time_validation(
    spark: SparkSession, data_dir: str, train_through: date = LAST_TRAINING_COHORT
) -> DataFrame:
    """Train the baseline model on cohorts through ``train_through`` and evaluate it on each later cohort."""
    return model_validation.out_of_time_validation(
        Tables(spark, data_dir).flagged(), train_through
    )


def pd_from_transactions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train a PD model and score every active, performing account, using only bronze and the default notices."""
    tables = Tables(spark, data_dir)
    silver = tables.silver(DateRange.trailing(as_of))
    return modelling.pd_from_transactions(
        silver, tables.notices(), as_of, create_work_folder(spark, "model")
    )


def full_signal_challenger(
    spark: SparkSession, data_dir: str, process_date: date = LAST_SNAPSHOT_DATE
) -> DataFrame:
    """Train a challenger model on all eight gold signals and return its scores."""
    tables = Tables(spark, data_dir)
    target = create_work_folder(spark, "model")
    return modelling.train_full_signal_challenger(
        tables.gold(), tables.notices(), process_date, target
    )


def nonlinear_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the baseline model's features and return its holdout scores."""
    return modelling.train_nonlinear_challenger(
        Tables(spark, data_dir).flagged(), create_work_folder(spark, "model")
    )


def score_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PD with every stored model."""
    tables = Tables(spark, data_dir)
    return modelling.publish_scores(
        tables.flagged(),
        tables.coefficients(),
        f"{create_work_folder(spark, 'lake')}/scores",
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason codes per account and stored model: the two features that increase risk the most."""
    tables = Tables(spark, data_dir)
    return scoring.compute_reason_codes(tables.flagged(), tables.coefficients())
