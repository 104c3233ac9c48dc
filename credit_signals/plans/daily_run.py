"""The daily PD pipeline for one process date: readiness check, features, stress flags, training and evaluation."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from credit_signals.errors import (
    CreditSignalsError,
    NotReadyError,
    SingleClassError,
    QualityGateError,
)
from credit_signals.operators.checks import enforce_checks, feature_checks
from credit_signals.operators.features import account_features
from credit_signals.operators.labels import label_accounts
from credit_signals.operators.logistic import fit_pd_model
from credit_signals.operators.sampling import (
    TRAIN,
    filter_trainable_rows,
    stratified_split,
    drop_ambiguous_accounts,
)
from credit_signals.operators.scoring import score_pd
from credit_signals.periods import DateRange
from credit_signals.plans.features import build_training_set, filter_gold_by_date
from credit_signals.plans.modelling import (
    count_rows_by_class,
    judge_holdout,
    require_both_classes,
    save_model,
)
from credit_signals.plans.progress import RunAttempt
from credit_signals.schemas import ACCOUNT_ID, MODEL_INPUTS, STRESS_FLAG
from credit_signals.sources.layers import read_layer, overwrite_layer
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.small_tables import objects_to_df
from credit_signals.sources.workspace import materialize

_RESULT_SCHEMA = (
    "process_date date, status string, gold_rows long, stressed long, modelled long, defaults long, "
    "auc double, ks double"
)


@dataclass
class DailyRunResult:
    """Status and metrics of one date's pipeline run. Metrics are None for stages that were not reached."""

    process_date: date
    failure: CreditSignalsError | None = None
    gold_rows: int | None = None
    stressed: int | None = None
    modelled: int | None = None
    defaults: int | None = None
    auc: float | None = None
    ks: float | None = None

    @property
    def status(self) -> str:
        """The run status: ``done``, ``not_ready``, ``gate_failed`` or ``one_class``."""
        return "done" if self.failure is None else self.failure.status


def run_daily_chain(
    gold: DataFrame, notices: DataFrame, target: str, process_date: date
) -> DailyRunResult:
    """Run the pipeline for one date of gold, stopping at the first failed stage.

    Output goes to a per-date directory under ``target``, so dates are isolated and can run concurrently.
    Each stage reads the previous stage's output, and an interrupted run resumes at the first incomplete
    stage. A rerun first moves the date's existing directory aside, so outputs from different attempts
    never mix. ``status`` is written last.
    """
    spark = gold.sparkSession
    output_dir = f"{target}/{process_date}"
    result = DailyRunResult(process_date)
    with RunAttempt(
        spark, f"{target}/_progress/{process_date}", process_date.isoformat()
    ) as attempt:
        attempt.once("retire", PublishedFolder(spark, output_dir).retire)
        try:
            training = _prepare_training_data(
                filter_gold_by_date(gold, process_date), output_dir, attempt, result
            )
            _run_training_stage(training, notices, output_dir, attempt, result)
        except (NotReadyError, QualityGateError, SingleClassError) as error:
            result.failure = error
        overwrite_layer(daily_results_to_df(spark, [result]), f"{output_dir}/status")
    return result


def run_daily_pipelines(
    gold: DataFrame,
    notices: DataFrame,
    target: str,
    dates: DateRange,
    max_workers: int = 4,
) -> list[DailyRunResult]:
    """Run the pipeline for each date, up to ``max_workers`` concurrently so that small stages share the cluster."""
    wrap_thread_target = inheritable_thread_target(gold.sparkSession)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(wrap_thread_target(run_daily_chain), gold, notices, target, day)
            for day in dates
        ]
        return [future.result() for future in futures]


def daily_results_to_df(
    spark: SparkSession, results: Iterable[DailyRunResult]
) -> DataFrame:
    """Convert run results to a DataFrame with one row per result."""
    return objects_to_df(spark, results, _RESULT_SCHEMA)


def fit_and_evaluate(
    sample: DataFrame, output_dir: str, process_date: date, attempt: RunAttempt
) -> tuple[float, float]:
    """Fit on a stored split, write the coefficients, scored holdout and metrics, and return ROC AUC and KS."""
    spark = sample.sparkSession

    def train() -> None:
        save_model(
            spark,
            fit_pd_model(sample.filter(col("split") == TRAIN)),
            process_date.isoformat(),
            output_dir,
        )

    def evaluate() -> None:
        judge_holdout(
            score_pd(sample, read_layer(spark, f"{output_dir}/coefficients")),
            output_dir,
        )

    attempt.once("training", train)
    attempt.once("evaluation", evaluate)
    return tuple(read_layer(spark, f"{output_dir}/metrics").select("auc", "ks").first())


def _prepare_training_data(
    gold: DataFrame, output_dir: str, attempt: RunAttempt, result: DailyRunResult
) -> DataFrame:
    """Check readiness, then write the date's features and training set."""
    spark = gold.sparkSession
    features_path = f"{output_dir}/features"
    training_path = f"{output_dir}/training_set"

    result.gold_rows = gold.count()
    if not result.gold_rows:
        raise NotReadyError(f"gold has no rows for {result.process_date}")

    def write_features() -> None:
        features = account_features(gold)
        enforce_checks(features, feature_checks())
        overwrite_layer(features, features_path)

    attempt.once("features", write_features)
    attempt.once(
        "training_set",
        lambda: build_training_set(read_layer(spark, features_path), training_path),
    )
    training = read_layer(spark, training_path)
    result.stressed = training.filter(col(STRESS_FLAG) == 1).count()
    return training


def _run_training_stage(
    training: DataFrame,
    notices: DataFrame,
    output_dir: str,
    attempt: RunAttempt,
    result: DailyRunResult,
) -> None:
    """Label and split the training set, then write the coefficients, scored holdout and metrics."""
    spark = training.sparkSession
    process_date = result.process_date

    def write_sample() -> None:
        accounts = drop_ambiguous_accounts(training.select(ACCOUNT_ID, *MODEL_INPUTS))
        labelled = materialize(
            filter_trainable_rows(label_accounts(accounts, notices, process_date))
        )
        overwrite_layer(stratified_split(labelled), f"{output_dir}/sample")

    attempt.once("sample", write_sample)
    sample = read_layer(spark, f"{output_dir}/sample")
    class_counts = count_rows_by_class(sample)
    result.modelled = sum(class_counts.values())
    result.defaults = sum(count * label for (_, label), count in class_counts.items())
    require_both_classes(class_counts)
    result.auc, result.ks = fit_and_evaluate(sample, output_dir, process_date, attempt)
