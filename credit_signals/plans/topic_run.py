"""End-to-end daily pipeline from topic messages to an evaluated PD model, with quality gates between layers."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from credit_signals.errors import (
    CreditSignalsError,
    NotReadyError,
    SingleClassError,
    QualityGateError,
)
from credit_signals.operators.checks import feature_checks
from credit_signals.operators.features import account_features, training_set
from credit_signals.operators.labels import proxy_outcome
from credit_signals.operators.layer_checks import (
    FEATURE_CONTRACT,
    TRAINING_CONTRACT,
    contract_checks,
)
from credit_signals.operators.model_validation import require_plausible_model
from credit_signals.operators.profiles import trailing_window
from credit_signals.operators.sampling import filter_trainable_rows, stratified_split
from credit_signals.periods import DateRange, parse_date, start_of_day
from credit_signals.plans.bronze import ingest_new_messages
from credit_signals.plans.daily_run import fit_and_evaluate
from credit_signals.plans.features import filter_gold_by_date, publish_if_valid
from credit_signals.plans.gold import publish_gold, require_gold_ready
from credit_signals.plans.modelling import count_rows_by_class, require_both_classes
from credit_signals.plans.progress import RunAttempt
from credit_signals.plans.silver import build_silver, merge_into_silver
from credit_signals.schemas import (
    BRONZE_SCHEMA,
    INTERCEPT,
    LABEL,
    PROCESS_DATE,
    SILVER_SCHEMA,
    STRESS_FLAG,
)
from credit_signals.sources.files import Location
from credit_signals.sources.layers import read_layer, overwrite_layer
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.small_tables import objects_to_df

USABLE_MARKER = "_USABLE"

_SILVER_MARKER = "silver_through_"
_RESULT_SCHEMA = (
    "process_date date, status string, bronze_rows long, silver_rows long, gold_rows long, spend decimal(38,2), "
    "stressed long, defaults long, intercept double, stress_weight double, auc double, ks double"
)


@dataclass
class TopicRunResult:
    """Result of one date's pipeline run. For stages not reached, counts are 0 and model metrics are None."""

    process_date: date
    failure: CreditSignalsError | None = None
    bronze_rows: int = 0
    silver_rows: int = 0
    gold_rows: int = 0
    spend: Decimal = Decimal(0)
    stressed: int = 0
    defaults: int = 0
    intercept: float | None = None
    stress_weight: float | None = None
    auc: float | None = None
    ks: float | None = None

    @property
    def status(self) -> str:
        """One of ``done``, ``not_ready``, ``gate_failed``, ``one_class`` or ``implausible``."""
        return "done" if self.failure is None else self.failure.status


def run_topic_to_metrics(
    messages: DataFrame, lake: str, process_date: date
) -> TopicRunResult:
    """Ingest messages received through ``process_date`` and run that date's pipeline, stopping if a gate fails.

    ``bronze`` and ``silver`` under ``lake`` are append-only. ``gold``, ``features`` and ``training_set`` each get a
    partition for the date; the training set uses proxy labels. ``models/<date>`` holds the sample, coefficients,
    holdout set, metrics and status, plus ``USABLE_MARKER`` if the status is ``done``. An interrupted run resumes
    from its checkpoint; a rerun first unpublishes the date's features, training set and model.
    """
    return _TopicRun(messages, lake, process_date).run()


def topic_results_to_df(
    spark: SparkSession, results: Iterable[TopicRunResult]
) -> DataFrame:
    """Return a DataFrame with one row per run result."""
    return objects_to_df(spark, results, _RESULT_SCHEMA)


class _TopicRun:
    """One run attempt. Each stage reads the previous stage's persisted output and records metrics in ``outcome``."""

    def __init__(self, messages: DataFrame, lake: str, day: date) -> None:
        self.spark = messages.sparkSession
        self.messages = messages
        self.lake = lake
        self.day = day
        self.run_time = start_of_day(day + timedelta(1))
        self.features = PublishedFolder(
            self.spark, f"{lake}/features/{PROCESS_DATE}={day}"
        )
        self.training = PublishedFolder(
            self.spark, f"{lake}/training_set/{PROCESS_DATE}={day}"
        )
        self.model_folder = f"{lake}/models/{day}"
        self.attempt = RunAttempt(self.spark, f"{lake}/_progress", day.isoformat())
        self.outcome = TopicRunResult(day)

    def run(self) -> TopicRunResult:
        with self.attempt:
            self.attempt.once("retire", self._retire_outputs)
            try:
                silver = self._update_silver(self._land())
                self._build_training_set(self._build_gold(silver))
                self._train()
            except (NotReadyError, QualityGateError, SingleClassError) as error:
                self.outcome.failure = error
            overwrite_layer(
                topic_results_to_df(self.spark, [self.outcome]),
                f"{self.model_folder}/status",
            )
            if self.outcome.failure is None:
                Location(self.spark, f"{self.model_folder}/{USABLE_MARKER}").touch()
        return self.outcome

    def _retire_outputs(self) -> None:
        for output in (
            PublishedFolder(self.spark, self.model_folder),
            self.training,
            self.features,
        ):
            output.retire()

    def _land(self) -> DataFrame:
        path = f"{self.lake}/bronze"
        received_messages = self.messages.filter(col("broker_time") < self.run_time)
        self.attempt.once(
            "bronze",
            lambda: ingest_new_messages(received_messages, path, self.run_time),
        )
        bronze = read_layer(self.spark, path, BRONZE_SCHEMA)
        self.outcome.bronze_rows = bronze.count()
        return bronze

    def _update_silver(self, bronze: DataFrame) -> DataFrame:
        """Build silver in full on the first run. Afterwards, merge rows ingested by this run or since the last one."""
        path = f"{self.lake}/silver"
        checkpoint_dir = Location(self.spark, f"{self.lake}/_progress")

        def build_or_merge() -> None:
            if silver_markers := checkpoint_dir.names(f"{_SILVER_MARKER}*"):
                last_run_time = start_of_day(
                    parse_date(silver_markers[-1].removeprefix(_SILVER_MARKER))
                    + timedelta(1)
                )
                ingested_at = col("ingested_at")
                merge_into_silver(
                    bronze.filter(
                        (ingested_at > last_run_time) | (ingested_at == self.run_time)
                    ),
                    path,
                )
            else:
                build_silver(bronze, path)
            (checkpoint_dir / f"{_SILVER_MARKER}{self.day}").touch()

        self.attempt.once("silver", build_or_merge)
        silver = read_layer(self.spark, path, SILVER_SCHEMA)
        self.outcome.silver_rows = silver.count()
        return silver

    def _build_gold(self, silver: DataFrame) -> DataFrame:
        self.attempt.once(
            "gold", lambda: publish_gold(silver, f"{self.lake}/gold", self.day)
        )
        gold = filter_gold_by_date(
            read_layer(self.spark, f"{self.lake}/gold"), self.day
        )
        require_gold_ready(gold, DateRange(self.day, self.day))
        self.outcome.gold_rows = gold.count()
        self.outcome.spend = (
            trailing_window(silver, self.day).agg(F.sum("amount")).first()[0]
        )
        return gold

    def _build_training_set(self, gold: DataFrame) -> None:
        features = account_features(gold)
        feature_gate_checks = [
            *contract_checks(features, FEATURE_CONTRACT),
            *feature_checks(),
        ]
        self.attempt.once(
            "features",
            lambda: publish_if_valid(features, feature_gate_checks, self.features),
        )
        labelled = proxy_outcome(training_set(self.features.read()))
        training_checks = contract_checks(labelled, TRAINING_CONTRACT)
        self.attempt.once(
            "training_set",
            lambda: publish_if_valid(labelled, training_checks, self.training),
        )

    def _train(self) -> None:
        result = self.outcome
        training_df = self.training.read()
        sample_path = f"{self.model_folder}/sample"
        result.stressed, result.defaults = training_df.agg(
            F.sum(STRESS_FLAG), F.sum(LABEL)
        ).first()
        self.attempt.once(
            "sample",
            lambda: overwrite_layer(
                stratified_split(filter_trainable_rows(training_df)), sample_path
            ),
        )
        sample = read_layer(self.spark, sample_path)
        require_both_classes(count_rows_by_class(sample))
        result.auc, result.ks = fit_and_evaluate(
            sample, self.model_folder, self.day, self.attempt
        )
        coefficients = read_layer(self.spark, f"{self.model_folder}/coefficients")
        weights = dict(coefficients.select("feature", "coefficient").collect())
        result.intercept, result.stress_weight = (
            weights[INTERCEPT],
            weights[STRESS_FLAG],
        )
        weights_to_check = {
            INTERCEPT: result.intercept,
            STRESS_FLAG: result.stress_weight,
        }
        require_plausible_model(weights_to_check, {"auc": result.auc, "ks": result.ks})
