"""Jobs that train, evaluate and apply PD models.

A model directory contains ``coefficients`` (or ``forest``) and, if available, the scored ``holdout`` and its ``metrics``.
"""

import math
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

from credit_signals.errors import SingleClassError
from credit_signals.functions.numeric import clamp
from credit_signals.operators.checks import enforce_checks, pd_checks
from credit_signals.operators.discrimination import discrimination_metrics
from credit_signals.operators.features import (
    LOG_SIGNALS,
    features_from_silver,
    with_stress_flag,
    with_log_signals,
)
from credit_signals.operators.forest import fit_forest, score_with_forest
from credit_signals.operators.labels import label_performing_accounts
from credit_signals.operators.logistic import PdModel, fit_pd_model, fit_pd_models
from credit_signals.operators.sampling import (
    TEST,
    TRAIN,
    has_finite_inputs,
    filter_trainable_rows,
    stratified_split,
    drop_ambiguous_accounts,
)
from credit_signals.operators.scoring import coefficient_table, score_pd
from credit_signals.plans.features import filter_gold_by_date
from credit_signals.schemas import ACCOUNT_ID, LABEL, MODEL_INPUTS, STRESS_FLAG
from credit_signals.sources.layers import read_layer, overwrite_layer
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.small_tables import create_small_df
from credit_signals.sources.workspace import materialize

ALL_ROWS = "all"

# Minimum PD, so that no active account is reported as risk-free.
PD_FLOOR = 0.000001


def create_holdout_split(
    labelled: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Create a stratified 70/30 split of the trainable rows, materialized because fitting reads it repeatedly."""
    return materialize(
        stratified_split(
            filter_trainable_rows(labelled, feature_cols).select(
                ACCOUNT_ID, *feature_cols, LABEL
            )
        )
    )


def count_rows_by_class(split_df: DataFrame) -> dict[tuple[str, int], int]:
    """Return row counts keyed by ``(split, label)``, omitting combinations with no rows."""
    return {
        (split_name, label): count
        for split_name, label, count in split_df.groupBy("split", LABEL)
        .count()
        .collect()
    }


def require_both_classes(class_counts: dict[tuple[str, int], int]) -> None:
    """Raise ``SingleClassError`` unless both the train and test sets contain defaults and non-defaults."""
    for split_name, (label, class_name) in product(
        (TRAIN, TEST), enumerate(("non-defaults", "defaults"))
    ):
        if (split_name, label) not in class_counts:
            raise SingleClassError(
                f"a PD model needs both classes, but the {split_name} side has no {class_name}"
            )


def save_model(
    spark: SparkSession, model: PdModel, model_version: str, model_dir: str
) -> DataFrame:
    """Write the model's coefficients to ``model_dir`` for scoring, and return the stored table."""
    return overwrite_layer(
        coefficient_table(spark, model, model_version), f"{model_dir}/coefficients"
    )


def write_holdout(scored: DataFrame, model_dir: str) -> DataFrame:
    """Write the scored test set with the label as ``y_true``, and return the stored table."""
    holdout = scored.filter(col("split") == TEST).select(
        ACCOUNT_ID, "split", col(LABEL).alias("y_true"), "y_score"
    )
    return overwrite_layer(holdout, f"{model_dir}/holdout")


def judge_holdout(scored: DataFrame, model_dir: str) -> DataFrame:
    """Write the scored test set and its metrics, and return the metrics: one row, or none if nothing was scored."""
    holdout = write_holdout(scored, model_dir).dropna(subset=["y_score"])
    return overwrite_layer(
        discrimination_metrics(holdout, ["split"]), f"{model_dir}/metrics"
    )


def pd_model_report(labelled: DataFrame, target: str, strict: bool = True) -> DataFrame:
    """Train the baseline model on ``all`` rows for interpretation and on the ``train`` set for evaluation.

    Each fit is saved to a model directory of that name under ``target``. Returns ``(fit, term, value)`` rows.
    If only one class is present, raises ``SingleClassError`` when ``strict`` and reports nulls otherwise.
    """
    spark = labelled.sparkSession
    split_df = create_holdout_split(labelled)
    if strict:
        require_both_classes(count_rows_by_class(split_df))
    models = _fit_full_and_train_models(split_df)
    report_rows = []
    for name, model in models.items():
        save_model(spark, model, name, f"{target}/{name}")
        report_rows.append((name, "rows", float(model.rows)))
        report_rows += [
            (name, term, model.coefficients.get(term)) for term in model.terms
        ]
    metrics = judge_holdout(
        split_df.withColumn("y_score", models[TRAIN].probability()), f"{target}/{TRAIN}"
    ).first()
    report_rows += [
        (TRAIN, name, metrics[name] if metrics else None) for name in ("auc", "ks")
    ]
    return create_small_df(spark, report_rows, "fit string, term string, value double")


def _fit_full_and_train_models(split_df: DataFrame) -> dict[str, PdModel]:
    """Fit the ``all`` and ``train`` models in shared passes over the data. Either may have no rows."""
    fit_name = col("fit")
    fit_rows = split_df.withColumn("fit", explode(lit([ALL_ROWS, TRAIN]))).filter(
        (fit_name == ALL_ROWS) | (fit_name == col("split"))
    )
    models = dict(fit_pd_models(fit_rows, ["fit"]))
    return {
        name: models.get((name,), PdModel(MODEL_INPUTS, rows=0, defaults=0))
        for name in (ALL_ROWS, TRAIN)
    }


def train_full_signal_challenger(
    gold: DataFrame, notices: DataFrame, process_date: date, target: str
) -> DataFrame:
    """Train on all eight log-transformed gold signals for one date, and return the train and test scores."""
    accounts = drop_ambiguous_accounts(
        with_log_signals(filter_gold_by_date(gold, process_date)).select(
            ACCOUNT_ID, *LOG_SIGNALS
        )
    )
    split_df = create_holdout_split(
        materialize(label_performing_accounts(accounts, notices, process_date)),
        LOG_SIGNALS,
    )
    model = fit_pd_model(split_df.filter(col("split") == TRAIN), LOG_SIGNALS)
    save_model(gold.sparkSession, model, "full_signal", target)
    scored = split_df.select(
        ACCOUNT_ID, "split", LABEL, model.probability().alias("y_score")
    )
    judge_holdout(scored, target)
    return scored


def train_nonlinear_challenger(labelled: DataFrame, target: str) -> DataFrame:
    """Train and save a random forest, and return its holdout scores, which are null if the train set lacks a class."""
    split_df = create_holdout_split(labelled)
    train_df, test_df = (
        split_df.filter(col("split") == split_name) for split_name in (TRAIN, TEST)
    )
    if train_df.select(LABEL).distinct().count() < 2:
        return test_df.select(
            ACCOUNT_ID, LABEL, lit(None).cast("double").alias("y_score")
        )
    forest = fit_forest(train_df)
    forest.write().overwrite().save(f"{target}/forest")
    return (
        write_holdout(score_with_forest(forest, test_df), target)
        .drop("split")
        .withColumnRenamed("y_true", LABEL)
    )


def publish_scores(
    accounts: DataFrame, coefficients: DataFrame, target: str
) -> DataFrame:
    """Score accounts with every stored model, then validate and publish the scores, partitioned by model version.

    Scores are computed once and validated in staging; a failed check leaves the previous scores in place.
    Accounts with an invalid input are written with a null score.
    """
    # Replace a null score with NaN when the inputs are valid, so that it fails validation.
    y_score = coalesce("y_score", when(has_finite_inputs(), math.nan)).alias("y_score")
    scores = score_pd(accounts, coefficients).select(
        ACCOUNT_ID, "model_version", y_score
    )
    with PublishedFolder(accounts.sparkSession, target).staging() as staging_dir:
        staged_df = overwrite_layer(
            scores, staging_dir.path, "model_version", rebalance=False
        )
        enforce_checks(
            staged_df.filter(col("y_score").isNotNull()), pd_checks(staged_df)
        )
    # Spark reads an empty-string partition value back as null.
    return read_layer(accounts.sparkSession, target, scores.schema).fillna(
        "", ["model_version"]
    )


def pd_from_transactions(
    silver: DataFrame, notices: DataFrame, as_of: date, target: str
) -> DataFrame:
    """Fit on the performing accounts active at ``as_of``, then score them with the saved coefficients.

    Writes ``coefficients`` and ``scores`` under ``target`` and returns the scores, which are null if a class is missing.
    """
    features = with_stress_flag(features_from_silver(silver, as_of))
    labelled = materialize(label_performing_accounts(features, notices, as_of))
    model = fit_pd_model(labelled)
    saved_coefficients = save_model(
        silver.sparkSession, model, as_of.isoformat(), target
    )
    if model.coefficients:
        scored = score_pd(labelled, saved_coefficients).withColumn(
            "y_score", clamp(col("y_score"), PD_FLOOR, 1.0)
        )
        enforce_checks(scored, pd_checks(scored))
    else:
        scored = labelled.withColumn("y_score", model.probability())
    return overwrite_layer(
        scored.select(ACCOUNT_ID, STRESS_FLAG, LABEL, "y_score"), f"{target}/scores"
    )
