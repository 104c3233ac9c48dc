"""Tests for labels, train/test splits, model fitting and saved model artifacts."""

import math
from datetime import date
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
)
from pyspark.sql.functions import col, floor, lit

from credit_signals.errors import (
    ConvergenceError,
    MissingColumnsError,
    SingleClassError,
    QualityGateError,
)
from credit_signals.operators.forest import (
    fit_forest,
    assemble_features,
    score_with_forest,
)
from credit_signals.operators.logistic import fit_pd_model
from credit_signals.operators.sampling import filter_trainable_rows, stratified_split
from credit_signals.operators.scoring import score_pd
from credit_signals.plans.modelling import (
    pd_model_report,
    publish_scores,
    train_full_signal_challenger,
    train_nonlinear_challenger,
)
from credit_signals.queries.tables import Tables
from credit_signals.schemas import LABEL, MODEL_INPUTS, STRESS_FLAG
from tests.support.brute_force import auc_and_ks, sigmoid
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return filter_trainable_rows(Tables(spark, sample_dir).flagged())


def test_stratified_split_meets_class_quotas_regardless_of_row_order(table):
    rows = [(account_id, int(account_id < 5)) for account_id in range(10)]
    schema = f"account_id long, {LABEL} int"
    split_df = stratified_split(table(schema, rows))
    assert_same_rows(split_df.where("split = 'test'").select(LABEL), [(1,), (1,), (0,)])
    assert_same_rows(
        split_df, stratified_split(table(schema, rows[::-1]).repartition(3))
    )


@pytest.mark.parametrize("c", [1.0, 0.01])
def test_logistic_fit_matches_mllib(sample, c):
    estimator = LogisticRegression(
        labelCol=LABEL,
        regParam=1 / (c * sample.count()),
        standardization=False,
        tol=1e-12,
    )
    mllib_model = estimator.fit(assemble_features(sample))
    coefficients = fit_pd_model(sample, c=c).coefficients
    assert list(coefficients.values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-4
    )


def test_unregularized_flag_coefficient_equals_log_odds_ratio(table):
    df = table(
        f"flag int, {LABEL} int",
        [(0, 1)] * 2 + [(0, 0)] * 98 + [(1, 1)] * 15 + [(1, 0)] * 85,
    )
    model = fit_pd_model(df, ["flag"], c=math.inf)
    assert model.coefficients == pytest.approx(
        {"intercept": math.log(2 / 98), "flag": math.log(15 / 85 * 98 / 2)}
    )
    assert model.std_errors["flag"] == pytest.approx(
        math.sqrt(1 / 2 + 1 / 98 + 1 / 15 + 1 / 85)
    )


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(1e3, 0), (2e3, 0), (5e4, 1), (6e4, 1)], id="separable"),
        pytest.param(
            [(1e3, 0), (2e3, 1), (3e3, 0), (6e3, 1), (1e15, 1)], id="agreeing outlier"
        ),
        pytest.param(
            [(1e3, 0), (2e3, 1), (3e3, 0), (6e3, 1), (1e15, 0)], id="contrary outlier"
        ),
        pytest.param([(4e4, 0), (4e4, 0), (4e4, 1)], id="constant"),
    ],
)
def test_ill_conditioned_fits_converge_to_zero_gradient(table, points):
    intercept, weight = fit_pd_model(
        table(f"x double, {LABEL} int", points), ["x"]
    ).coefficients.values()
    x, label = np.array(points).T
    sign = 2 * label - 1
    residuals = -sign * sigmoid(-sign * (intercept + weight * x))
    assert residuals.sum() == pytest.approx(0, abs=1e-9)
    assert residuals @ x + weight == pytest.approx(0, abs=1e-6)


def test_fit_raises_when_not_converged(sample):
    with pytest.raises(ConvergenceError):
        fit_pd_model(sample, max_iter=1)


def test_training_rejects_invalid_input_before_writing(sample, tmp_path):
    with pytest.raises(SingleClassError, match="no defaults"):
        pd_model_report(sample.withColumn(LABEL, lit(0)), str(tmp_path))
    with pytest.raises(MissingColumnsError, match=LABEL):
        pd_model_report(sample.drop(LABEL), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_saved_coefficients_reproduce_holdout_scores(spark, sample, tmp_path):
    report = {
        (fit, term): value
        for fit, term, value in pd_model_report(sample, str(tmp_path)).collect()
    }
    coefficients_df, holdout_df, metrics_df = (
        spark.read.parquet(f"{tmp_path}/train/{name}")
        for name in ("coefficients", "holdout", "metrics")
    )
    rescored_df = score_pd(
        sample.join(holdout_df, "account_id", "left_semi"), coefficients_df
    )
    assert_same_rows(
        rescored_df.select("account_id", "y_score"),
        holdout_df.select("account_id", "y_score"),
    )
    assert metrics_df.select("auc", "ks").first() == (
        report["train", "auc"],
        report["train", "ks"],
    )


def test_saved_forest_reproduces_scores(sample, tmp_path):
    scored_df = train_nonlinear_challenger(sample, str(tmp_path))
    forest = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    rescored_df = score_with_forest(
        forest, sample.join(scored_df, "account_id", "left_semi"), MODEL_INPUTS
    )
    assert_same_rows(rescored_df.select(*scored_df.columns), scored_df)


def test_forest_estimates_segment_rates_when_defaults_are_always_minority_class(spark):
    is_stressed = col("id") % 2
    bucket = floor(col("id") / 2) % 100
    label = (bucket < 2 + 18 * is_stressed).cast("int")
    df = spark.range(20_000).select(is_stressed.alias(STRESS_FLAG), label.alias(LABEL))
    scored_df = score_with_forest(fit_forest(df, [STRESS_FLAG]), df, [STRESS_FLAG])
    rates = dict(scored_df.select(STRESS_FLAG, "y_score").distinct().collect())
    assert rates == pytest.approx({0: 0.02, 1: 0.2}, rel=0.1)


def test_full_signal_challenger_writes_coefficients_and_metrics(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    scored_df = train_full_signal_challenger(
        tables.gold(), tables.notices(), date(2023, 12, 31), str(tmp_path)
    )
    test_pdf = scored_df.where("split = 'test'").toArrow().to_pandas()
    assert spark.read.parquet(f"{tmp_path}/coefficients").count() == 9
    metrics_df = spark.read.parquet(f"{tmp_path}/metrics").select("auc", "ks")
    assert_same_rows(metrics_df, [auc_and_ks(test_pdf["y_score"], test_pdf[LABEL])])


@pytest.mark.parametrize(("score", "check"), [(None, "missing"), (1.5, "ceiling")])
def test_failed_quality_gate_keeps_previous_scores(
    spark, sample, sample_dir, tmp_path, score, check
):
    coefficients_df = Tables(spark, sample_dir).coefficients()
    target = f"{tmp_path}/scores"
    previous_scores = publish_scores(sample, coefficients_df, target).collect()
    invalid_df = score_pd(sample, coefficients_df).withColumn(
        "y_score", lit(score).cast("double")
    )
    with mock.patch("credit_signals.plans.modelling.score_pd", return_value=invalid_df):
        with pytest.raises(QualityGateError, match=check):
            publish_scores(sample, coefficients_df, target)
    assert_same_rows(
        spark.read.parquet(target).select("account_id", "model_version", "y_score"),
        previous_scores,
    )
