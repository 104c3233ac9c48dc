"""Tests for score metrics, using tied scores with hand-computed results and inputs that saturate a sketch."""

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from credit_signals.operators.bootstrap import bootstrap_metric_intervals
from credit_signals.operators.buckets import quantile_edges, score_buckets
from credit_signals.operators.calibration import monotone_pd_calibration
from credit_signals.operators.discrimination import (
    discrimination_metrics,
    ks_statistic,
    roc_auc,
)
from credit_signals.operators.sketches import approx_auc_ks, approx_merchant_diversity
from credit_signals.settings import BAND_ROWS
from tests.support.compare import assert_same_rows

SCORES = [0.9, 0.8, 0.5, 0.5, 0.5, 0.5, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 0, 0, 0, 0]


@pytest.fixture
def tied(table):
    return table("y_score double, y_true int", zip(SCORES, LABELS))


@pytest.fixture
def large_run(spark):
    """Return 200,000 scores, a third of them tied at the minimum, with labels sampled at those probabilities."""

    def uniform(salt):
        return pmod(xxhash64("id", lit(salt)), 10**9) / 10**9

    score = greatest(uniform(1) ** 3, lit(0.04))
    label = (uniform(2) < score).cast("int")
    return spark.range(200_000).select(
        lit("run").alias("run"), score.alias("y_score"), label.alias("y_true")
    )


def test_tied_scores_get_half_credit_in_auc_and_share_ks_threshold(tied):
    assert_same_rows(discrimination_metrics(tied), [(3, 5, 11 / 15, 0.4)])
    assert_same_rows(ks_statistic(tied), [(8, 0.4, 0.5, 1.0, 0.6)])


def test_constant_score_has_chance_level_auc(tied):
    assert roc_auc(tied.withColumn("y_score", lit(0.3))).first() == (3, 5, 0.5, 0.0)


def test_metrics_are_null_for_single_class(tied):
    assert_same_rows(
        discrimination_metrics(tied.filter("y_true = 0")), [(0, 5, None, None)]
    )


def test_quantile_edges_are_deduplicated_and_buckets_can_be_empty(tied):
    assert quantile_edges(tied).first().edges == pytest.approx(
        [0.1, 0.17, 0.32, 0.5, 0.68, 0.83, 0.9]
    )
    assert_same_rows(
        score_buckets(tied).select("y_score", "bucket"),
        zip(SCORES, [5, 4, 2, 2, 2, 2, 1, 0]),
    )


def test_monotone_calibration_pools_adjacent_violators(tied):
    expected = [
        (1, 0.1, 0.2, 2, 0, 0.0),
        (2, 0.5, 0.8, 5, 2, 0.4),
        (3, 0.9, 0.9, 1, 1, 1.0),
    ]
    assert_same_rows(
        monotone_pd_calibration(tied.withColumn("run", lit(1)), ["run"]).drop("run"),
        expected,
    )


def test_exact_auc_matches_mllib_without_binning(large_run):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="y_score", labelCol="y_true", numBins=0
    )
    assert roc_auc(large_run).first().auc == pytest.approx(
        evaluator.evaluate(large_run), rel=1e-10
    )


def test_approx_metrics_are_close_to_exact_on_large_input(large_run):
    exact = discrimination_metrics(large_run).first()
    estimated = approx_auc_ks(large_run, ["run"]).drop("run").first()
    assert tuple(estimated) == pytest.approx(tuple(exact), abs=0.0015)


def test_bootstrap_interval_matches_standard_error_and_is_deterministic(
    large_run, configure
):
    intervals = bootstrap_metric_intervals(large_run, ["run"]).collect()
    [auc_interval] = [row for row in intervals if row.metric == "auc"]
    assert auc_interval.high - auc_interval.low == pytest.approx(
        2 * 1.645 * roc_auc(large_run).first().std_error, rel=0.15
    )
    configure({BAND_ROWS.key: "1000"})
    assert (
        bootstrap_metric_intervals(large_run.repartition(3), ["run"]).collect()
        == intervals
    )


def test_saturated_merchant_sketch_ignores_duplicates_and_row_order(spark):
    day = date(2024, 3, 31)
    transactions_df = spark.range(30_000).select(
        lit(1).alias("account_id"),
        col("id").cast("string").alias("merchant_id"),
        lit(day).alias("event_date"),
    )
    estimate = (
        approx_merchant_diversity(transactions_df.coalesce(1), day)
        .first()
        .merchant_estimate
    )
    assert estimate == pytest.approx(30_000, rel=0.05)
    assert (
        approx_merchant_diversity(
            transactions_df.union(transactions_df).repartition(5), day
        )
        .first()
        .merchant_estimate
        == estimate
    )
