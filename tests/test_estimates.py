"""Tests that approximate and randomised queries stay within their documented error bounds."""

import numpy as np
import pytest

from credit_signals.queries import estimates, models, scores
from tests.support.brute_force import auc_and_ks, is_in_test_split
from tests.support.compare import (
    assert_same_rows,
    run_sql_to_pandas,
    collect_rows,
    run_sql,
)
from tests.support.expected_models import RUN_KEY_COLUMNS, sample


def assert_within_rank_tolerance(values, estimate, quantile):
    """Assert that ``estimate`` is in ``values`` and its rank error is at most 0.1% of the row count plus one."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    target_rank = len(values) * quantile
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_merchant_diversity(spark, data_dir):
    sql = "SELECT account_id, count(DISTINCT merchant_id) FROM ${march_silver} GROUP BY ALL"
    exact = dict(collect_rows(run_sql(data_dir, sql)))
    estimated = dict(collect_rows(estimates.approx_merchant_diversity(spark, data_dir)))
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_rolling_active_accounts(spark, data_dir):
    sql = """
        SELECT day, count(DISTINCT account_id), count(DISTINCT merchant_id)
        FROM (SELECT DATE '2024-01-31' + unnest(range(68))::INT AS day)
        LEFT JOIN ${clean_transactions} ON day - event_date BETWEEN 0 AND 30 GROUP BY day ORDER BY day"""
    estimated = sorted(
        collect_rows(estimates.approx_rolling_active_accounts(spark, data_dir))
    )
    for estimated_row, exact_row in zip(
        estimated, collect_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimated_row[0] == exact_row[0]
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


def test_approx_amount_quantiles(spark, data_dir):
    sql = "SELECT event_month, channel, amount::DOUBLE AS amount FROM ${channelled_silver}"
    groups = run_sql_to_pandas(data_dir, sql).groupby(["event_month", "channel"])[
        "amount"
    ]
    estimated = collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    expected = [
        (*key, pct, len(amounts)) for key, amounts in groups for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:4] for row in estimated], expected)
    for month, channel, pct, _, estimate in estimated:
        assert_within_rank_tolerance(
            groups.get_group((month, channel)), estimate, pct / 100
        )


def test_approx_score_deciles(spark, data_dir):
    runs = run_sql_to_pandas(data_dir, "FROM ${valid_scores}").groupby(RUN_KEY_COLUMNS)[
        "y_score"
    ]
    estimated = collect_rows(estimates.approx_score_deciles(spark, data_dir))
    expected = [
        (*run_key, decile, len(values))
        for run_key, values in runs
        for decile in range(1, 10)
    ]
    assert_same_rows([row[:4] for row in estimated], expected)
    for score_date, model_version, decile, _, estimate in estimated:
        assert_within_rank_tolerance(
            runs.get_group((score_date, model_version)), estimate, decile / 10
        )


def test_approx_auc_ks(spark, data_dir):
    runs = run_sql_to_pandas(data_dir, "FROM ${labelled_scores}").groupby(
        RUN_KEY_COLUMNS
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_auc_ks(spark, data_dir))
    }
    assert estimated.keys() == runs.groups.keys()
    for run_key, rows in runs:
        exact = (
            rows["y_true"].sum(),
            (1 - rows["y_true"]).sum(),
            *auc_and_ks(rows["y_score"], rows["y_true"]),
        )
        assert estimated[run_key] == pytest.approx(
            exact, abs=0.002 if rows["y_score"].nunique() > 1 else 0
        )


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir):
    intervals = {
        row[:3]: row[3:]
        for row in collect_rows(scores.bootstrap_metric_intervals(spark, data_dir))
    }
    rng = np.random.default_rng(0)
    for run_key, rows in run_sql_to_pandas(
        data_dir, "FROM ${labelled_scores} ORDER BY y_true, y_score"
    ).groupby(RUN_KEY_COLUMNS):
        if rows["y_true"].nunique() < 2:
            continue
        scores_by_class = [
            values.to_numpy() for _, values in rows.groupby("y_true")["y_score"]
        ]
        resamples = (
            np.concatenate(
                [rng.choice(values, len(values)) for values in scores_by_class]
            )
            for _ in range(1500)
        )
        resampled_metrics = np.array(
            [auc_and_ks(values, rows["y_true"]) for values in resamples]
        )
        exact = auc_and_ks(rows["y_score"], rows["y_true"])
        for index, metric in enumerate(("auc", "ks")):
            observed, low, high = intervals.pop((*run_key, metric))
            bounds = np.percentile(resampled_metrics[:, index], [1, 12, 88, 99])
            assert observed == pytest.approx(exact[index])
            assert bounds[0] - 0.001 <= low <= bounds[1] + 0.001
            assert bounds[2] - 0.001 <= high <= bounds[3] + 0.001
    assert not intervals


def test_nonlinear_challenger_scores_the_test_split(spark, data_dir):
    rows = sample(data_dir)
    scored = collect_rows(models.nonlinear_challenger(spark, data_dir))
    expected = rows[is_in_test_split(rows)][["account_id", "label"]].itertuples(
        index=False
    )
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= score <= 1 for *_, score in scored)


def test_nonlinear_challenger_is_accurate_on_held_out_accounts(
    spark, larger_sample_dir
):
    scored = models.nonlinear_challenger(spark, larger_sample_dir).toArrow().to_pandas()
    holdout = sample(larger_sample_dir).merge(scored, on="account_id")
    forest_auc, baseline_auc = (
        auc_and_ks(holdout[column], holdout["label"])[0]
        for column in ("y_score", "behavioral_stress_flag")
    )
    assert forest_auc > baseline_auc
    assert holdout["y_score"].mean() == pytest.approx(holdout["label"].mean(), rel=0.1)
