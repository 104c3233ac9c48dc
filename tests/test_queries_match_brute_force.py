"""Tests that model-fitting queries match their brute-force pandas reference implementations."""

import pytest

from tests.support import expected_models
from tests.support.compare import assert_same_rows, collect_rows

MODEL_FITTING_QUERIES = [
    "pd_model_report",
    "proxy_model_report",
    "coefficient_table",
    "coefficient_stability",
    "cross_validated_pd",
    "out_of_time_validation",
    "daily_pd_run",
    "topic_to_metrics_run",
    "pd_from_transactions",
    "full_signal_challenger",
    "recalibrate_scores",
    "monotone_pd_calibration",
]


@pytest.mark.parametrize("name", MODEL_FITTING_QUERIES)
def test_query_matches_brute_force(results, data_dir, name):
    expected = getattr(expected_models, name)(data_dir)
    assert_same_rows(collect_rows(results[name].result()), expected, tolerance=1e-7)
