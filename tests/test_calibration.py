"""Tests for isotonic calibration (pool adjacent violators) and bootstrapping runs too large to keep every score."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from credit_signals.operators.bootstrap import bootstrap_metric_intervals
from credit_signals.operators.calibration import isotonic_step_edges


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(1, 4)), min_size=1, max_size=60),
    st.sampled_from([1, 10**15]),
)
def test_isotonic_steps_are_strictly_increasing_and_cannot_be_split(counts, scale):
    defaults, non_defaults = np.array(counts).T * scale
    row_counts = defaults + non_defaults + 1

    def default_rate(start, end):
        return Fraction(
            int(defaults[start:end].sum()), int(row_counts[start:end].sum())
        )

    steps = list(pairwise(isotonic_step_edges(row_counts, defaults)))
    assert (steps[0][0], steps[-1][1]) == (0, len(row_counts))
    assert all(
        default_rate(*lower) < default_rate(*higher)
        for lower, higher in pairwise(steps)
    )
    assert all(
        default_rate(start, split) >= default_rate(split, end)
        for start, end in steps
        for split in range(start + 1, end)
    )


def test_heavily_weighted_final_violator_pools_all_bins_into_one_step():
    defaults = np.append(np.arange(1, 1_000), 0)
    assert isotonic_step_edges(
        np.append(np.full(999, 1_000), 10**12), defaults
    ).tolist() == [0, 1_000]


def test_bootstrap_interval_of_large_run_contains_observed_value_at_low_resolution(
    spark,
):
    scored_df = spark.range(200_000).selectExpr(
        "1 AS run", "id / 2e5 AS y_score", "int(rand(1) < y_score) AS y_true"
    )
    for row in bootstrap_metric_intervals(scored_df, ["run"], resolution=2).collect():
        assert row["low"] < row["observed"] < row["high"] < row["low"] + 0.01
