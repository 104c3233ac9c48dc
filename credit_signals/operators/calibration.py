"""Calibration metrics, and logistic and isotonic recalibration, for predicted default probabilities.

The input has a ``y_score`` from 0 to 1 and a ``y_true`` of 0 or 1.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from credit_signals.distributed.running import BAND, range_partition_into_bands
from credit_signals.functions.numeric import clamp, logit
from credit_signals.operators.discrimination import class_counts
from credit_signals.operators.logistic import fit_pd_models
from credit_signals.schemas import INTERCEPT
from credit_signals.sources.small_tables import create_small_df

# Keep logarithms finite for scores of exactly 0 or 1.
MIN_LIKELIHOOD = 1e-15
LOG_ODDS_RANGE = (0.000001, 0.999999)

_STEP_COLUMNS = ("min_score", "max_score", "row_count", "defaults")
_BANDS_PER_BLOCK = 256


def calibration_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute observed and expected defaults, their ratio, the Brier score and the log loss."""
    score = col("y_score")
    error = score - col("y_true")
    likelihood = when(col("y_true") == 1, score).otherwise(1 - score)
    return scored.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        F.sum("y_true").alias("defaults"),
        F.sum(score).alias("expected_defaults"),
        try_divide(F.sum("y_true"), F.sum(score)).alias("observed_to_expected"),
        avg(error * error).alias("brier"),
        avg(-log(greatest(likelihood, lit(MIN_LIKELIHOOD)))).alias("log_loss"),
    )


def recalibrate_scores(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a logistic regression of labels on score log-odds per group; calibrated scores give intercept 0, slope 1.

    Both coefficients are null if the group has only one class or its log-odds are constant.
    """
    log_odds_df = scored.withColumn(
        "slope", logit(clamp(col("y_score"), *LOG_ODDS_RANGE))
    )
    results = []
    for key, model in fit_pd_models(log_odds_df, group_cols, ["slope"], "y_true"):
        coefficients = {} if model.constant_inputs else model.coefficients
        results.append(
            (*key, model.rows, coefficients.get(INTERCEPT), coefficients.get("slope"))
        )
    schema = f"{scored.select(*group_cols).schema.toDDL()}, row_count long, intercept double, slope double"
    return create_small_df(scored.sparkSession, results, schema)


def monotone_pd_calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression of the label on the score, returning steps with strictly increasing default rates.

    Adjacent violators can be pooled in any order, so pooling runs in stages: within bands of bounded size, then
    within blocks of bands, and finally over the few remaining steps in one task per group.
    """
    steps = range_partition_into_bands(
        class_counts(scored, group_cols), group_cols, ["y_score"]
    ).select(
        *group_cols,
        BAND,
        col("y_score").alias("min_score"),
        col("y_score").alias("max_score"),
        (col("defaults") + col("non_defaults")).alias("row_count"),
        "defaults",
    )
    steps = _pool_adjacent_violators(steps, [*group_cols, BAND])
    steps = _pool_adjacent_violators(
        steps.withColumn(BAND, floor(col(BAND) / _BANDS_PER_BLOCK)), [*group_cols, BAND]
    )
    steps = _pool_adjacent_violators(steps.drop(BAND), group_cols)
    return steps.select(
        *group_cols,
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy("min_score"))
        .alias("step"),
        *_STEP_COLUMNS,
        (col("defaults") / col("row_count")).alias("calibrated_pd"),
    )


def isotonic_step_edges(
    row_counts: np.ndarray, default_counts: np.ndarray
) -> np.ndarray:
    """Return each pooled step's start index in the score-ordered counts, followed by the last step's end index.

    Rates are compared as exact fractions. Each vectorized pass drops every edge across which the rate does not
    increase, which usually halves the edge count. Once a pass removes 10% or fewer, a sequential scan finishes.
    """
    exact_dtype = np.int64 if row_counts.sum() < 2**31 else object
    cum_rows, cum_defaults = (
        np.concatenate([[0], counts.cumsum()]).astype(exact_dtype)
        for counts in (row_counts, default_counts)
    )

    def rate_increases(
        start: np.ndarray | int, edge: np.ndarray | int, end: np.ndarray | int
    ) -> np.ndarray | bool:
        scaled_left_rate = (cum_defaults[edge] - cum_defaults[start]) * (
            cum_rows[end] - cum_rows[edge]
        )
        return scaled_left_rate < (cum_defaults[end] - cum_defaults[edge]) * (
            cum_rows[edge] - cum_rows[start]
        )

    edges = np.arange(len(row_counts) + 1)
    prev_n_edges = math.inf
    while len(edges) < 0.9 * prev_n_edges:
        prev_n_edges = len(edges)
        edges = edges[
            np.concatenate(
                [[True], rate_increases(edges[:-2], edges[1:-1], edges[2:]), [True]]
            )
        ]
    edge_stack = []
    for edge in edges:
        while len(edge_stack) > 1 and not rate_increases(
            edge_stack[-2], edge_stack[-1], edge
        ):
            edge_stack.pop()
        edge_stack.append(edge)
    return np.array(edge_stack)


def _pool_adjacent_violators(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge adjacent steps until their default rates, compared as exact fractions, are strictly increasing."""
    columns = list(_STEP_COLUMNS)

    def pool_group(key: tuple, group_steps: pd.DataFrame) -> pd.DataFrame:
        min_scores, max_scores, row_counts, default_counts = (
            values.to_numpy()
            for _, values in group_steps.sort_values("min_score")[columns].items()
        )
        edges = isotonic_step_edges(row_counts, default_counts)
        starts = edges[:-1]
        pooled = (
            min_scores[starts],
            max_scores[edges[1:] - 1],
            np.add.reduceat(row_counts, starts),
            np.add.reduceat(default_counts, starts),
        )
        return pd.DataFrame(dict(enumerate([*key, *pooled])))

    return steps.groupBy(*group_cols).applyInPandas(
        pool_group, steps.select(*group_cols, *columns).schema
    )
