"""Bootstrap confidence intervals for ROC AUC and KS, to distinguish real change from sampling noise."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, sqrt

from credit_signals.distributed.skew import hash_repartition
from credit_signals.functions.draws import SEED
from credit_signals.operators.discrimination import (
    CLASSES,
    cumulative_class_counts,
    max_cdf_gap,
    concordant_pairs,
)

_CELLS_PER_ROOT = 30


def bootstrap_metric_intervals(
    scored: DataFrame,
    group_cols: Sequence[str],
    confidence_level: float = 0.9,
    n_resamples: int = 400,
    resolution: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact ``auc`` and ``ks`` with percentile bootstrap intervals for each group that has both classes.

    The bootstrap is stratified by class and resamples counts rather than rows. Adjacent scores are merged into
    cells holding at most ``1 / r`` of either class, which changes a metric by at most ``1 / r`` and leaves at most
    ``4 r + 1`` cells. ``r`` is at least ``resolution`` and grows with the square root of the minority class size,
    so the binning error stays small relative to the interval as the interval narrows.
    The cells and samples depend only on the data and ``seed``, so results are reproducible.
    """
    cells = (
        cumulative_class_counts(scored, group_cols)
        .where(least("total_defaults", "total_non_defaults") > 0)
        .groupBy(
            *group_cols,
            sum(_grid_cell_key(class_col, resolution) for class_col in CLASSES).alias(
                "cell"
            ),
        )
        .agg(
            *[F.sum(class_col).alias(class_col) for class_col in CLASSES],
            concordant_pairs().alias("won"),
            max_cdf_gap().alias("gap"),
        )
    )
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_intervals(key: tuple, group_cells: pd.DataFrame) -> pd.DataFrame:
        sorted_cells = group_cells.sort_values("cell")
        rng = np.random.default_rng(seed)
        class_sizes = [int(sorted_cells[class_col].sum()) for class_col in CLASSES]
        cell_probs = [
            sorted_cells[class_col].to_numpy() / size
            for class_col, size in zip(CLASSES, class_sizes, strict=True)
        ]

        def resample_metrics() -> tuple[float, float]:
            bad_pmf, good_pmf = (
                rng.multinomial(size, probs) / size
                for size, probs in zip(class_sizes, cell_probs, strict=True)
            )
            return (good_pmf * (bad_pmf.cumsum() - bad_pmf / 2)).sum(), np.abs(
                (bad_pmf - good_pmf).cumsum()
            ).max()

        auc_samples, ks_samples = (
            np.array([resample_metrics() for _ in range(n_resamples)]).clip(0, 1).T
        )
        return pd.DataFrame(
            [
                (
                    *key,
                    "auc",
                    sorted_cells["won"].sum() / (class_sizes[0] * class_sizes[1]),
                    *np.quantile(auc_samples, quantiles),
                ),
                (
                    *key,
                    "ks",
                    sorted_cells["gap"].max(),
                    *np.quantile(ks_samples, quantiles),
                ),
            ]
        )

    schema = f"{cells.select(*group_cols).schema.toDDL()}, metric string, observed double, low double, high double"
    return (
        hash_repartition(cells, *group_cols)
        .groupBy(*group_cols)
        .applyInPandas(compute_intervals, schema)
    )


def _grid_cell_key(class_col: str, resolution: int) -> Column:
    """Return a cell key: the sum of the grid indices of a class's cumulative count before and after each score.

    Adjacent scores within one grid interval share a key; a score that crosses a grid boundary gets its own.
    """
    minority_size = least("total_defaults", "total_non_defaults")
    grid_step = col(f"total_{class_col}") / greatest(
        lit(resolution), ceil(_CELLS_PER_ROOT * sqrt(minority_size))
    )
    cumulative_count = col(f"running_{class_col}")
    return floor((cumulative_count - col(class_col)) / grid_step) + floor(
        cumulative_count / grid_step
    )
