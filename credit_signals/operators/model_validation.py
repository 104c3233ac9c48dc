"""Plausibility checks and out-of-sample validation for PD models.

``labelled_df`` must contain the model's inputs, including the stress flag, and ``observed_default_flag``.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from credit_signals.errors import CheckFailure, ImplausibleModelError
from credit_signals.functions.columns import is_true
from credit_signals.functions.numeric import (
    is_probability,
    stable_mean,
    has_multiple_values,
)
from credit_signals.operators.checks import Check
from credit_signals.operators.discrimination import (
    area_under_curve,
    cumulative_class_counts,
    discrimination_metrics,
    max_cdf_gap,
)
from credit_signals.operators.layer_checks import DEFAULT_RATE_BOUNDS
from credit_signals.operators.logistic import fit_pd_model, fit_pd_models
from credit_signals.operators.sampling import (
    has_finite_inputs,
    filter_trainable_rows,
    assign_stratified_folds,
)
from credit_signals.operators.scoring import (
    log_odds,
    pivot_model_weights,
    score_pd,
    with_model_weights,
)
from credit_signals.schemas import (
    ACCOUNT_ID,
    INACTIVE_FLAG,
    INTERCEPT,
    LABEL,
    MODEL_INPUTS,
    PROCESS_DATE,
    STRESS_FLAG,
)
from credit_signals.sources.small_tables import create_small_df
from credit_signals.sources.workspace import materialize

# Defaults are rare; risk rises with spend per transaction, inactivity and stress, and falls with transaction count.
EXPECTED_SIGNS = {
    INTERCEPT: -1,
    "spend_per_txn_30d": 1,
    "txn_count_30d": -1,
    INACTIVE_FLAG: 1,
    STRESS_FLAG: 1,
}

# Below these ranges a model is too weak to use; above them its inputs probably leak the label.
METRIC_BOUNDS = {"auc": (0.6, 0.9), "ks": (0.2, 0.8)}


def mean_pd_by_flag(flag_value: int) -> Column:
    """Aggregate the mean ``y_score`` of stressed (``flag_value`` 1) or unstressed (0) accounts."""
    return stable_mean(when(col(STRESS_FLAG) == flag_value, col("y_score")))


def score_checks(bounds: tuple[float, float] = DEFAULT_RATE_BOUNDS) -> list[Check]:
    """Return the checks that a portfolio's scores must pass before release.

    Every account must have a valid probability. The scores must vary, with a mean within ``bounds``. Stressed accounts
    must have a higher mean than the rest; that check reports the difference as its observed value.
    """
    invalid_count = count(ACCOUNT_ID) - count_if(is_probability("y_score"))
    mean_pd = stable_mean("y_score")
    stress_gap = mean_pd_by_flag(1) - mean_pd_by_flag(0)
    return [
        Check(
            "invalid_scores",
            "y_score",
            try_divide(invalid_count, count(ACCOUNT_ID)),
            invalid_count,
            invalid_count == 0,
        ),
        Check(
            "distribution",
            "y_score",
            mean_pd,
            lit(None),
            is_true(mean_pd.between(*bounds) & has_multiple_values("y_score")),
        ),
        Check(
            "risk_ordering", "y_score", stress_gap, lit(None), is_true(stress_gap > 0)
        ),
    ]


def require_plausible_model(
    weights: Mapping[str, float], metrics: Mapping[str, float]
) -> None:
    """Raise ``ImplausibleModelError`` if a weight violates ``EXPECTED_SIGNS`` or a metric violates ``METRIC_BOUNDS``."""
    results = {
        name: weight * EXPECTED_SIGNS[name] > 0 for name, weight in weights.items()
    }
    results |= {
        name: METRIC_BOUNDS[name][0] <= value <= METRIC_BOUNDS[name][1]
        for name, value in metrics.items()
    }
    observed = {**weights, **metrics}
    if failures := [
        CheckFailure(name, None, observed[name], None)
        for name, passed in results.items()
        if not passed
    ]:
        raise ImplausibleModelError(failures)


def check_risk_ordering(
    accounts_df: DataFrame, coefficients_df: DataFrame
) -> DataFrame:
    """Check that stressed accounts have a higher mean PD than the rest, per stored model and cohort."""
    is_stressed = col(STRESS_FLAG) == 1
    return (
        score_pd(accounts_df.filter(has_finite_inputs()), coefficients_df)
        .groupBy("model_version", PROCESS_DATE)
        .agg(
            count_if(is_stressed).alias("stressed"),
            count_if(~is_stressed).alias("unstressed"),
            mean_pd_by_flag(1).alias("stressed_mean_pd"),
            mean_pd_by_flag(0).alias("unstressed_mean_pd"),
        )
        .withColumn(
            "passed", is_true(col("stressed_mean_pd") > col("unstressed_mean_pd"))
        )
    )


def check_model_sanity(
    labelled_df: DataFrame,
    coefficients_df: DataFrame,
    signs: Mapping[str, int] = EXPECTED_SIGNS,
    bounds: Mapping[str, tuple[float, float]] = METRIC_BOUNDS,
) -> DataFrame:
    """Check each stored model's coefficients against ``signs``, and its discrimination against ``bounds``."""
    scored_df = with_model_weights(
        filter_trainable_rows(labelled_df), coefficients_df
    ).select("model_version", log_odds().alias("y_score"), col(LABEL).alias("y_true"))
    models_df = pivot_model_weights(coefficients_df).join(
        discrimination_metrics(scored_df, ["model_version"]), "model_version", "left"
    )

    def build_result(name: str, observed: Column, passed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            observed.alias("observed"),
            is_true(passed).alias("passed"),
        )

    weights = col("weights")
    results = [
        build_result(term, weights[term], weights[term] * sign > 0)
        for term, sign in signs.items()
    ]
    results += [
        build_result(name, col(name), col(name).between(*limits))
        for name, limits in bounds.items()
    ]
    return models_df.select("model_version", inline(array(*results)))


def coefficient_stability(labelled_df: DataFrame) -> DataFrame:
    """Compute leave-one-cohort-out coefficients, to show whether a single month drives the fit."""
    models = fit_pd_models(
        filter_trainable_rows(labelled_df), [PROCESS_DATE], leave_out=True
    )
    rows = [
        (*key, term, model.rows, model.coefficients.get(term))
        for key, model in models
        for term in model.terms
    ]
    schema = "left_out_date date, feature string, train_rows long, coefficient double"
    return create_small_df(labelled_df.sparkSession, rows, schema)


def cross_validated_pd(labelled_df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run stratified k-fold cross-validation and return the metrics for each held-out fold."""
    folds_df = materialize(
        assign_stratified_folds(
            filter_trainable_rows(labelled_df).select(ACCOUNT_ID, *MODEL_INPUTS, LABEL),
            num_folds,
        )
    )
    score = lit(None).cast("double")
    for (fold,), model in fit_pd_models(folds_df, ["fold"], leave_out=True):
        score = when(col("fold") == fold, model.probability()).otherwise(score)
    column_renames = {"accounts": "test_rows", "defaults": "test_defaults"}
    return (
        _evaluate_scores(folds_df, score, "fold")
        .drop("ks")
        .withColumnsRenamed(column_renames)
    )


def out_of_time_validation(labelled_df: DataFrame, train_through: date) -> DataFrame:
    """Fit a model on the cohorts up to and including ``train_through`` and evaluate it on each later cohort."""
    trainable_df = filter_trainable_rows(labelled_df)
    is_train = col(PROCESS_DATE) <= train_through
    model = fit_pd_model(trainable_df.filter(is_train))
    return _evaluate_scores(
        trainable_df.filter(~is_train), model.probability(), PROCESS_DATE
    ).drop("brier")


def _evaluate_scores(df: DataFrame, score: Column, group_col: str) -> DataFrame:
    """Compute counts, calibration and discrimination per group; the metrics are null if the score is null."""
    curve_df = cumulative_class_counts(
        df.select(group_col, score.alias("y_score"), col(LABEL).alias("y_true")),
        [group_col],
    )
    pd = col("y_score")
    defaults = col("defaults")
    non_defaults = col("non_defaults")
    account_count = F.sum(defaults + non_defaults)
    is_scored = count(pd) > 0
    return curve_df.groupBy(group_col).agg(
        account_count.alias("accounts"),
        F.sum(defaults).alias("defaults"),
        (F.sum((defaults + non_defaults) * pd) / account_count).alias("mean_pd"),
        (
            F.sum(defaults * (1 - pd) * (1 - pd) + non_defaults * pd * pd)
            / account_count
        ).alias("brier"),
        when(is_scored, area_under_curve()).alias("auc"),
        when(is_scored, max_cdf_gap()).alias("ks"),
    )
