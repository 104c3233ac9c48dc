"""Release probability of default (PD) scores only after the model and its scores pass validation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from credit_signals.distributed.skew import broadcast_if_small
from credit_signals.functions.numeric import stable_mean
from credit_signals.operators.checks import (
    check_outcomes,
    failed_checks,
    feature_checks,
)
from credit_signals.operators.features import with_stress_flag, with_features
from credit_signals.operators.model_validation import (
    check_model_sanity,
    mean_pd_by_flag,
    score_checks,
)
from credit_signals.operators.sampling import has_finite_inputs, drop_ambiguous_accounts
from credit_signals.operators.scoring import score_pd
from credit_signals.schemas import ACCOUNT_ID, MODEL_INPUTS, PROCESS_DATE, STRESS_FLAG
from credit_signals.sources.published import publish_partitions
from credit_signals.sources.workspace import materialize

RELEASED = "released"

_RELEASE_KEY = [PROCESS_DATE, "model_version"]


def release_scores(
    gold: DataFrame, coefficients: DataFrame, labelled: DataFrame, target: str
) -> DataFrame:
    """Score each date of ``gold`` that passes the feature checks with every stored model, and publish valid scores.

    A model must pass ``check_model_sanity`` on ``labelled``, and its scores for the date must pass ``score_checks``.
    The ``scores`` and ``checks`` tables under ``target`` are overwritten per date and model partition; a rejected
    release leaves existing scores in place. Returns one row per date and model with its ``status``, summary metrics
    and the ``outcomes`` of all its checks.
    """
    features = with_features(gold)
    failures_by_date = failed_checks(
        features, feature_checks(), [PROCESS_DATE]
    ).collect()
    valid_dates = [day for day, failures in failures_by_date if not failures]
    inputs = with_stress_flag(
        features.filter(col(PROCESS_DATE).isin(valid_dates))
    ).select(PROCESS_DATE, ACCOUNT_ID, *MODEL_INPUTS)
    accounts = drop_ambiguous_accounts(inputs, by=[PROCESS_DATE]).filter(
        has_finite_inputs()
    )
    scores = materialize(
        score_pd(accounts, coefficients).select(
            *_RELEASE_KEY, ACCOUNT_ID, STRESS_FLAG, "y_score"
        )
    )
    gate_results = materialize(
        _evaluate_release_gates(
            scores, check_model_sanity(labelled, coefficients), valid_dates
        )
    )

    publish_partitions(
        gate_results.select(*_RELEASE_KEY, inline("outcomes")),
        f"{target}/checks",
        _RELEASE_KEY,
    )
    released_keys = broadcast_if_small(
        gate_results.filter(col("status") == RELEASED).select(*_RELEASE_KEY)
    )
    published_df = publish_partitions(
        scores.join(released_keys, _RELEASE_KEY).drop(STRESS_FLAG),
        f"{target}/scores",
        _RELEASE_KEY,
    )
    # Spark reads an empty-string partition value back as null.
    counts = (
        published_df.filter(col(PROCESS_DATE).isin(valid_dates))
        .fillna("", ["model_version"])
        .groupBy(*_RELEASE_KEY)
        .count()
    )
    return gate_results.join(counts, _RELEASE_KEY, "left").select(
        *gate_results.columns, zeroifnull("count").alias("released_rows")
    )


def _evaluate_release_gates(
    scores: DataFrame, sanity_results: DataFrame, dates: list[date]
) -> DataFrame:
    def filter_failed(outcomes_col: str) -> Column:
        return F.filter(outcomes_col, lambda outcome: ~outcome["passed"])

    outcome_struct = struct(
        "check_name",
        lit(None).cast("string").alias("column_name"),
        "observed",
        lit(None).cast("long").alias("violations"),
        "passed",
    )
    model_outcomes = sanity_results.groupBy("model_version").agg(
        sort_array(collect_list(outcome_struct)).alias("of_model")
    )
    # Add a placeholder row (null account ID) per date and model so that dates with no accounts are still evaluated.
    placeholders = model_outcomes.select(
        "model_version", explode(lit(dates).cast("array<date>")).alias(PROCESS_DATE)
    )
    by_release = scores.unionByName(placeholders, allowMissingColumns=True).groupBy(
        *_RELEASE_KEY
    )
    metrics = by_release.agg(
        count(ACCOUNT_ID).alias("accounts"),
        stable_mean("y_score").alias("mean_pd"),
        mean_pd_by_flag(1).alias("stressed_mean_pd"),
        mean_pd_by_flag(0).alias("unstressed_mean_pd"),
        check_outcomes(score_checks()).alias("of_scores"),
    )
    status = coalesce(
        when(size(filter_failed("of_model")) > 0, "implausible_model"),
        get(filter_failed("of_scores"), 0)["check_name"],
        lit(RELEASED),
    )
    return metrics.join(model_outcomes, "model_version").select(
        *_RELEASE_KEY,
        status.alias("status"),
        "accounts",
        size(filter_failed("of_model")).alias("sanity_failures"),
        "mean_pd",
        "stressed_mean_pd",
        "unstressed_mean_pd",
        concat("of_model", "of_scores").alias("outcomes"),
    )
