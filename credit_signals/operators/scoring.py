"""Score accounts with stored logistic models.

A stored model is a set of ``(model_version, feature, coefficient)`` rows. A missing or non-finite coefficient
is treated as 0, and features other than the intercept and the inputs are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    inline,
    lit,
    nanvl,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from credit_signals.functions.columns import nested_literal
from credit_signals.functions.numeric import finite_or_null, sigmoid, stable_mean
from credit_signals.operators.logistic import PdModel
from credit_signals.operators.sampling import has_finite_inputs
from credit_signals.schemas import ACCOUNT_ID, INTERCEPT, MODEL_INPUTS, require_columns
from credit_signals.settings import BROADCAST_ROWS
from credit_signals.sources.small_tables import create_small_df

_OVERFLOW_LIMIT = 1e200


def coefficient_table(
    spark: SparkSession, model: PdModel, model_version: str
) -> DataFrame:
    """Convert a fitted model to a coefficient table, with each term's standard error and odds ratio."""
    rows = [
        (model_version, term, model.coefficients.get(term), model.std_errors.get(term))
        for term in model.terms
    ]
    coefficients_df = create_small_df(
        spark,
        rows,
        "model_version string, feature string, coefficient double, std_error double",
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))


def pivot_model_weights(
    coefficients_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Pivot to one row per stored model, with a ``weights`` struct of the intercept and each input's coefficient."""
    require_columns(
        coefficients_df,
        ["model_version", "feature", "coefficient"],
        "the coefficient table",
    )
    weights = [
        zeroifnull(
            F.max(when(col("feature") == term, finite_or_null("coefficient")))
        ).alias(term)
        for term in (INTERCEPT, *inputs)
    ]
    return coefficients_df.groupBy("model_version").agg(
        struct(*weights).alias("weights")
    )


def with_model_weights(
    accounts_df: DataFrame,
    coefficients_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Repeat each account for each stored model, adding ``model_version`` and ``weights``.

    The weights are embedded in the query plan as literals to avoid a join or shuffle. Models are batched
    by the broadcast limit, and each batch takes one pass over the accounts.
    """
    require_columns(accounts_df, inputs, "the table to score")
    weights_df = pivot_model_weights(coefficients_df, inputs)
    models = (model.asDict(recursive=True) for model in weights_df.toLocalIterator())
    batches = list(batched(models, BROADCAST_ROWS.of(accounts_df.sparkSession))) or [()]
    array_type = f"array<{weights_df.schema.simpleString()}>"
    batch_dfs = [
        accounts_df.select("*", inline(nested_literal(list(batch), array_type)))
        for batch in batches
    ]
    return reduce(DataFrame.union, batch_dfs)


def log_odds(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Return the log-odds of default for a row produced by ``with_model_weights``."""
    weights = col("weights")
    unscaled_sum = sum(
        (weights[name] * col(name) for name in inputs), weights[INTERCEPT]
    )
    # Terms that overflow with opposite signs sum to NaN; fall back to a scaled-down sum so the larger one dominates.
    scaled_sum = sum(
        (weights[name] / _OVERFLOW_LIMIT) * (col(name) / _OVERFLOW_LIMIT)
        for name in inputs
    )
    return nanvl(unscaled_sum, scaled_sum * _OVERFLOW_LIMIT * _OVERFLOW_LIMIT)


def score_pd(
    accounts_df: DataFrame,
    coefficients_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Add ``model_version`` and the PD ``y_score`` for each stored model; null if any input is null or non-finite."""
    score = when(has_finite_inputs(inputs), sigmoid(log_odds(inputs)))
    return (
        with_model_weights(accounts_df, coefficients_df, inputs)
        .withColumn("y_score", score)
        .drop("weights")
    )


def compute_reason_codes(
    accounts_df: DataFrame,
    coefficients_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    max_reasons: int = 2,
) -> DataFrame:
    """Return the inputs that raise each account's log-odds most above the portfolio average, per model."""
    valid_df = accounts_df.filter(has_finite_inputs(inputs))
    means = valid_df.agg(*[stable_mean(name).alias(name) for name in inputs]).first()

    def build_sort_key(name: str) -> Column:
        """Pair the negated contribution with the feature name, so one ascending sort also breaks ties by name."""
        negated_contribution = col("weights")[name] * (
            lit(means[name]).cast("double") - col(name)
        )
        return struct(negated_contribution.alias("relief"), lit(name).alias("feature"))

    top_reasons = F.slice(
        sort_array(array(*map(build_sort_key, inputs))), 1, max_reasons
    )
    return (
        with_model_weights(valid_df, coefficients_df, inputs)
        .select(
            ACCOUNT_ID,
            "model_version",
            posexplode(top_reasons).alias("place", "reason"),
        )
        .filter(col("reason.relief") < 0)
        .select(
            ACCOUNT_ID,
            "model_version",
            (col("place") + 1).alias("reason_rank"),
            "reason.feature",
            (-col("reason.relief")).alias("contribution"),
        )
    )
