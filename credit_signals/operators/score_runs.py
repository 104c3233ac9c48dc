"""Validation, risk ranking and run-over-run comparison of delivered scoring runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, struct, when

from credit_signals.distributed.ranks import top_n_per_group, with_ranks
from credit_signals.distributed.running import running_totals
from credit_signals.distributed.skew import broadcast_if_small
from credit_signals.functions.columns import is_true
from credit_signals.functions.numeric import (
    is_valid_label,
    is_probability,
    stable_mean,
    stable_variance,
    has_multiple_values,
)
from credit_signals.functions.risk_rules import GRADE_THRESHOLDS, risk_grade
from credit_signals.operators.layer_checks import DEFAULT_RATE_BOUNDS
from credit_signals.operators.transitions import (
    assign_date_pairs,
    compute_transition_matrix,
)
from credit_signals.schemas import ACCOUNT_ID, SCORE_RUN_KEY


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``y_score`` is a valid probability."""
    return scores_df.filter(is_probability("y_score"))


def filter_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Keep the rows with a valid score and a known outcome."""
    return filter_valid_scores(scores_df).filter(is_valid_label("y_true"))


def deduplicate_account_scores(scores_df: DataFrame) -> DataFrame:
    """Return one valid score per run and account, keeping the highest as the most conservative."""
    return (
        filter_valid_scores(scores_df)
        .groupBy(*SCORE_RUN_KEY, ACCOUNT_ID)
        .agg(F.max("y_score").alias("y_score"))
    )


def check_pd_distribution(
    scores_df: DataFrame,
    group_cols: Sequence[str] = SCORE_RUN_KEY,
    bounds: tuple[float, float] = DEFAULT_RATE_BOUNDS,
) -> DataFrame:
    """Summarise each run's valid scores, and check that they vary and have a mean within ``bounds``."""
    valid_score = when(is_probability("y_score"), col("y_score"))
    return scores_df.groupBy(*group_cols).agg(
        count(valid_score).alias("valid_rows"),
        (count("*") - count(valid_score)).alias("invalid_rows"),
        F.min(valid_score).alias("min_pd"),
        F.max(valid_score).alias("max_pd"),
        stable_mean(valid_score).alias("mean_pd"),
        stable_variance(valid_score).alias("variance_pd"),
        is_true(
            stable_mean(valid_score).between(*bounds) & has_multiple_values(valid_score)
        ).alias("passed"),
    )


def rank_by_risk(scores_df: DataFrame) -> DataFrame:
    """Rank each run's accounts by descending score, breaking ties by ascending account id."""
    return with_ranks(
        deduplicate_account_scores(scores_df),
        SCORE_RUN_KEY,
        "y_score",
        ACCOUNT_ID,
        descending=True,
    ).select(
        *SCORE_RUN_KEY,
        ACCOUNT_ID,
        "y_score",
        col("position").alias("risk_position"),
        (col("last_rank") / col("group_rows")).alias("share_at_or_above"),
    )


def get_riskiest_accounts(scores_df: DataFrame, n: int = 20) -> DataFrame:
    """Return each run's ``n`` riskiest accounts, with their most recent earlier score from the same model."""
    ranked_df = top_n_per_group(
        deduplicate_account_scores(scores_df),
        [desc("y_score"), ACCOUNT_ID],
        n,
        SCORE_RUN_KEY,
    )
    top_df = broadcast_if_small(
        ranked_df.withColumnRenamed("position", "risk_position")
    )
    history_df = filter_valid_scores(scores_df).select(
        "model_version", ACCOUNT_ID, struct("score_date", "y_score").alias("scoring")
    )
    earlier_score = when(col("scoring.score_date") < col("score_date"), col("scoring"))
    return (
        history_df.join(top_df, ["model_version", ACCOUNT_ID])
        .groupBy(*SCORE_RUN_KEY, "risk_position", ACCOUNT_ID, "y_score")
        .agg(F.max(earlier_score)["y_score"].alias("previous_score"))
    )


def compute_score_stability(scores_df: DataFrame) -> DataFrame:
    """Compare each run's valid scores with those of the same model's previous run.

    ``distribution_gap`` is the exact two-sample Kolmogorov-Smirnov distance.
    """
    run_pair_key = ["to_date", "model_version", "from_date"]
    counts_df = (
        _pair_consecutive_runs(
            filter_valid_scores(scores_df), filter_valid_scores(scores_df)
        )
        .groupBy(*run_pair_key, "y_score")
        .agg(count_if(~col("opens")).alias("now"), count_if("opens").alias("before"))
    )
    cdf_gap = col("running_now") / col("total_now") - col("running_before") / col(
        "total_before"
    )
    return (
        running_totals(counts_df, run_pair_key, ["y_score"], ["now", "before"])
        .groupBy(*run_pair_key)
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("before").alias("previous_rows"),
            (F.sum(col("now") * col("y_score")) / F.sum("now")).alias("mean_pd"),
            (F.sum(col("before") * col("y_score")) / F.sum("before")).alias(
                "previous_mean_pd"
            ),
            F.max(F.abs(cdf_gap)).alias("distribution_gap"),
        )
        .withColumnsRenamed({"to_date": "score_date", "from_date": "previous_date"})
    )


def compute_score_migration(
    scores_df: DataFrame, thresholds: Sequence[float] = GRADE_THRESHOLDS
) -> DataFrame:
    """Compute the risk grade transition matrix between each model's consecutive runs; grade 0 means unscored."""
    graded_df = filter_valid_scores(scores_df).withColumn(
        "grade", risk_grade("y_score", thresholds)
    )
    return compute_transition_matrix(
        _pair_consecutive_runs(graded_df, scores_df), ["model_version"], "grade"
    ).select(
        "model_version",
        "from_date",
        col("from_state").alias("from_grade"),
        col("to_state").alias("to_grade"),
        "to_date",
        "accounts",
        "from_share",
    )


def _pair_consecutive_runs(df: DataFrame, run_source_df: DataFrame) -> DataFrame:
    """Assign the rows of ``df`` to pairs of consecutive runs per model, using the runs found in ``run_source_df``."""
    model_window = Window.partitionBy("model_version").orderBy("score_date")
    adjacent_dates = {
        "previous": lag("score_date").over(model_window),
        "following": lead("score_date").over(model_window),
    }
    runs_df = (
        run_source_df.select(*SCORE_RUN_KEY).distinct().withColumns(adjacent_dates)
    )
    return assign_date_pairs(
        df.join(broadcast_if_small(runs_df), list(SCORE_RUN_KEY)),
        "score_date",
        "previous",
        "following",
    )
