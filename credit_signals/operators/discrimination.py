"""Exact discrimination metrics (no binning) for how well a score separates defaults from non-defaults.

The input has ``y_score`` and a ``y_true`` of 0 or 1. Metrics are derived from cumulative class counts, which
have one row per distinct score, so the order of tied rows never affects a metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from credit_signals.distributed.ranks import with_ranks
from credit_signals.distributed.running import running_totals
from credit_signals.functions.numeric import correlation
from credit_signals.schemas import ACCOUNT_ID
from credit_signals.sources.workspace import materialize

CLASSES = ("defaults", "non_defaults")


def class_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``defaults`` and ``non_defaults`` per group and distinct score."""
    return scored.groupBy(*group_cols, "y_score").agg(
        count_if(col("y_true") == 1).alias("defaults"),
        count_if(col("y_true") == 0).alias("non_defaults"),
    )


def cumulative_class_counts(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``class_counts`` with ``running_`` and ``total_`` counts per class, accumulated by descending score."""
    return running_totals(
        class_counts(scored, group_cols), group_cols, [desc("y_score")], CLASSES
    )


def concordant_pairs() -> Column:
    """Count the pairs in which the default outscores the non-default, with ties counted as half.

    This is an aggregate expression over ``cumulative_class_counts``.
    """
    return F.sum(col("non_defaults") * _count_ranked_above("defaults"))


def area_under_curve() -> Column:
    """Compute ROC AUC: the probability that a default outscores a non-default, with ties counted as half.

    This is an aggregate expression over ``cumulative_class_counts``.
    """
    return try_divide(
        concordant_pairs(), F.sum("defaults").cast("double") * F.sum("non_defaults")
    )


def max_cdf_gap() -> Column:
    """Compute the Kolmogorov-Smirnov (KS) statistic: the largest gap between the two class CDFs.

    This is an aggregate expression over ``cumulative_class_counts``.
    """
    return F.max(
        F.abs(_cumulative_share("defaults") - _cumulative_share("non_defaults"))
    )


def discrimination_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class sizes, ``auc`` and ``ks`` per group. The metrics are null unless both classes are present."""
    return (
        cumulative_class_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_class_sizes(), area_under_curve().alias("auc"), max_cdf_gap().alias("ks")
        )
    )


def cumulative_class_shares(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve: the share of each class scored at or above each distinct score."""
    shares = [_cumulative_share(name).alias(f"cum_{name}") for name in CLASSES]
    return cumulative_class_counts(scored, group_cols).select(
        *group_cols, "y_score", *CLASSES, *shares
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and its standard error, following DeLong, DeLong and Clarke-Pearson (1988)."""
    variance = _placement_variance("defaults", "non_defaults") + _placement_variance(
        "non_defaults", "defaults"
    )
    return (
        cumulative_class_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_class_sizes(),
            area_under_curve().alias("auc"),
            sqrt(variance).alias("std_error"),
        )
    )


def ks_statistic(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the KS statistic, the highest score that attains it, and both cumulative shares at that score."""

    def scaled_count(class_name: str, other_class: str) -> Column:
        return col(f"running_{class_name}").cast("decimal(18,0)") * col(
            f"total_{other_class}"
        ).cast("decimal(18,0)")

    # Compare gaps over a common denominator so that equal gaps tie exactly.
    exact_gap = F.abs(
        scaled_count("defaults", "non_defaults")
        - scaled_count("non_defaults", "defaults")
    )
    point = struct(
        exact_gap, "y_score", *[_cumulative_share(name).alias(name) for name in CLASSES]
    )
    ks_point = F.max(when(least("total_defaults", "total_non_defaults") > 0, point))
    return (
        cumulative_class_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(col("defaults") + col("non_defaults")).alias("row_count"),
            F.abs(ks_point["defaults"] - ks_point["non_defaults"]).alias("ks"),
            ks_point["y_score"].alias("ks_score"),
            *[ks_point[name].alias(f"cum_{name}") for name in CLASSES],
        )
    )


def champion_challenger(
    scored: DataFrame, champion: str = "champion", challenger: str = "challenger"
) -> DataFrame:
    """Compare two models per score date on the accounts that both scored.

    Accounts are ranked under each model, with ties given their mean rank. Spearman's correlation is the Pearson
    correlation of those ranks, and each AUC is derived from the rank sum of the defaults (Mann-Whitney U).
    """
    models = {"champion": champion, "challenger": challenger}
    version = col("model_version")
    accounts = (
        scored.filter(version.isin(*models.values()))
        .groupBy("score_date", ACCOUNT_ID)
        .agg(
            F.max("y_true").alias("y_true"),
            *[
                F.max(when(version == name, col("y_score"))).alias(role)
                for role, name in models.items()
            ],
        )
        .dropna(subset=list(models))
    )
    for role in models:
        ranked = with_ranks(materialize(accounts), ["score_date"], role, ACCOUNT_ID)
        mean_rank = (col("first_rank") + col("last_rank")) / 2
        accounts = ranked.withColumn(role, mean_rank).select(*accounts.columns)

    default_count = F.sum("y_true")

    def compute_auc(role: str) -> Column:
        u_statistic = F.sum(col(role) * col("y_true")) - default_count * (
            (default_count + 1) / 2
        )
        return try_divide(
            u_statistic, default_count.cast("double") * (count("*") - default_count)
        )

    return accounts.groupBy("score_date").agg(
        count("*").alias("accounts"),
        default_count.alias("defaults"),
        *[compute_auc(role).alias(f"{role}_auc") for role in models],
        correlation(*models).alias("rank_correlation"),
    )


def _class_sizes() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in CLASSES]


def _cumulative_share(class_name: str) -> Column:
    return try_divide(f"running_{class_name}", f"total_{class_name}")


def _count_ranked_above(class_name: str) -> Column:
    """Count the rows of a class scored above the current score, with ties counted as half."""
    return col(f"running_{class_name}") - col(class_name) / 2


def _placement_variance(class_name: str, other_class: str) -> Column:
    """Compute the sample variance of a class's DeLong placement values, divided by the class size.

    Placement values are centred on 0.5, which makes the result exactly 0 for a constant score.
    """
    placement = (
        try_divide(_count_ranked_above(other_class), f"total_{other_class}") - 0.5
    )
    class_size = F.sum(class_name).cast("double")
    total = F.sum(col(class_name) * placement)
    sum_squares = F.sum(col(class_name) * placement * placement)
    return try_divide(
        F.abs(sum_squares - try_divide(total * total, class_size)),
        class_size * (class_size - 1),
    )
