"""Univariate feature analysis: information value, label leakage and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from credit_signals.distributed.ranks import percentile_from_ranks, value_ranks
from credit_signals.functions.columns import flag, is_true
from credit_signals.functions.numeric import correlation, finite_or_null, is_valid_label
from credit_signals.operators.discrimination import discrimination_metrics
from credit_signals.schemas import (
    FEATURES,
    LABEL,
    PROCESS_DATE,
    STRESS_FLAG,
    require_columns,
)

BINS = 10
MISSING_BIN = -1

# Added to every bin count so that logarithms stay finite for empty bins.
SMOOTHING = 0.5


def check_feature_leakage(
    labelled: DataFrame,
    features: Sequence[str] = (*FEATURES, STRESS_FLAG),
    auc_bounds: tuple[float, float] = (0.1, 0.9),
) -> DataFrame:
    """Compute each feature's univariate AUC and label correlation, flagging an AUC outside ``auc_bounds``."""
    valid_rows = _filter_labelled(labelled, features)
    values = _unpivot_features(
        valid_rows, {name: _to_finite_double(name) for name in features}, LABEL
    ).filter(col("value").isNotNull())
    metrics = discrimination_metrics(
        values.withColumnsRenamed({"value": "y_score", LABEL: "y_true"}), ["feature"]
    )

    def summarize_feature(name: str) -> Column:
        value = _to_finite_double(name)
        label = when(value.isNotNull(), col(LABEL))
        return struct(
            lit(name).alias("feature"),
            count(value).alias("row_count"),
            correlation(value, label).alias("correlation"),
        )

    summaries = valid_rows.agg(
        array(*map(summarize_feature, features)).alias("summaries")
    ).select(inline("summaries"))
    is_suspect = is_true(~col("auc").between(*auc_bounds)).alias("suspect")
    return summaries.join(metrics, "feature", "left").select(
        "feature", "row_count", "auc", "correlation", is_suspect
    )


def feature_information_value(
    labelled: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the weight of evidence (WoE) per decile bin and the information value (IV) per feature."""
    valid_rows = _filter_labelled(labelled, features)
    counts = (
        _decile_bins(valid_rows, valid_rows, features, LABEL)
        .groupBy("feature", "bin")
        .agg(
            count_if(col(LABEL) == 1).alias("defaults"),
            count_if(col(LABEL) == 0).alias("non_defaults"),
        )
    )
    feature_window = Window.partitionBy("feature")

    def smoothed_share(class_name: str) -> Column:
        smoothed_count = col(class_name) + SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    return (
        counts.withColumns(
            {"bad": smoothed_share("defaults"), "good": smoothed_share("non_defaults")}
        )
        .withColumn("woe", log(col("good") / col("bad")))
        .withColumn(
            "information_value",
            F.sum((col("good") - col("bad")) * col("woe")).over(feature_window),
        )
        .drop("bad", "good")
    )


def feature_stability(
    cohorts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each later cohort's population stability index (PSI) against the earliest cohort's decile bins."""
    require_columns(cohorts, [PROCESS_DATE, *features], "the feature table")
    baseline_date = cohorts.agg(F.min(PROCESS_DATE)).first()[0]
    is_baseline = col(PROCESS_DATE) == lit(baseline_date)
    bins = range(MISSING_BIN, BINS)
    shares = [
        (count_if(col("bin") == bin_id) + SMOOTHING)
        / (count("*") + SMOOTHING * len(bins))
        for bin_id in bins
    ]
    distributions = (
        _decile_bins(cohorts, cohorts.filter(is_baseline), features, PROCESS_DATE)
        .groupBy("feature", PROCESS_DATE)
        .agg(count("*").alias("row_count"), array(*shares).alias("shares"))
        .withColumn(
            "baseline",
            first("shares").over(Window.partitionBy("feature").orderBy(PROCESS_DATE)),
        )
    )
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return distributions.filter(~is_baseline).select(
        "feature", PROCESS_DATE, "row_count", psi.alias("psi")
    )


def _filter_labelled(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    require_columns(labelled, [*features, LABEL], "the training set")
    return labelled.filter(is_valid_label(LABEL))


def _to_finite_double(name: str) -> Column:
    return finite_or_null(name).cast("double")


def _unpivot_features(
    df: DataFrame, feature_exprs: dict[str, Column], *id_cols: str
) -> DataFrame:
    """Unpivot to long format, with one (``feature``, ``value``) row per input row and feature."""
    return df.withColumns(feature_exprs).unpivot(
        list(id_cols), list(feature_exprs), "feature", "value"
    )


def _decile_bins(
    df: DataFrame, baseline: DataFrame, features: Sequence[str], id_col: str
) -> DataFrame:
    """Bin features in long format, where ``bin`` is the number of exact baseline deciles below the value."""
    ranks = value_ranks(
        _unpivot_features(
            baseline, {name: _to_finite_double(name) for name in features}
        ),
        ["feature"],
        "value",
    )
    deciles = array(
        *[percentile_from_ranks("value", 100 * step // BINS) for step in range(1, BINS)]
    )
    bin_edges = dict(ranks.groupBy("feature").agg(deciles).collect())

    def assign_bin(name: str) -> Column:
        bin_id = sum(
            (flag(col(name) > edge) for edge in bin_edges.get(name, ())), lit(0)
        )
        return when(_to_finite_double(name).isNull(), MISSING_BIN).otherwise(bin_id)

    return _unpivot_features(
        df, {name: assign_bin(name) for name in features}, id_col
    ).withColumnRenamed("value", "bin")
