"""Promote date partitions through the gold, feature and training layers, enforcing each layer's data contract."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from credit_signals.errors import CheckFailure
from credit_signals.operators.checks import (
    Check,
    check_outcomes,
    feature_checks,
    findings,
)
from credit_signals.operators.features import with_stress_flag, with_features
from credit_signals.operators.labels import (
    HALF_YEAR_DAYS,
    defaults_within,
    with_default_outlook,
)
from credit_signals.operators.layer_checks import (
    FEATURE_CONTRACT,
    GOLD_CONTRACT,
    TRAINING_CONTRACT,
    check_required_columns,
    contract_checks,
    default_rate_check,
)
from credit_signals.schemas import (
    FEATURE_COLUMNS,
    LABEL,
    PROCESS_DATE,
    STRESS_FLAG,
    require_columns,
)
from credit_signals.sources.published import publish_partitions
from credit_signals.sources.small_tables import create_small_df

_RATE_CHECKS = ("null_rate", "default_rate")
_REPORT_SCHEMA = (
    "process_date date, layer string, row_count long, stressed long, defaults long, failures int, "
    "failed_check string, failed_column string, observed double, published_rows long"
)


@dataclass(frozen=True)
class PromotionResult:
    """Result for one date and layer. ``stressed`` and ``defaults`` are only counted in the training layer."""

    process_date: date
    layer: str
    row_count: int
    stressed: int | None
    defaults: int | None
    findings: list[CheckFailure]
    published_rows: int


def promote_layers(
    gold: DataFrame, notices: DataFrame, lake_path: str, reported_before: datetime
) -> list[PromotionResult]:
    """Promote each date of ``gold`` through the ``gold``, ``features`` and ``training`` layers under ``lake_path``.

    Each layer is derived from the previous layer's published data. One pass validates all dates, and a second
    publishes the valid ones. A date that fails is not promoted further, and its existing partitions are kept. The
    label is a default within six months, based on the ``notices`` reported before ``reported_before``.
    """
    require_columns(gold, [PROCESS_DATE], "dated gold")
    known_notices = notices.filter(col("reported_at") < reported_before)

    def prepare_gold(df: DataFrame) -> tuple[DataFrame, list[Check]]:
        return df, contract_checks(df, GOLD_CONTRACT)

    def prepare_features(gold_df: DataFrame) -> tuple[DataFrame, list[Check]]:
        df = with_features(gold_df).select(PROCESS_DATE, *FEATURE_COLUMNS)
        return df, [check_required_columns(df, FEATURE_CONTRACT), *feature_checks()]

    def prepare_training(features_df: DataFrame) -> tuple[DataFrame, list[Check]]:
        outlook_df = with_default_outlook(
            with_stress_flag(features_df), known_notices, col(PROCESS_DATE)
        )
        df = outlook_df.select(
            *features_df.columns,
            STRESS_FLAG,
            defaults_within(HALF_YEAR_DAYS).alias(LABEL),
        )
        return df, [check_required_columns(df, TRAINING_CONTRACT), default_rate_check()]

    results, valid_df = [], gold
    for layer, prepare in {
        "gold": prepare_gold,
        "features": prepare_features,
        "training": prepare_training,
    }.items():
        valid_df, layer_results = _promote_layer(*prepare(valid_df), lake_path, layer)
        results += layer_results
        if all(result.findings for result in layer_results):
            break
    return results


def promotions_to_df(
    spark: SparkSession, results: Sequence[PromotionResult]
) -> DataFrame:
    """Return one row per date and layer reached, with its first failed check.

    ``observed`` holds the rate for rate checks and the violation count for all others.
    """

    def get_first_failure(failures: list[CheckFailure]) -> tuple:
        if not failures:
            return None, None, None
        check, column, observed, violations = failures[0]
        return check, column, observed if check in _RATE_CHECKS else float(violations)

    rows = [
        (
            result.process_date,
            result.layer,
            result.row_count,
            result.stressed,
            result.defaults,
            len(result.findings),
        )
        + (*get_first_failure(result.findings), result.published_rows)
        for result in results
    ]
    return create_small_df(spark, rows, _REPORT_SCHEMA)


def _promote_layer(
    df: DataFrame, checks: list[Check], lake_path: str, layer: str
) -> tuple[DataFrame, list[PromotionResult]]:
    """Publish the dates that pass ``checks``, and return their published rows and a result for every date."""

    def count_flagged(flag_col: str) -> Column:
        return count_if(col(flag_col) == 1) if layer == "training" else lit(None)

    agg_exprs = [
        count("*"),
        count_flagged(STRESS_FLAG),
        count_flagged(LABEL),
        check_outcomes(checks),
    ]
    date_stats = sorted(df.groupBy(PROCESS_DATE).agg(*agg_exprs).collect())
    has_passed = col(PROCESS_DATE).isin(
        [day for day, *_, outcomes in date_stats if not findings(outcomes)]
    )
    published_df = publish_partitions(
        df.filter(has_passed), f"{lake_path}/{layer}", [PROCESS_DATE]
    )
    checked_dates_df = published_df.filter(
        col(PROCESS_DATE).isin([day for day, *_ in date_stats])
    )
    published_counts = dict(checked_dates_df.groupBy(PROCESS_DATE).count().collect())
    return published_df.filter(has_passed), [
        PromotionResult(
            day, layer, *counts, findings(outcomes), published_counts.get(day, 0)
        )
        for day, *counts, outcomes in date_stats
    ]
