"""End-to-end refresh of all lake layers, from new topic messages to the training set."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from credit_signals.operators.checks import feature_checks
from credit_signals.operators.features import account_features
from credit_signals.operators.layer_checks import FEATURE_CONTRACT, contract_checks
from credit_signals.periods import WINDOW_DAYS
from credit_signals.plans.bronze import ingest_messages
from credit_signals.plans.features import (
    build_training_set,
    filter_gold_by_date,
    publish_if_valid,
)
from credit_signals.plans.gold import publish_gold
from credit_signals.plans.progress import RunAttempt
from credit_signals.plans.silver import build_silver
from credit_signals.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from credit_signals.sources.layers import read_layer
from credit_signals.sources.published import PublishedFolder


def refresh_lake(
    messages: DataFrame,
    lake_path: str,
    as_of: date,
    days: int = WINDOW_DAYS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append ``messages`` to bronze, rebuild each downstream layer in order, and return the training set.

    The layers are the ``bronze``, ``silver``, ``gold``, ``features`` and ``training_set`` directories under
    ``lake_path``; gold is partitioned by date. An interrupted refresh resumes at the first incomplete layer.
    A failed contract or feature check raises ``QualityGateError`` and leaves downstream layers unchanged.
    """
    spark = messages.sparkSession
    bronze_path, silver_path, gold_path, training_path = (
        f"{lake_path}/{name}" for name in ("bronze", "silver", "gold", "training_set")
    )
    features_table = PublishedFolder(spark, f"{lake_path}/features")

    def publish_features() -> None:
        features = account_features(
            filter_gold_by_date(read_layer(spark, gold_path), as_of)
        )
        publish_if_valid(
            features,
            [*contract_checks(features, FEATURE_CONTRACT), *feature_checks()],
            features_table,
            str(as_of),
        )

    with RunAttempt(spark, f"{lake_path}/_progress", f"{as_of}_{days}d") as attempt:
        attempt.once("bronze", lambda: ingest_messages(messages, bronze_path, run_time))
        attempt.once(
            "silver",
            lambda: build_silver(
                read_layer(spark, bronze_path, BRONZE_SCHEMA), silver_path
            ),
        )
        attempt.once(
            "gold",
            lambda: publish_gold(
                read_layer(spark, silver_path, SILVER_SCHEMA), gold_path, as_of, days
            ),
        )
        attempt.once("features", publish_features)
        attempt.once(
            "training_set",
            lambda: build_training_set(features_table.read(), training_path),
        )
    return read_layer(spark, training_path)
