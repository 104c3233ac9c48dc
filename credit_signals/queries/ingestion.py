"""Queries for ingesting topic messages into bronze and silver, and for auditing that ingestion."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from credit_signals.errors import QualityGateError
from credit_signals.operators import feed_audit
from credit_signals.operators.features import account_features, training_set
from credit_signals.periods import DateRange, start_of_day
from credit_signals.plans import silver
from credit_signals.plans.bronze import ingest_messages
from credit_signals.plans.lake import refresh_lake
from credit_signals.queries.tables import AS_OF, LAST_MESSAGE_DATE, Tables
from credit_signals.schemas import SILVER_COLUMNS
from credit_signals.sources.layers import append_layer, read_layer
from credit_signals.sources.workspace import create_work_folder


def raw_transactions(
    spark: SparkSession, data_dir: str, through: date = LAST_MESSAGE_DATE
) -> DataFrame:
    """Ingest the whole topic into a new bronze table, using the midnight after ``through`` as the run time."""
    run_time = start_of_day(through + timedelta(1))
    return ingest_messages(
        Tables(spark, data_dir).messages(),
        create_work_folder(spark, "bronze"),
        run_time,
    )


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unfiltered silver: every bronze row with its event time and calendar columns."""
    return silver.build_unfiltered_silver(
        Tables(spark, data_dir).bronze(), create_work_folder(spark, "silver")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned silver from the valid, deduplicated events."""
    return silver.build_silver(
        Tables(spark, data_dir).bronze(), create_work_folder(spark, "silver")
    ).select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the quarantined bronze rows with their rejection reasons."""
    lake_path = create_work_folder(spark, "lake")
    return silver.build_silver_with_quarantine(
        Tables(spark, data_dir).bronze(),
        f"{lake_path}/silver",
        f"{lake_path}/quarantine",
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, built_through: date = AS_OF
) -> DataFrame:
    """Build silver from rows ingested through ``built_through``, merge in the rest, and return merge statistics."""
    bronze = Tables(spark, data_dir).bronze()
    target = create_work_folder(spark, "silver")
    is_initial_load = col("ingested_at") < start_of_day(built_through + timedelta(1))
    silver.build_silver(bronze.filter(is_initial_load), target)
    return silver.merge_and_report(bronze.filter(~is_initial_load), target)


def lake_refresh(
    spark: SparkSession, data_dir: str, as_of: date = LAST_MESSAGE_DATE
) -> DataFrame:
    """Refresh a lake seeded with a copy of bronze and return its training set, empty if the quality gate fails."""
    tables = Tables(spark, data_dir)
    lake_path = create_work_folder(spark, "lake")
    append_layer(tables.bronze(), f"{lake_path}/bronze")
    try:
        return refresh_lake(
            tables.messages(),
            lake_path,
            as_of,
            run_time=start_of_day(as_of + timedelta(1)),
        )
    except QualityGateError:
        return training_set(
            account_features(read_layer(spark, f"{lake_path}/gold"))
        ).limit(0)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each day's bronze rows across layers for the gold window of ``as_of``."""
    return feed_audit.reconcile_layers(
        Tables(spark, data_dir).bronze(), DateRange.trailing(as_of)
    )


def topic_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested, pending and missing messages per topic partition."""
    tables = Tables(spark, data_dir)
    return feed_audit.audit_topic_ingestion(tables.messages(), tables.bronze())


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types that producers actually send."""
    return feed_audit.profile_message_fields(Tables(spark, data_dir).messages())


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs shared by distinct events."""
    return feed_audit.find_transaction_id_collisions(Tables(spark, data_dir).bronze())


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per event date."""
    return feed_audit.compute_ingestion_lag(Tables(spark, data_dir).silver())
