"""Build the silver layer from bronze, by full refresh or incremental merge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, zeroifnull

from credit_signals.functions.money import money_sum
from credit_signals.operators.cleaning import (
    to_silver,
    clean_transactions,
    filter_valid_events,
)
from credit_signals.operators.silver_layout import (
    select_accepted_rows,
    judged_loads,
    select_rejected_rows,
    silver_by_date,
)
from credit_signals.schemas import BRONZE_COLUMNS, SILVER_SCHEMA, require_columns
from credit_signals.sources.event_tables import insert_new_events
from credit_signals.sources.layers import read_layer, overwrite_layer
from credit_signals.sources.small_tables import create_small_df
from credit_signals.sources.workspace import materialized


def build_silver(bronze: DataFrame, target: str) -> DataFrame:
    """Overwrite silver with the cleaned events from ``bronze``, partitioned by event date, and return it."""
    return overwrite_layer(
        silver_by_date(bronze), target, "event_date", rebalance=False
    )


def build_unfiltered_silver(bronze: DataFrame, target: str) -> DataFrame:
    """Overwrite silver with every row of ``bronze`` plus derived time columns, and return it."""
    return overwrite_layer(clean_transactions(bronze, strict=False), target)


def build_silver_with_quarantine(
    bronze: DataFrame, target: str, quarantine_path: str
) -> DataFrame:
    """Build silver like ``build_silver``, overwrite ``quarantine_path`` with the rejected rows, and return them."""
    with materialized(judged_loads(bronze)) as classified_df:
        overwrite_layer(
            select_accepted_rows(classified_df), target, "event_date", rebalance=False
        )
        return overwrite_layer(select_rejected_rows(classified_df), quarantine_path)


def merge_into_silver(bronze_batch: DataFrame, target: str) -> dict[str, int]:
    """Insert events from ``bronze_batch`` that are not yet in silver. Returns valid input row counts by event date."""
    require_columns(bronze_batch, BRONZE_COLUMNS, "bronze")
    return insert_new_events(
        to_silver(filter_valid_events(bronze_batch)), target, "event_date"
    )


def merge_and_report(bronze_batch: DataFrame, target: str) -> DataFrame:
    """Run ``merge_into_silver`` and report existing, inserted and skipped rows and post-merge spend per event date."""
    spark = bronze_batch.sparkSession
    existing_files = set(read_layer(spark, target, SILVER_SCHEMA).inputFiles())
    input_counts = create_small_df(
        spark,
        merge_into_silver(bronze_batch, target).items(),
        "day string, rows_offered long",
    )
    silver = read_layer(spark, target, SILVER_SCHEMA)
    # The merge is append-only, so file names distinguish inserted rows from existing ones in a single scan.
    new_files = sorted(
        {file.rpartition("/")[2] for file in set(silver.inputFiles()) - existing_files}
    )
    by_date = silver.withColumn(
        "is_new", col("_metadata.file_name").isin(new_files)
    ).groupBy("event_date")
    merge_stats = by_date.agg(
        count_if(~col("is_new")).alias("rows_before"),
        count_if("is_new").alias("rows_inserted"),
        money_sum("amount").alias("spend_after"),
    )
    return merge_stats.join(
        input_counts, col("event_date").cast("string") == col("day"), "left"
    ).select(
        "event_date",
        "rows_before",
        "rows_inserted",
        (zeroifnull("rows_offered") - col("rows_inserted")).alias("rows_skipped"),
        "spend_after",
    )
