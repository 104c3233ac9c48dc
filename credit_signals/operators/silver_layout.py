"""Deduplicate bronze and partition it by event date for writing, in a single shuffle.

A small sample estimates each date's size. Each date is salted into slices in proportion to its share of the rows.
The salt is a hash of the deduplication key, so duplicates reach the same task and small dates end up in one file.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    unix_date,
    xxhash64,
)

from credit_signals.distributed.skew import replicate_rows, hash_repartition
from credit_signals.functions.columns import flag, nested_literal
from credit_signals.functions.draws import SEED
from credit_signals.functions.event_time import event_date, parse_event_time
from credit_signals.operators.cleaning import (
    to_silver,
    enforce_types,
    rejection_reason,
    filter_valid_events,
)
from credit_signals.schemas import (
    BRONZE_COLUMNS,
    EVENT_FIELDS,
    EVENT_DEDUP_KEY,
    LANDED_AMOUNT,
    require_columns,
)
from credit_signals.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Sets the sampling rate: an event at the hot-key threshold is expected to appear this many times in the sample.
_HOT_KEY_SAMPLE_COUNT = 100
_NULL_DAY_SENTINEL = -(2**31)
_EVENT_KEY_COLUMNS = ("day", "slice", *EVENT_DEDUP_KEY, "amount", "event_timestamp")


def silver_by_date(bronze: DataFrame) -> DataFrame:
    """Return the rows of ``clean_transactions``, partitioned so that writing by event date needs no further shuffle."""
    partitioned_df = _repartition_events(
        bronze, filter_valid_events(_select_bronze_columns(bronze))
    )
    return to_silver(
        partitioned_df.groupBy(*_EVENT_KEY_COLUMNS).agg(
            F.min("ingested_at").alias("ingested_at")
        )
    )


def judged_loads(bronze: DataFrame) -> DataFrame:
    """Return one row per event (valid or not) and load, with its row count in ``copies``.

    ``is_accepted`` marks the earliest load of each valid event, from which silver keeps one row.
    """
    partitioned_df = _repartition_events(
        bronze, enforce_types(_select_bronze_columns(bronze))
    )
    loads_df = partitioned_df.groupBy(*_EVENT_KEY_COLUMNS, "ingested_at").agg(
        F.sum("copies").alias("copies")
    )
    is_first_load = col("ingested_at").eqNullSafe(
        F.min("ingested_at").over(Window.partitionBy(*_EVENT_KEY_COLUMNS))
    )
    return loads_df.withColumn(
        "is_accepted", is_first_load & rejection_reason().isNull()
    ).drop("day", "slice")


def select_accepted_rows(loads_df: DataFrame) -> DataFrame:
    """Return the clean silver rows from the output of ``judged_loads``."""
    return to_silver(loads_df.filter("is_accepted"))


def select_rejected_rows(loads_df: DataFrame) -> DataFrame:
    """Return the rejected bronze rows, each with its ``reason``, from the output of ``judged_loads``."""
    rejected_df = loads_df.withColumns(
        {
            "reason": coalesce(rejection_reason(), lit("replay")),
            "amount": col(LANDED_AMOUNT),
            "copies": col("copies") - flag(col("is_accepted")),
        }
    )
    return replicate_rows(
        rejected_df.select(*BRONZE_COLUMNS, "reason", "copies"), "copies"
    )


def _select_bronze_columns(bronze: DataFrame) -> DataFrame:
    require_columns(bronze, BRONZE_COLUMNS, "bronze")
    return bronze.select(*BRONZE_COLUMNS)


def _repartition_events(bronze: DataFrame, typed_df: DataFrame) -> DataFrame:
    """Repartition ``typed_df``, the typed rows of ``bronze``, by ``day`` and ``slice``.

    Each output row represents ``copies`` identical rows. Identical rows are pre-aggregated in an extra shuffle
    only if some event has too many duplicates for one task.
    """
    spark = bronze.sparkSession
    hot_key_threshold = HOT_KEY_ROWS.of(spark)
    sample_rate = min(1.0, _HOT_KEY_SAMPLE_COUNT / hot_key_threshold)
    day = coalesce(unix_date(event_date("event_timestamp")), lit(_NULL_DAY_SENTINEL))
    sample_counts_df = (
        bronze.select(*EVENT_FIELDS)
        .sample(sample_rate, SEED)
        .groupBy(*EVENT_FIELDS)
        .count()
    )
    parsed_df = sample_counts_df.withColumn(
        "event_timestamp", parse_event_time("timestamp")
    )
    day_stats = (
        parsed_df.groupBy(day.alias("day"))
        .agg(F.sum("count").alias("rows"), F.max("count").alias("copies"))
        .collect()
    )

    events_df = typed_df.withColumn("copies", lit(1))
    if any(stats.copies > sample_rate * hot_key_threshold for stats in day_stats):
        events_df = typed_df.groupBy(*typed_df.columns).agg(count("*").alias("copies"))
    # Size each slice at half an average partition, since several slices can hash to the same partition.
    rows_per_slice = (
        sum(stats.rows for stats in day_stats) / SHUFFLE_PARTITIONS.of(spark) / 2
    )
    slices_by_day = {
        stats.day: math.ceil(stats.rows / rows_per_slice)
        for stats in day_stats
        if stats.rows > rows_per_slice
    }
    slice_count_map = map_from_arrays(
        *[
            nested_literal(list(items), "array<int>")
            for items in (slices_by_day, slices_by_day.values())
        ]
    )
    num_slices = coalesce(try_element_at(slice_count_map, day), lit(1))
    salted_df = events_df.withColumns(
        {"day": day, "slice": pmod(xxhash64(*EVENT_DEDUP_KEY), num_slices)}
    )
    return hash_repartition(salted_df, "day", "slice")
