"""Insert-only merges into partitioned, deduplicated event tables."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from credit_signals.distributed.bloom import bloom_capacity, bloom_prefilter
from credit_signals.functions.event_time import hour_start
from credit_signals.schemas import EVENT_DEDUP_KEY
from credit_signals.sources.files import Location
from credit_signals.sources.layers import append_layer
from credit_signals.sources.workspace import materialized


def insert_new_events(
    events: DataFrame, path: str, partition_by: str
) -> dict[str, int]:
    """Deduplicate ``events``, keeping the earliest ``ingested_at``, and append those not already in the table.

    All other columns, including ``event_timestamp`` and ``partition_by``, must be derived from the six event fields.
    Only the partitions that ``events`` touches are read, and existing files are never modified. The merge is
    idempotent: it checks against the table itself, so a repeated or interrupted merge can safely be rerun.

    Returns the input row count per partition, including duplicates, keyed by the partition value as a string.
    """
    with materialized(deduplicate_with_counts(events)) as distinct_events:
        return insert_distinct_events(distinct_events, path, partition_by)


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``ingested_at`` and its occurrence count in ``copies``."""
    key_columns = [name for name in events.columns if name != "ingested_at"]
    counted = events.groupBy(*key_columns).agg(
        F.min("ingested_at").alias("ingested_at"), count("*").alias("copies")
    )
    return counted.select(*events.columns, "copies")


def insert_distinct_events(
    distinct_events: DataFrame, path: str, partition_by: str
) -> dict[str, int]:
    """Like ``insert_new_events``, but takes the materialized output of ``deduplicate_with_counts``."""
    by_hour = distinct_events.groupBy(
        col(partition_by).cast("string").alias("partition"),
        _event_hour_key().alias("hour"),
    )
    hours = by_hour.agg(
        count("*").alias("events"), F.sum("copies").alias("copies")
    ).collect()
    existing_partitions = set(Location(distinct_events.sparkSession, path).names())
    hours_to_check = [
        hour
        for hour in hours
        if f"{partition_by}={hour.partition}" in existing_partitions
    ]
    new_events = distinct_events.drop("copies")
    if hours_to_check:
        join_condition = [
            col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
            for name in EVENT_DEDUP_KEY
        ]
        candidates = _possible_matches(
            new_events, hours_to_check, f"{path}/{partition_by}="
        )
        new_events = new_events.alias("new").join(
            candidates.alias("stored"), join_condition, "left_anti"
        )
    append_layer(new_events, path, partition_by)
    input_counts = Counter()
    for hour in hours:
        input_counts[hour.partition] += hour.copies
    return dict(input_counts)


def _event_hour_key() -> Column:
    return unix_seconds(hour_start("event_timestamp"))


def _possible_matches(
    events: DataFrame, hours: Sequence[Row], folder_prefix: str
) -> DataFrame:
    """Return a superset of the stored rows matching ``events``, whose size scales with ``events``, not the table.

    Late-arriving events are few but span many hours, so stored rows in those hours are prefiltered with a Bloom
    filter on the incoming ids. The highest-volume hours, which exceed the filter's capacity, are read in full.
    """
    spark = events.sparkSession
    hours_by_size = sorted(hours, key=lambda hour: hour.events)
    capacity = bloom_capacity(spark)
    n_sparse_hours = sum(
        total <= capacity for total in accumulate(hour.events for hour in hours_by_size)
    )
    sparse_hours = hours_by_size[:n_sparse_hours]
    dense_hours = hours_by_size[n_sparse_hours:]

    def read_partitions(selected_hours: Sequence[Row]) -> DataFrame:
        paths = sorted({folder_prefix + hour.partition for hour in selected_hours})
        return spark.read.schema(
            events.select(*EVENT_DEDUP_KEY, "event_timestamp").schema
        ).parquet(*paths)

    is_dense = _event_hour_key().isin([hour.hour for hour in dense_hours])
    n_late = sum(hour.events for hour in sparse_hours)
    prefiltered = bloom_prefilter(
        read_partitions(sparse_hours).filter(~is_dense),
        events.filter(~is_dense),
        "transaction_id",
        n_late,
    )
    return (
        prefiltered.union(read_partitions(dense_hours).filter(is_dense))
        if dense_hours
        else prefiltered
    )
