"""Tests that the distributed primitives match single-task results and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    last,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from credit_signals.distributed.ranks import top_n_per_group, with_ranks
from credit_signals.distributed.running import (
    BAND,
    running_totals,
    range_partition_into_bands,
)
from credit_signals.distributed.skew import (
    broadcast_if_small,
    find_hot_keys,
    isolate_hot_keys,
    skew_aware_join,
    replicate_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

pytestmark = pytest.mark.usefixtures("tight_limits")


@pytest.fixture
def rows(table, configure):
    """Return skewed data with two hot keys (one null) and many small groups. About half of the values are tied."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    records = []
    for index in range(400):
        key = rng.choice(["big", None, f"g{index % 40}"])
        value = rng.choice([7, rng.randrange(50)])
        records.append((index, key, value, index if rng.random() < 0.02 else None))
    return table("id long, key string, value long, rare long", records).repartition(3)


def test_running_totals_match_native_window_functions(rows):
    partition_window = Window.partitionBy("key")
    running_window = partition_window.orderBy(desc("value"), "id")
    total = F.sum("value")
    latest = last("rare", ignorenulls=True)
    expected_df = rows.select(
        "id",
        total.over(running_window),
        total.over(partition_window),
        latest.over(running_window),
    )
    totals_df = running_totals(
        rows, ["key"], [desc("value"), "id"], ["value"], latest=["rare"]
    )
    assert_same_rows(
        totals_df.select("id", "running_value", "total_value", "latest_rare"),
        expected_df,
    )


def test_band_size_stays_within_limit_despite_ties(rows):
    assert (
        range_partition_into_bands(rows, ["key"], ["value", "id"])
        .groupBy(BAND)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 16
    )


def test_ranks_match_native_window_functions(rows):
    partition_window = Window.partitionBy("key")
    value_window = partition_window.orderBy("value")
    rank_cols = (
        row_number().over(partition_window.orderBy("value", "id")),
        rank().over(value_window),
        count("*").over(value_window),
    )
    assert_same_rows(
        with_ranks(rows, ["key"], "value", "id"),
        rows.select("*", *rank_cols, count("*").over(partition_window)),
    )


@pytest.mark.parametrize("short_list_limit", ["1000", "2"])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_top_n_per_group_matches_row_number_filter(
    rows, configure, short_list_limit, group
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": short_list_limit})
    order_by = [desc("value"), "id"]
    ranked_df = rows.withColumn(
        "position", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    assert_same_rows(
        top_n_per_group(rows, order_by, 5, group), ranked_df.filter("position <= 5")
    )


def test_isolate_hot_keys_preserves_all_rows(rows):
    assert set(find_hot_keys(rows, "key")) == {"big", None}
    flagged_df = isolate_hot_keys(
        rows, "key", lambda df, is_hot: df.withColumn("hot", lit(is_hot))
    )
    assert_same_rows(
        flagged_df, rows.withColumn("hot", expr("key IS NULL OR key = 'big'"))
    )


def test_skew_aware_join_matches_inner_join(rows):
    lookup_df = rows.filter("key IS DISTINCT FROM 'g1'").groupBy("key").count()
    assert_same_rows(
        skew_aware_join(rows, lookup_df, "key"), rows.join(lookup_df, "key")
    )


@pytest.mark.parametrize("size, broadcast", [(4, True), (5, False)])
def test_broadcasts_only_small_dataframes(spark, rows, configure, size, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = rows.join(broadcast_if_small(spark.range(size)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == size


def test_replicate_rows_spreads_copies_across_partitions(table):
    replicated_df = replicate_rows(
        table("name string, times long", [("flood", 1000), ("one", 1), ("none", 0)]),
        "times",
    )
    assert_same_rows(
        replicated_df.groupBy("name").count(), [("flood", 1000), ("one", 1)]
    )
    assert (
        replicated_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )
