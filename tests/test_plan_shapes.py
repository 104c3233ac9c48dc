"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from credit_signals.operators.checks import feature_checks, run_checks
from credit_signals.operators.cleaning import (
    clean_transactions_for_dates,
    filter_valid_events,
)
from credit_signals.operators.decoding import raw_transactions
from credit_signals.operators.features import account_features
from credit_signals.operators.feed_audit import reconcile_layers, audit_topic_ingestion
from credit_signals.operators.sampling import filter_trainable_rows, stratified_split
from credit_signals.operators.scoring import score_pd
from credit_signals.operators.silver_layout import judged_loads, silver_by_date
from credit_signals.periods import DateRange
from credit_signals.plans.bronze import ingest_new_messages
from credit_signals.plans.silver import build_silver
from credit_signals.queries.tables import Tables
from tests.support.builders import bronze, make_event, messages
from tests.support.plans import get_physical_plan

AS_OF = date(2024, 3, 31)
MARCH_RANGE = DateRange.trailing(AS_OF)


@pytest.fixture(autouse=True)
def large_table_planning(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="module")
def silver(tables, tmp_path_factory):
    return build_silver(tables.bronze(), str(tmp_path_factory.mktemp("silver")))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_ingestion_drops_already_ingested_messages_before_shuffle(spark, tmp_path):
    ingest_new_messages(messages(spark, "{}"), str(tmp_path))
    plans = []
    with mock.patch(
        "credit_signals.plans.bronze.append_layer",
        lambda df, _: plans.append(get_physical_plan(df)),
    ):
        ingest_new_messages(messages(spark, "{}", "{}"), str(tmp_path))
    _, join_node, join_inputs = plans[0].partition("BroadcastHashJoin")
    assert join_node and count_shuffles(join_inputs) == 0


def test_cleaning_parses_timestamps_once_after_filter_pushdown(tables):
    plan = get_physical_plan(clean_transactions_for_dates(tables.bronze(), MARCH_RANGE))
    assert plan.count("RLIKE") == 1
    assert "GreaterThanOrEqual(timestamp,2024-02-29)" in plan
    assert count_shuffles(plan) == 1


def test_silver_shuffles_once_and_splits_skewed_date_across_partitions(
    spark, tight_limits
):
    bronze_df = bronze(
        spark,
        *[
            make_event(n, n, 5.0, "2024-03-01" if n % 20 else "2024-03-02")
            for n in range(400)
        ]
    )
    assert [
        count_shuffles(get_physical_plan(build(bronze_df)))
        for build in (silver_by_date, judged_loads)
    ] == [1, 1]
    partitions_df = (
        silver_by_date(bronze_df).select("event_date", spark_partition_id()).distinct()
    )
    partition_counts = dict(partitions_df.groupBy("event_date").count().collect())
    assert (
        partition_counts[date(2024, 3, 1)] >= 3
        and partition_counts[date(2024, 3, 2)] == 1
    )


def test_heavily_duplicated_event_is_deduplicated_before_repartitioning(
    spark, tight_limits
):
    silver_df = silver_by_date(
        bronze(spark, *[make_event(1, 1, 5.0, "2024-03-01")] * 40)
    )
    assert (count_shuffles(get_physical_plan(silver_df)), silver_df.count()) == (2, 1)


def test_filters_do_not_repeat_json_parsing(tables):
    decoded_df = raw_transactions(tables.messages())
    assert (
        get_physical_plan(filter_valid_events(decoded_df)).count("from_json")
        == get_physical_plan(decoded_df).count("from_json")
        == 2
    )


def test_ingestion_audit_shuffles_bronze_once(tables):
    plan = get_physical_plan(audit_topic_ingestion(tables.messages(), tables.bronze()))
    assert count_shuffles(plan[plan.index("txn_messages") :]) == 1


def test_reconciliation_scans_and_parses_bronze_once(tables):
    plan = get_physical_plan(reconcile_layers(tables.bronze(), MARCH_RANGE))
    assert (plan.count("FileScan"), plan.count("RLIKE")) == (
        1,
        1,
    ) and "Join" not in plan


def test_stratified_split_scans_hashes_and_shuffles_once_after_counting_bands(tables):
    plan = get_physical_plan(stratified_split(filter_trainable_rows(tables.flagged())))
    assert (plan.count("FileScan"), plan.count("md5("), count_shuffles(plan)) == (
        1,
        1,
        1,
    )


def test_quality_checks_share_one_scan(tables):
    assert (
        get_physical_plan(
            run_checks(account_features(tables.gold()), feature_checks())
        ).count("FileScan")
        == 1
    )


def test_scoring_has_no_joins_or_shuffles(tables):
    plan = get_physical_plan(score_pd(tables.flagged(), tables.coefficients()))
    assert count_shuffles(plan) == 0 and "Join" not in plan and "from_json" not in plan
