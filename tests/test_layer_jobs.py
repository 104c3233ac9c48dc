"""Tests for the stored output of batch jobs after reruns, failed quality gates and interruptions."""

from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from credit_signals.errors import QualityGateError
from credit_signals.operators.checks import row_check
from credit_signals.operators.cleaning import clean_transactions
from credit_signals.operators.snapshots import (
    compute_account_totals,
    get_latest_profiles,
)
from credit_signals.periods import DateRange
from credit_signals.plans.bronze import ingest_messages, ingest_new_messages
from credit_signals.plans.features import publish_features, publish_if_valid
from credit_signals.plans.gold import (
    backfill_gold,
    merge_stress_history,
    refresh_totals,
    start_totals,
    upsert_current_profiles,
)
from credit_signals.plans.silver import (
    build_silver,
    build_unfiltered_silver,
    merge_into_silver,
)
from credit_signals.queries.tables import Tables
from credit_signals.schemas import (
    MESSAGE_POSITION_COLUMNS,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
)
from credit_signals.settings import BROADCAST_IDS
from credit_signals.sources import event_tables
from credit_signals.sources.layers import read_layer
from credit_signals.sources.published import PublishedFolder
from credit_signals.sources.versioned import VersionedTable
from credit_signals.sources.workspace import materialize
from tests.support.builders import (
    bronze,
    make_event,
    gold,
    messages,
    make_snapshot,
    parse_utc,
)
from tests.support.compare import assert_same_rows
from tests.support.folders import list_parquet_files

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
WEDNESDAY = date(2024, 3, 6)
FIRST = make_event(1, 1, 10.001, "2024-03-04")
SECOND = make_event(2, 1, 20.0, "2024-03-05", merchant=None)


def test_bronze_is_append_only(spark, tmp_path):
    ingest_messages(messages(spark, FIRST), str(tmp_path), parse_utc("2024-05-01"))
    files_before = list_parquet_files(tmp_path)
    bronze_df = ingest_messages(
        messages(spark, FIRST, None), str(tmp_path), parse_utc("2024-05-02")
    )
    assert files_before < list_parquet_files(tmp_path)
    expected = [
        (1, datetime(2024, 5, 1)),
        (1, datetime(2024, 5, 2)),
        (None, datetime(2024, 5, 2)),
    ]
    assert_same_rows(bronze_df.select("transaction_id", "ingested_at"), expected)


@pytest.mark.parametrize("build", [build_silver, build_unfiltered_silver])
def test_rebuild_overwrites_all_silver_partitions(spark, tmp_path, configure, build):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    build(bronze(spark, FIRST, SECOND), str(tmp_path))
    assert_same_rows(
        build(bronze(spark, SECOND), str(tmp_path)).select("transaction_id"), [(2,)]
    )


def test_merge_matches_rebuild_and_writes_only_partitions_with_new_events(
    spark, tmp_path
):
    target = str(tmp_path)
    replay = (*SECOND[:6], parse_utc("2024-04-09"))
    sub_cent_variant = make_event(1, 1, 10.002, "2024-03-04")
    increment = [
        replay,
        sub_cent_variant,
        sub_cent_variant,
        make_event(3, 2, 5.0, "2024-03-06"),
    ]
    build_silver(bronze(spark, FIRST, SECOND), target)
    tuesday_files = list_parquet_files(tmp_path / "event_date=2024-03-05")

    # Simulate an interrupted merge that wrote only some events, then run the full merge twice.
    for rows in (increment[:2], increment, increment):
        merge_into_silver(bronze(spark, *rows), target)

    rebuilt_df = clean_transactions(bronze(spark, FIRST, SECOND, *increment))
    assert_same_rows(read_layer(spark, target, SILVER_SCHEMA), rebuilt_df)
    assert list_parquet_files(tmp_path / "event_date=2024-03-05") == tuesday_files


def test_large_merge_candidate_count_stays_bounded_as_silver_grows(
    spark, tmp_path, configure
):
    configure({BROADCAST_IDS.key: "50"})
    find_candidates = event_tables._possible_matches
    candidate_counts = []

    def find_and_count_candidates(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    for size in (500, 5_000):
        existing = [
            make_event(n, n, 5.0, f"2024-03-0{1 + n % 5}T{n % 23:02d}:00:00")
            for n in range(size)
        ]
        increment = existing[:60] + [
            make_event(-n, n, 5.0, "2024-03-05T23:30:00") for n in range(1, 1_001)
        ]
        build_silver(
            bronze(spark, *existing, increment[-1]), target := str(tmp_path / str(size))
        )
        with mock.patch.object(
            event_tables, "_possible_matches", find_and_count_candidates
        ):
            merge_into_silver(bronze(spark, *increment), target)
        assert read_layer(spark, target).count() == size + 1_000
    assert 61 <= candidate_counts[0] <= candidate_counts[1] < 70


def test_merge_handles_extreme_timestamps(spark, tmp_path):
    bronze_df = bronze(
        spark,
        make_event(1, 1, 5.0, "9999-12-31T23:00:00-08:00"),
        make_event(2, 1, 5.0, "0001-01-01"),
    )
    for _ in range(2):
        merge_into_silver(bronze_df, str(tmp_path))
    assert (
        read_layer(spark, str(tmp_path), SILVER_SCHEMA)
        .filter("event_date IS NOT NULL")
        .count()
        == 2
    )


def test_backfill_overwrites_its_date_range_including_empty_dates(spark, tmp_path):
    target = str(tmp_path)
    with mock.patch("credit_signals.plans.gold.BACKFILL_DATES", 2):
        backfill_gold(
            clean_transactions(bronze(spark, FIRST)),
            target,
            DateRange(MONDAY, WEDNESDAY),
        )
    corrected_df = clean_transactions(
        bronze(spark, make_event(9, 2, 7.0, "2024-03-06"))
    )
    backfill_gold(corrected_df, target, DateRange(TUESDAY, WEDNESDAY))
    gold_df = read_layer(spark, target).select(
        "process_date", "account_id", "spend_30d"
    )
    assert_same_rows(gold_df, [(MONDAY, 1, 10.0), (WEDNESDAY, 2, 7.0)])


def test_incremental_totals_refresh_matches_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    silver_df = materialize(Tables(spark, awkward_dir).silver())
    totals = VersionedTable(spark, str(tmp_path))
    start_totals(silver_df, totals, MONDAY)
    for day in (TUESDAY, TUESDAY + timedelta(9)):
        refresh_totals(silver_df, totals, day)
        assert_same_rows(totals.read(), compute_account_totals(silver_df, day))
    files_before = list_parquet_files(tmp_path)
    assert_same_rows(
        refresh_totals(silver_df, totals, day).select("change_type").distinct(),
        [("same",)],
    )
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("landed", ["2024-03-04T09:00", "2024-03-03T09:00"])
def test_totals_refresh_picks_up_late_arriving_silver_rows(spark, tmp_path, landed):
    on_time_event = make_event(1, 1, 70.0, "2024-03-04", landed="2024-03-04T08:00")
    totals = VersionedTable(spark, str(tmp_path))
    start_totals(clean_transactions(bronze(spark, on_time_event)), totals, MONDAY)
    silver_df = materialize(
        clean_transactions(
            bronze(
                spark,
                on_time_event,
                make_event(2, 1, 500.0, "2024-02-04", landed=landed),
            )
        )
    )
    for day, spend in ((TUESDAY, 570.0), (WEDNESDAY, 70.0)):
        assert_same_rows(
            refresh_totals(silver_df, totals, day).select("change_type", "new_spend"),
            [("update", spend)],
        )


def test_stress_history_merge_does_not_rewrite_closed_periods(spark, tmp_path):
    history = VersionedTable(spark, str(tmp_path))
    merge_stress_history(
        gold(spark, make_snapshot(1, MONDAY), make_snapshot(1, TUESDAY, 50_000.0, 1)),
        history,
    )
    files_before = set(history.read().inputFiles())
    merge_stress_history(gold(spark, make_snapshot(1, WEDNESDAY)), history)
    rewritten_df = spark.read.parquet(*set(history.read().inputFiles()) - files_before)
    assert_same_rows(rewritten_df.select("valid_from"), [(TUESDAY,), (WEDNESDAY,)])
    assert history.read().count() == 3


def test_profile_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    snapshots_df = Tables(spark, awkward_dir).gold()
    current_profiles = VersionedTable(spark, str(tmp_path))
    for bucket in (2, 0, 1, 2):
        upsert_current_profiles(
            snapshots_df.filter(pmod(F.hash(*snapshots_df.columns), 3) == bucket),
            current_profiles,
        )
    assert_same_rows(current_profiles.read(), get_latest_profiles(snapshots_df))


def test_stress_history_merge_closes_and_opens_periods_idempotently(spark, tmp_path):
    history = VersionedTable(spark, str(tmp_path))
    merge_stress_history(
        gold(
            spark,
            make_snapshot(1, MONDAY),
            make_snapshot(2, MONDAY),
            make_snapshot(3, MONDAY),
        ),
        history,
    )
    latest_df = gold(
        spark,
        make_snapshot(1, TUESDAY),
        make_snapshot(2, TUESDAY, 50_000.0, 1),
        make_snapshot(4, TUESDAY),
    )
    expected = [
        (1, MONDAY, None, 0, 2),
        (2, MONDAY, TUESDAY, 0, 1),
        (2, TUESDAY, None, 1, 1),
        (3, MONDAY, None, 0, 1),
        (4, TUESDAY, None, 0, 1),
    ]
    for _ in range(2):
        merge_stress_history(latest_df, history)
        assert_same_rows(history.read().drop("last_seen"), expected)


def test_failed_quality_gate_keeps_previous_features(spark, tmp_path):
    snapshots_df = gold(
        spark, make_snapshot(1, MONDAY), make_snapshot(1, TUESDAY, spend=-90.0)
    )
    features = PublishedFolder(spark, str(tmp_path / "features"))
    publish_features(snapshots_df, features, MONDAY)
    files_before = list_parquet_files(tmp_path)
    for day, error_pattern in {
        TUESDAY: r"non_negative\(spend_30d\), non_negative\(spend_per",
        WEDNESDAY: "not_empty",
    }.items():
        with pytest.raises(QualityGateError, match=error_pattern):
            publish_features(snapshots_df, features, day)
    assert list_parquet_files(tmp_path) == files_before
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "features")), [(1, 90.0, 3, 30.0, 0)]
    )


@pytest.mark.parametrize("broadcast_ids", ["1", "1000"])
def test_ingestion_deduplicates_across_offset_gaps_blocks_and_partitions(
    spark, table, configure, tmp_path, broadcast_ids
):
    configure(
        {BROADCAST_IDS.key: broadcast_ids, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    first_batch = [(0, 0), (0, 63), (0, 65), (1, 64), (1, 2**40)]
    second_batch = [
        (0, 1),
        (0, 64),
        (0, 127),
        (1, 0),
        (1, 63),
        (1, 2**40 + 64),
        (2, 65),
        (2, -1),
    ]
    null_positions = [(None, 0), (0, None)]
    for positions in (
        first_batch + null_positions,
        first_batch + second_batch + null_positions,
        second_batch + first_batch,
    ):
        messages_df = table(
            MESSAGE_SCHEMA.toDDL(), [(*position, None, "{}") for position in positions]
        )
        ingest_new_messages(messages_df, f"{tmp_path}/bronze")
    assert_same_rows(
        read_layer(spark, f"{tmp_path}/bronze").select(*MESSAGE_POSITION_COLUMNS),
        first_batch + second_batch + null_positions * 2,
    )


def test_layers_write_ingested_at_statistics_regardless_of_session_config(
    spark, configure, tmp_path
):
    config_key = "spark.sql.parquet.outputTimestampType"
    configure({config_key: "INT96"})
    bronze_df = ingest_messages(
        messages(spark, make_event(1, 1, 5.0, "2024-03-01")).coalesce(1),
        f"{tmp_path}/bronze",
    )
    build_silver(bronze_df, f"{tmp_path}/silver")
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")]
    columns = [
        footer.row_group(0).column(footer.schema.names.index("ingested_at"))
        for footer in footers
    ]
    assert [(column.physical_type, column.is_stats_set) for column in columns] == [
        ("INT64", True)
    ] * 2
    assert spark.conf.get(config_key) == "INT96"


def test_publish_if_valid_computes_input_once(spark, tmp_path):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    df = spark.range(0, 5, 1, 1).mapInArrow(count_rows, "id long")
    target = PublishedFolder(spark, f"{tmp_path}/live")
    publish_if_valid(df, [row_check("negative", "id", col("id") < 0)], target)
    assert (rows_computed.value, target.read().count()) == (5, 5)
