"""Tests for multi-stage pipelines: failure handling, resuming after an interruption, and reruns."""

from datetime import date

import pytest

from credit_signals.errors import QualityGateError
from credit_signals.plans.daily_run import run_daily_chain
from credit_signals.plans.lake import refresh_lake
from credit_signals.plans.progress import RunAttempt
from credit_signals.plans.topic_run import USABLE_MARKER, run_topic_to_metrics
from credit_signals.sources.layers import read_layer
from tests.support.builders import make_event, gold, messages, make_snapshot
from tests.support.compare import assert_same_rows
from tests.support.folders import list_parquet_files, stopped_at

ABSENT, BROKEN, TINY, SOUND = (date(2024, 3, day) for day in (1, 2, 3, 4))


@pytest.fixture
def run(spark, table, tmp_path):
    """Return a daily pipeline runner over gold data where only the ten stressed accounts on ``SOUND`` later default."""
    valid_snapshots = [
        make_snapshot(account_id, SOUND, 50_000.0 if account_id < 10 else 50.0, 1)
        for account_id in range(40)
    ]
    snapshots_df = gold(
        spark,
        make_snapshot(1, BROKEN, count=-1),
        make_snapshot(30, TINY),
        *valid_snapshots,
    )
    notices_df = table(
        "account_id long, default_date date",
        [(account_id, date(2024, 9, 1)) for account_id in range(10)],
    )
    return lambda day: run_daily_chain(snapshots_df, notices_df, str(tmp_path), day)


def list_written_partitions(directory):
    return {file.parent.name for file in list_parquet_files(directory)}


@pytest.mark.parametrize(
    "day, status, outputs",
    [
        (ABSENT, "not_ready", set()),
        (BROKEN, "gate_failed", set()),
        (TINY, "one_class", {"features", "training_set", "sample"}),
    ],
)
def test_failed_stage_blocks_downstream_stages(run, tmp_path, day, status, outputs):
    assert run(day).status == status
    assert list_written_partitions(tmp_path) == outputs | {"status"}


def test_interrupted_run_resumes_and_rerun_overwrites_only_its_date(run, tmp_path):
    run_dir = tmp_path / str(SOUND)
    run(TINY)
    other_date_files = list_parquet_files(tmp_path)
    with stopped_at("credit_signals.plans.daily_run.judge_holdout"):
        run(SOUND)
    completed_stage_files = list_parquet_files(run_dir)
    assert list_written_partitions(run_dir) == {
        "features",
        "training_set",
        "sample",
        "coefficients",
    }

    resumed = run(SOUND)
    assert (resumed.status, resumed.stressed, resumed.defaults, resumed.auc) == (
        "done",
        10,
        10,
        1.0,
    )
    assert completed_stage_files < list_parquet_files(run_dir)

    assert run(SOUND) == resumed
    assert completed_stage_files.isdisjoint(list_parquet_files(run_dir))
    assert other_date_files < list_parquet_files(tmp_path)


def test_failed_rerun_writes_status_and_removes_stale_metrics(
    spark, table, run, tmp_path
):
    assert run(SOUND).status == "done"
    empty_notices_df = table("account_id long, default_date date", [])
    run_daily_chain(
        gold(spark, make_snapshot(1, SOUND)), empty_notices_df, str(tmp_path), SOUND
    )
    assert list_written_partitions(tmp_path / str(SOUND)) == {
        "features",
        "training_set",
        "sample",
        "status",
    }
    assert_same_rows(
        read_layer(spark, f"{tmp_path}/{SOUND}/status").select("status", "auc"),
        [("one_class", None)],
    )


def test_topic_run_resumes_ingests_exactly_once_and_marks_only_valid_models_usable(
    spark, tmp_path
):
    lake_path = str(tmp_path)
    process_date = date(2024, 4, 1)
    later_date = date(2024, 9, 1)
    messages_df = messages(
        spark,
        *[
            make_event(n, n, 45_000.0 if n % 3 == 0 else 50.0, "2024-03-30")
            for n in range(900)
        ],
    )
    with stopped_at("credit_signals.plans.topic_run.build_silver"):
        run_topic_to_metrics(messages_df, lake_path, process_date)
    result = run_topic_to_metrics(messages_df, lake_path, process_date)
    assert (result.status, result.bronze_rows, result.gold_rows, result.stressed) == (
        "done",
        900,
        900,
        300,
    )
    assert (
        run_topic_to_metrics(messages_df, lake_path, later_date).status == "not_ready"
    )
    assert [
        marker.parent.name for marker in tmp_path.glob(f"models/*/{USABLE_MARKER}")
    ] == [str(process_date)]

    with stopped_at("credit_signals.plans.topic_run.publish_gold"):
        run_topic_to_metrics(messages_df, lake_path, process_date)
    assert not (tmp_path / f"models/{process_date}").exists()
    assert (
        read_layer(spark, f"{lake_path}/bronze").count()
        == read_layer(spark, f"{lake_path}/silver").count()
        == 900
    )


def test_lake_refresh_resumes_reruns_and_preserves_features_on_quality_gate_failure(
    spark, tmp_path
):
    lake_path = str(tmp_path)
    as_of = date(2024, 3, 31)
    messages_df = messages(
        spark,
        make_event(1, 1, 45_000.0, "2024-03-30"),
        make_event(2, 2, 5.0, "2024-03-02"),
        "ping",
    )
    expected = [(1, 45_000.0, 1, 45_000.0, 0, 1), (2, 5.0, 1, 5.0, 0, 0)]
    with stopped_at("credit_signals.plans.lake.publish_gold"):
        refresh_lake(messages_df, lake_path, as_of)
    completed_layer_files = list_parquet_files(tmp_path)

    assert_same_rows(refresh_lake(messages_df, lake_path, as_of), expected)
    assert completed_layer_files < list_parquet_files(tmp_path)
    assert read_layer(spark, f"{lake_path}/bronze").count() == 3

    assert_same_rows(refresh_lake(messages_df, lake_path, as_of), expected)
    assert read_layer(spark, f"{lake_path}/bronze").count() == 6

    with pytest.raises(QualityGateError):
        refresh_lake(messages_df, lake_path, date(2030, 1, 1))
    assert_same_rows(read_layer(spark, f"{lake_path}/training_set"), expected)


def test_interrupted_attempt_is_not_resumed_after_a_different_run(spark, tmp_path):
    executed_runs = []

    def build_gold_then_fail(run_id):
        with pytest.raises(ConnectionError), RunAttempt(
            spark, str(tmp_path), run_id
        ) as attempt:
            attempt.once("gold", lambda: executed_runs.append(run_id))
            raise ConnectionError("cluster lost")

    for run_id in ("monday", "monday", "tuesday", "monday"):
        build_gold_then_fail(run_id)
    assert executed_runs == ["monday", "tuesday", "monday"]
