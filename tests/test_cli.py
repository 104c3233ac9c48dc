"""Tests for the CLI, run in-process on the shared test SparkSession."""

from datetime import date

import pytest

from credit_signals.cli import main
from credit_signals.sources.layers import append_layer
from credit_signals.sources.versioned import read_current_table
from tests.support.builders import make_event, gold, messages, make_snapshot
from tests.support.compare import assert_same_rows


@pytest.fixture
def cli(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``@`` to the test's temp directory and ``%`` to the edge-case data directory."""
    return lambda command: main(
        command.replace("@", f"{tmp_path}/").replace("%", f"{awkward_dir}/").split()
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_current_table(spark, str(tmp_path / name))


@pytest.fixture
def topic(spark, tmp_path):
    events = (
        make_event(1, 1, 900.0, "2024-03-30"),
        make_event(2, 2, 5.0, "2024-03-20"),
        make_event(3, 2, -5.0, "2024-03-21"),
    )
    append_layer(messages(spark, *events), str(tmp_path / "topic"))


def test_layer_commands_run_in_sequence(cli, stored, topic):
    for command in (
        "bronze --source @topic --target @bronze --run-time 2024-03-30T12:00",
        "silver-unfiltered --source @bronze --target @typed",
        "silver --source @bronze --target @silver --quarantine @rejects",
        "silver-merge --source @bronze --target @silver --ingested-from 2024-03-30",
        "gold --source @silver --target @gold --as-of 2024-03-31 --window-days 7",
        "features --source @gold --target @features --process-date 2024-03-31",
        "training-set --source @features --target @training --sparse-ticket 800",
        "gold-totals --source @silver --target @totals --as-of 2024-03-31",
        "gold-totals --source @silver --target @totals --as-of 2024-04-25",
        "gold-backfill --source @silver --target @dated --first 2024-03-29 --last 2024-03-30",
        "gold-ready --source @dated --first 2024-03-29 --last 2024-03-30",
        "train-from-silver --source @silver --notices %default_events.parquet --target @direct --as-of 2024-03-31",
        "train-full-signal --source @dated --notices %default_events.parquet --target @full --process-date 2024-03-30",
        "gold-lineage --source @bronze --topic @topic --target @lineage --as-of 2024-03-31",
        "gold-current --source @dated --target @current",
        "stress-history --source @dated --target @history --process-date 2024-03-29",
    ):
        assert cli(command) == 0, command
    assert_same_rows(stored("training"), [(1, 900.0, 1, 900.0, 0, 1)])
    expected_counts = {
        "typed": 3,
        "silver": 2,
        "rejects": 1,
        "totals": 1,
        "dated": 3,
        "current": 2,
        "history": 1,
        "lineage": 2,
    }
    assert {name: stored(name).count() for name in expected_counts} == expected_counts


def test_lake_refresh_builds_all_layers(cli, stored, topic):
    assert cli("lake-refresh --source @topic --lake @lake --as-of 2024-03-31") == 0
    assert stored("lake/training_set").count() == 2
    assert cli("gold-ready --source @lake/gold --first 2024-03-31") == 0
    assert (
        cli("features --source @lake/gold --target @misdated --process-date 2024-04-01")
        == 1
    )


def test_release_publishes_only_plausible_models(
    cli, stored, capsys, larger_sample_dir
):
    tables = {
        "source": "gold_snapshots",
        "coefficients": "model_coefficients",
        "labelled": "labelled_features",
    }
    input_args = " ".join(
        f"--{option} {larger_sample_dir}/{name}.parquet"
        for option, name in tables.items()
    )
    command = (
        f"release {input_args} --target @release --process-date 2023-12-31 --model"
    )
    assert [cli(f"{command} logit_v2"), cli(f"{command} logit_v4")] == [0, 1]
    assert "behavioral_stress_flag: observed -" in capsys.readouterr().err
    assert_same_rows(
        stored("release/scores").select("model_version").distinct(), [("logit_v2",)]
    )
    assert stored("release/checks").count() == 20


def test_contract_violation_blocks_promotion_and_reports_count(
    spark, cli, capsys, tmp_path
):
    day = date(2024, 2, 29)
    append_layer(
        gold(spark, *[make_snapshot(account_id, day) for account_id in (1, 1, 2, 3)]),
        str(tmp_path / "dated"),
    )
    command = f"promote --source @dated --notices %default_events.parquet --lake @lake --process-date {day}"
    assert cli(f"{command} --reported-before 2025-03-01") == 1
    assert "surplus_rows: count 1, observed 0.25" in capsys.readouterr().err
    assert not list((tmp_path / "lake").rglob("*.parquet"))


def test_streaming_commands_consume_upstream_output(
    spark, cli, stored, topic, tmp_path
):
    append_layer(
        gold(spark, make_snapshot(1, date(2024, 2, 29))), str(tmp_path / "dated")
    )
    expected_counts = {
        "bronze --source @topic": 3,
        "silver --source @topic --quarantine @rejects": 2,
        "health --source @topic": 1,
        "profiles --source @bronze --as-of 2024-03-31": 2,
        "spend --source @bronze": 6,
        "alerts --source @bronze --baselines @dated": 1,
    }
    for command, expected_count in expected_counts.items():
        name = command.split()[0]
        assert (
            cli(f"stream-{command} --target @{name} --checkpoint @{name}-progress") == 0
        )
        assert stored(name).count() == expected_count


def test_label_train_and_score_commands(cli, stored):
    for command in (
        "labels --source %gold_snapshots.parquet --notices %default_events.parquet --target @labels"
        " --reported-before 2025-03-01",
        "train --source %labelled_features.parquet --target @model --proxy-labels",
        "validate-scores --source @model/train/holdout",
        "train-forest --source %labelled_features.parquet --target @forest",
        "validate-scores --source @forest/holdout",
        "score --source %labelled_features.parquet --coefficients @model/all/coefficients --target @scores",
    ):
        assert cli(command) == 0, command
    assert stored("scores").count() == 501


@pytest.mark.parametrize(
    "line, named",
    [
        (
            "gold-ready --source %gold_snapshots.parquet --first 2023-12-25",
            "2023-12-25",
        ),
        (
            "features --source %gold_snapshots.parquet --target @out --process-date 2023-12-26",
            "null_rate(spend_30d)",
        ),
        ("silver --source %pd_scores.parquet --target @out", "transaction_id"),
        ("validate-scores --source %pd_scores.parquet --pd-column pd", "present(pd)"),
        ("gold-ready --source @nowhere --first 2023-12-25", "no table"),
        (
            "gold-ready --source %gold_snapshots.parquet --first 2023-12-25 --last 2023-12-01",
            "lies after",
        ),
        (
            "topic-run --source %txn_messages.parquet --lake @lake --process-date 2020-01-01",
            "no rows for 2020-01-01",
        ),
        ("query --name nothing --data-dir %", "unknown query"),
        (
            "daily-run --source %gold_snapshots.parquet --notices %default_events.parquet --target @out"
            " --process-date 2023-12-25",
            "no rows for 2023-12-25",
        ),
    ],
)
def test_validation_failure_exits_with_error_message(cli, capsys, line, named):
    assert cli(line) == 1
    assert named in capsys.readouterr().err


@pytest.mark.parametrize(
    "line, named",
    [
        (
            "features --source @gold --target @out --process-date 31-12-2023",
            "YYYY-MM-DD",
        ),
        (
            "daily-run --source @gold --notices @notices --target @out --process-date 20231231",
            "YYYY-MM-DD",
        ),
        ("silver --source @lake/bronze --target @lake/", "--target must not"),
        (
            "silver --source @bronze --target @silver --quarantine @silver",
            "--quarantine",
        ),
    ],
)
def test_invalid_arguments_are_rejected_before_execution(cli, capsys, line, named):
    with pytest.raises(SystemExit) as exc_info:
        cli(line)
    assert exc_info.value.code == 2
    assert named in capsys.readouterr().err


def test_query_result_can_be_written_and_previewed(cli, capsys):
    assert (
        cli("--local 2 query --name check_default_rate --data-dir % --target @rates")
        == 0
    )
    assert cli("preview --source @rates --rows 1 --order-by process_date") == 0
    output = capsys.readouterr().out
    assert "2021-01-31" in output and "2021-03-31" not in output
