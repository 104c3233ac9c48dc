"""Tests for versioned tables, published folders, checkpoint directories and the Kafka source."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from credit_signals.errors import CreditSignalsError, NotReadyError
from credit_signals.settings import RETAINED_VERSIONS
from credit_signals.sources.files import Location
from credit_signals.sources.published import PublishedFolder, publish_partitions
from credit_signals.sources.topic import read_topic, stream_topic
from credit_signals.sources.versioned import VersionedTable, read_current_table
from credit_signals.sources.workspace import (
    materialize,
    materialized,
    get_checkpoint_dir,
)
from tests.support.builders import parse_utc
from tests.support.compare import assert_same_rows


def test_interrupted_table_publish_keeps_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(NotReadyError):
        table.read()
    table.publish(spark.range(3), "monday")
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), "tuesday"
        )
    assert table.label() == "monday"
    assert read_current_table(spark, str(tmp_path)).count() == 3
    table.publish(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [(1,), (2,)])


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None}, {2: None}, {3: "c", 1: "d"}):
        versioned_table.upsert(
            table("key int, value string", changes.items()), ["key"], compact_after=2
        )
        expected |= changes
        assert_same_rows(read_current_table(spark, str(tmp_path)), expected.items())
    assert len({Path(file).parent for file in versioned_table.read().inputFiles()}) == 2


def test_retention_removes_only_superseded_versions_written_by_current_job(
    spark, tmp_path, configure
):
    configure({RETAINED_VERSIONS.key: "1"})
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.publish(spark.range(size))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v00000001",
        "v00000003",
        "v00000004",
    ]


def test_interrupted_folder_publish_keeps_previous_rows(spark, tmp_path):
    path = str(tmp_path / "features")
    original_move_to = Location.move_to
    folder = PublishedFolder(spark, path)
    folder.publish(spark.range(3), "monday")

    def fail_between_renames(source, target):
        if target.path == path:
            raise ConnectionError("cluster lost")
        original_move_to(source, target)

    with mock.patch.object(Location, "move_to", fail_between_renames), pytest.raises(
        ConnectionError
    ):
        folder.publish(spark.range(5), "tuesday")
    assert read_current_table(spark, path).count() == 3
    with pytest.raises(PySparkException):
        folder.publish(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), "wednesday"
        )
    assert (folder.label(), spark.read.parquet(path).count()) == ("monday", 3)


def test_publish_partitions_overwrites_only_partitions_in_input(spark, table, tmp_path):
    for rows in (
        [("old", 1, "a/b"), ("old", 1, "c"), ("old", 2, "c")],
        [("new", 1, "a/b")],
    ):
        publish_partitions(
            table("value string, day int, model string", rows),
            str(tmp_path),
            ["day", "model"],
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        [("new", 1, "a/b"), ("old", 1, "c"), ("old", 2, "c")],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(CreditSignalsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    "read, kind", [(read_topic, "read"), (stream_topic, "readStream")]
)
def test_kafka_records_are_converted_to_messages(table, read, kind):
    # Mock the connector with synthetic records; the second payload is not valid UTF-8.
    records_df = table(
        "key binary, value binary, partition int, offset long, timestamp timestamp",
        [
            (None, "café".encode(), 2, 40, parse_utc("2024-04-03")),
            (None, b"\xff", 2, 41, parse_utc("2024-04-03")),
        ],
    )
    session = mock.Mock(conf=records_df.sparkSession.conf)
    connector = getattr(session, kind).format
    connector.return_value.options.return_value.load.return_value = records_df

    arrival_time = datetime(2024, 4, 3)
    assert_same_rows(
        read(session, "kafka://a:9092,b:9092/payments"),
        [(2, 40, arrival_time, "café"), (2, 41, arrival_time, "�")],
    )
    connector.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
    }
    assert (
        expected_options.items()
        <= connector.return_value.options.call_args.kwargs.items()
    )


def test_kafka_uri_requires_topic(spark):
    with pytest.raises(CreditSignalsError, match="SERVERS/TOPIC"):
        read_topic(spark, "kafka://a:9092")
