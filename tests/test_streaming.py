"""Test that the streaming jobs neither lose nor duplicate records across restarts and batch replays."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from credit_signals.errors import CreditSignalsError
from credit_signals.plans.bronze import ingest_messages
from credit_signals.plans.lake import refresh_lake
from credit_signals.schemas import MESSAGE_SCHEMA
from credit_signals.settings import BATCH_FILES
from credit_signals.sources.files import Location
from credit_signals.sources.layers import append_layer, read_layer, read_layer_stream
from credit_signals.sources.versioned import VersionedTable, read_current_table
from credit_signals.streaming import feed
from tests.support.builders import bronze, make_event, gold, messages, parse_utc
from tests.support.compare import assert_same_rows

SMALL_EVENT = make_event(1, 1, 10.0, "2024-03-31T12:00:00")
LARGE_EVENT = make_event(2, 1, 60.0, "2024-03-31T13:00:00")
LATE_EVENT = make_event(3, 1, 80.0, "2024-03-22", "M2")
NEXT_DAY_EVENT = make_event(5, 3, 7.0, "2024-04-01")
LARGE_EVENT_DUPLICATE = (*LARGE_EVENT[:6], parse_utc("2024-06-01"))


class StreamHarness:
    """Run a streaming job against its own input, target and checkpoint directories."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.schema = schema
        self.job = job
        self.inbox, self.target, self.checkpoint = (
            str(base_dir / name) for name in ("inbox", "target", "checkpoint")
        )

    def run(self, input_df=None):
        if input_df is not None:
            append_layer(input_df.coalesce(1), self.inbox)
        query = self.job(
            read_layer_stream(self.spark, self.inbox, self.schema),
            self.target,
            self.checkpoint,
        )
        query.awaitTermination()
        return query.lastProgress

    def run_and_crash_after(self, patch_target, attr_name, input_df):
        """Inject a failure between the batch's last write and its commit, then restart to replay the batch."""
        original_write = getattr(patch_target, attr_name)

        def write_then_fail(*args):
            original_write(*args)
            raise ConnectionError("cluster lost")

        with mock.patch.object(patch_target, attr_name, write_then_fail), pytest.raises(
            StreamingQueryException, match="lost"
        ):
            self.run(input_df)
        self.run()


def test_ingests_each_message_exactly_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, feed.ingest_incremental)
    stream.run(messages(spark, SMALL_EVENT, "ping"))
    stream.run()
    stream.run(messages(spark, SMALL_EVENT, first_offset=5))
    ingested_df = read_layer(spark, stream.target).filter("ingested_at IS NOT NULL")
    assert_same_rows(
        ingested_df.select("topic_offset", "transaction_id"),
        [(0, 1), (1, None), (5, 1)],
    )


def test_batch_stream_and_refresh_share_bronze_across_a_crash(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, feed.ingest_incremental)
    stream.target = str(tmp_path / "lake/bronze")
    batch_df, backlog_df, stream_df, refresh_df = (
        messages(spark, make_event(n, n, 5.0, "2024-03-30"), first_offset=n)
        for n in range(4)
    )
    ingest_messages(batch_df, stream.target)
    append_layer(backlog_df, stream.inbox)
    stream.run_and_crash_after(Location, "move_to", stream_df)
    training_df = refresh_lake(refresh_df, str(tmp_path / "lake"), date(2024, 3, 31))
    for layer_df in (read_layer(spark, stream.target), training_df):
        assert_same_rows(layer_df.select("account_id"), [(0,), (1,), (2,), (3,)])


def test_rejects_target_with_file_sink_metadata_log(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(CreditSignalsError, match="hide new files"):
        ingest_messages(messages(spark, SMALL_EVENT), str(tmp_path))


def test_ingests_backlog_in_multiple_micro_batches(spark, tmp_path, configure):
    configure({BATCH_FILES.key: "1"})
    stream = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, feed.ingest_incremental)
    append_layer(messages(spark, SMALL_EVENT), stream.inbox)
    stream.run(messages(spark, LARGE_EVENT, first_offset=1))
    assert (
        read_layer(spark, stream.target).select("ingested_at").distinct().count() == 2
    )


def test_query_with_trigger_interval_keeps_running(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    target_path = str(tmp_path / "target")
    append_layer(messages(spark, SMALL_EVENT), input_path)
    source_df = read_layer_stream(spark, input_path, MESSAGE_SCHEMA)
    query = feed.ingest_incremental(
        source_df,
        target_path,
        str(tmp_path / "checkpoint"),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_layer(messages(spark, LARGE_EVENT, first_offset=1), input_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_layer(spark, target_path).count() == 2


def test_silver_and_quarantine_have_no_duplicates_after_replay(spark, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")

    def start_query(source_df, target_path, checkpoint_path):
        return feed.stream_clean_transactions(
            source_df, target_path, quarantine_path, checkpoint_path
        )

    stream = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, start_query)
    stream.run(messages(spark, SMALL_EVENT, SMALL_EVENT, "ping"))
    stream.run_and_crash_after(
        feed,
        "insert_new_events",
        messages(spark, SMALL_EVENT, LATE_EVENT, "pong", first_offset=3),
    )
    assert_same_rows(
        read_layer(spark, stream.target).select("transaction_id"), [(1,), (3,)]
    )
    assert_same_rows(
        read_layer(spark, quarantine_path).select("topic_offset", "value"),
        [(2, "ping"), (5, "pong")],
    )


def test_feed_health_does_not_double_count_after_replay(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, feed.stream_feed_health)
    stream.run(messages(spark, SMALL_EVENT, " "))
    stream.run_and_crash_after(
        VersionedTable,
        "upsert",
        messages(spark, SMALL_EVENT, LATE_EVENT, "ping", first_offset=2),
    )
    counts_df = read_current_table(spark, stream.target)
    assert_same_rows(counts_df, [(datetime(2024, 4, 1, 10), 5, 1, 1, 0, 0, 0, 1, 2)])
