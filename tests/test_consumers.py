"""Tests for consumer groups, empty batches, live streams and windows."""

import json
import logging
import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
    make_table_df,
    utc,
)
from tillflow.sources.files import write_csv
from tillflow.sources.group_offsets import OffsetStore
from tillflow.sources.message_log import ParquetLog
from tillflow.streaming import places, tweet_kpi
from tillflow.streaming.consumer import Consumer, deliver_records, deliveries
from tillflow.streaming.hashtags import SlidingHashtagWindows
from tillflow.streaming.runner import TriggerConfig, run_stream
from tillflow.streaming.tweet_quality import quarantine_tweets

START = utc("2020-04-09 09:00")


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def log(spark, tmp_path):
    (tmp_path / "log").mkdir()
    return ParquetLog(spark, f"{tmp_path}/log")


def append_records(log, topic, *offsets, partition=0, value="{}", seconds=0):
    base_row = {"topic": topic, "partition_no": partition, "record_value": value}
    rows = [
        base_row | {"record_offset": offset, "record_ts": at(seconds)}
        for offset in offsets
    ]
    make_table_df(log.spark, "topic_records", *rows).coalesce(1).write.parquet(
        log.path, "append"
    )


def append_tweets(spark, feed_dir, *tweets):
    rows = [
        {"lang": "de", "tweet_text": text, "received_at": at(s)} for s, text in tweets
    ]
    make_table_df(spark, "tweets", *rows).coalesce(1).write.parquet(
        str(feed_dir), "append"
    )


def read_delivered_offsets(spark, job_dir):
    return deliveries(spark, job_dir).read().select("partition_no", "record_offset")


def read_committed_offsets(store):
    return store.read().select("partition_no", "committed_offset")


def test_offsets_are_committed_only_after_batch_is_processed(
    spark, log, tmp_path, caplog
):
    def fail(batch):
        raise OSError("disk full")

    append_records(log, "t", 5, 9)
    consumer = Consumer.of_group(log, "g", ["t", "t"])
    job_dir = f"{tmp_path}/job"
    with pytest.raises(StreamingQueryException, match="disk full"):
        consumer.run(fail, job_dir)
    assert consumer.offsets(job_dir).read().isEmpty()
    with caplog.at_level(logging.INFO, "tillflow"):
        deliver_records(consumer, job_dir)
    assert_rows(read_delivered_offsets(spark, job_dir), [(0, 5), (0, 9)])
    assert_rows(read_committed_offsets(consumer.offsets(job_dir)), [(0, 10)])
    assert "batch 0: 2 records" in caplog.messages
    assert "group g read t-0 from offset 5 until 10: 2 records" in caplog.messages


def test_committed_offsets_do_not_skip_unprocessed_records(spark, log, tmp_path):
    def fail_after_first_batch(batch):
        if batch.id:
            raise OSError("disk full")

    append_records(log, "t", *range(5, 10))
    append_records(log, "t", *range(5))
    throttled_log = replace(log, files_per_batch=1)
    consumer = Consumer.of_group(
        throttled_log, "g", ["t"], offsets_path=f"{tmp_path}/offsets"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        consumer.run(fail_after_first_batch, f"{tmp_path}/first")
    deliver_records(consumer, f"{tmp_path}/second")
    assert_rows(
        read_delivered_offsets(spark, f"{tmp_path}/second"),
        [(0, offset) for offset in range(10)],
    )
    assert_rows(
        read_committed_offsets(consumer.offsets(f"{tmp_path}/second")), [(0, 10)]
    )


def test_live_consumer_commits_after_backlog_and_after_each_batch(log, tmp_path):
    consumer = Consumer.of_group(log, "g", ["t"])
    job_dir = f"{tmp_path}/job"
    commit_history = []

    def process_batch(batch):
        commit_history.append(
            collect_rows(read_committed_offsets(consumer.offsets(job_dir)))
        )
        if batch.id == 2:
            raise InterruptedError("seen enough")
        append_records(log, "t", batch.id + 1)

    append_records(log, "t", 0)
    with pytest.raises(StreamingQueryException, match="seen enough"):
        consumer.run(
            process_batch,
            job_dir,
            TriggerConfig(batch_seconds=0.3, stop_after_seconds=120),
        )
    assert commit_history == [[], [(0, 1)], [(0, 2)]]


def test_start_offsets_are_pushed_down_and_batch_is_cached(spark, log, tmp_path):
    append_records(log, "t", 3, 4)
    consumer = Consumer.of_group(log, "g", ["t"])
    plans = []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(consumer.unread(log.read(), [("g", "t", 0, 4)]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(record_offset,4\)", plan)
    consumer.run(
        lambda batch: plans.append(get_executed_plan(batch.rows.select("topic"))),
        str(tmp_path),
    )
    assert "InMemoryTableScan" in plans[0] and "ExistingRDD" not in plans[0]


def test_multi_batch_backlog_writes_each_kpi_row_once(
    spark, log, tmp_path, monkeypatch
):
    def write_csv_spy(df, *args, **options):
        row_counts.append(df.count())
        write_csv(df, *args, **options)

    row_counts, job_dir = [], f"{tmp_path}/job"
    monkeypatch.setattr(tweet_kpi, "write_csv", write_csv_spy)
    consumer = Consumer.of_group(replace(log, files_per_batch=1), "g", ["tweets"])
    for offsets, seconds in ((range(8), 0), ([8], 600), ([], 0)):
        for offset in offsets:
            append_records(
                log, "tweets", offset, value='{"lang": "en", "id": 1}', seconds=seconds
            )
        tweet_kpi.write_kpi_files(consumer, job_dir, START)
    assert row_counts == [8, 1]
    assert_rows(
        tweet_kpi.read_kpi_files(spark, job_dir).select("tweet_count"),
        [(8,)] * 8 + [(1,)],
    )


def test_committed_offsets_never_decrease(spark, tmp_path):
    store = OffsetStore(spark, str(tmp_path))
    for offset in (7, 3):
        commit = {
            "group_id": "g",
            "topic": "t",
            "partition_no": 0,
            "committed_offset": offset,
        }
        store.commit(make_table_df(spark, "group_offsets", commit))
    assert_rows(read_committed_offsets(store), [(0, 7)])


def test_rejects_invalid_start_position(log):
    with pytest.raises(ValueError, match="start must be"):
        Consumer.of_group(log, "g", ["t"], start="middle")


def test_jobs_return_empty_results_for_log_without_files(spark, log, tmp_path):
    assert quarantine_tweets(log.stream(), f"{tmp_path}/quarantine").isEmpty()
    tweet_kpi.write_kpi_files(
        Consumer.of_group(log, "g", ["t"]), f"{tmp_path}/kpi", START
    )
    assert tweet_kpi.read_kpi_files(spark, f"{tmp_path}/kpi").isEmpty()


def test_live_job_reports_idle_intervals_and_processes_new_input(spark, log, tmp_path):
    events = []

    def on_idle():
        events.append("idle")
        if len(events) == 1:
            append_records(log, "t", 0, 1)
        elif 2 in events:
            raise KeyboardInterrupt

    def record_batch_size(batch):
        events.append(batch.rows.count())

    with pytest.raises(KeyboardInterrupt):
        trigger = TriggerConfig(batch_seconds=0.3, stop_after_seconds=60)
        run_stream(log.stream(), record_batch_size, f"{tmp_path}/job", trigger, on_idle)
    assert [event for event in events if event != "idle"] == [2]
    assert not spark.streams.active
