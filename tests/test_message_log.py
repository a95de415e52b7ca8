"""Tests for publishing to and reading from a message log."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_dense_offsets,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_rows,
    make_table_df,
    utc,
)
from tillflow import filesystem
from tillflow.plans import order_messages, order_messages_sql
from tillflow.sources import message_log
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.message_log import (
    KafkaLog,
    ParquetLog,
    as_messages,
    publish_with_retries,
)


def make_numbered_messages(spark, start, stop, key=None):
    return as_messages(spark.range(start, stop, 1, 4), F.col("id").cast("string"), key)


def make_flaky_log(spark, path, failures):
    """Return a log that writes each batch, then raises on the first ``failures`` publish calls."""
    errors = [ConnectionError("no acknowledgement")] * failures

    class FlakyLog(ParquetLog):
        def publish(self, *args):
            super().publish(*args)
            if errors:
                raise errors.pop()

    return FlakyLog(spark, str(path))


def test_publish_is_idempotent_and_offsets_are_contiguous(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path), partitions=3)
    log.publish(make_numbered_messages(spark, 0, 50), "t", "first/[a]=*")
    log.publish(make_numbered_messages(spark, 50, 80, key="1"), "t", "second")
    log.publish(make_numbered_messages(spark, 0, 50), "t", "first/[a]=*")
    log.publish(make_numbered_messages(spark, 0, 5), "_other", "second")
    records_df = log.read(["t"])
    assert_rows(
        records_df.select("record_value"), [(str(number),) for number in range(80)]
    )
    assert_dense_offsets(records_df)
    partition_counts_df = records_df.groupBy("record_key").agg(
        F.count_distinct("partition_no")
    )
    assert_rows(partition_counts_df, [(None, 3), ("1", 1)])
    assert log.read().count() == 85


def test_single_key_batch_is_written_in_parallel_and_compressed(spark, tmp_path):
    ParquetLog(spark, str(tmp_path)).publish(
        make_numbered_messages(spark, 0, 100, key="1"), "t", "batch"
    )
    data_files = list_data_files(tmp_path)
    assert len(data_files) > 1 or spark.sparkContext.defaultParallelism == 1
    assert all(path.name.endswith(".zstd.parquet") for path in data_files)


def test_publish_avoids_listing_batches_and_recovers_from_stale_markers(
    spark, tmp_path, monkeypatch
):
    log = ParquetLog(spark, str(tmp_path))
    log.publish(make_numbered_messages(spark, 0, 9), "t", "first")
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "last_matching_name")
        for batch_key in ("second", "first"):
            log.publish(make_numbered_messages(spark, 9, 20), "t", batch_key)
    for marker in ("head", "key-third"):
        filesystem.write_marker(
            spark, f"{tmp_path}/topic-t/_markers/{marker}", "0000000002=third"
        )
    log.publish(make_numbered_messages(spark, 20, 30), "t", "third")
    assert log.read().count() == 30
    assert_dense_offsets(log.read())


def test_empty_batch_writes_no_files(spark, tmp_path):
    ParquetLog(spark, str(tmp_path)).publish(
        make_numbered_messages(spark, 0, 0), "t", "batch"
    )
    assert not list(tmp_path.iterdir())


def test_task_retries_cause_no_offset_gaps_or_duplicates(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    messages_df = make_numbered_messages(spark, 0, 100)
    log = ParquetLog(spark, str(tmp_path))
    log.publish(
        messages_df.mapInArrow(fail_on_first_attempt, messages_df.schema), "t", "batch"
    )
    assert_rows(
        log.read().select("record_key", "record_value"), collect_rows(messages_df)
    )
    assert_dense_offsets(log.read())


def test_record_metadata_matches_topic_after_three_lost_acks(spark, tmp_path):
    log = make_flaky_log(spark, tmp_path, failures=3)
    orders_df = make_table_df(
        spark, "shop_orders", *[{"orderid": 2**53 + 1, "customerid": 0}] * 9
    )
    acks_df = order_messages.publish_orders_with_acks(orders_df, log)
    metadata_columns = ["topic", "partition_no", "record_offset", "record_ts"]
    assert_rows(
        acks_df.select(*metadata_columns),
        collect_rows(log.read().select(*metadata_columns)),
    )
    assert_rows(acks_df.select("orderid", "customerid"), [(2**53 + 1, 0)] * 9)
    assert_dense_offsets(acks_df)


def test_offsets_are_reassigned_after_concurrent_publish(spark, tmp_path, monkeypatch):
    def inject_concurrent_publish(*args):
        monkeypatch.undo()
        log.publish(make_numbered_messages(spark, 10, 20), "t", "other")
        return message_log.dense_numbers(*args)

    log = ParquetLog(spark, str(tmp_path))
    monkeypatch.setattr(message_log, "dense_numbers", inject_concurrent_publish)
    publish_with_retries(
        log, make_numbered_messages(spark, 0, 10), "t", "batch", pause_seconds=0
    )
    assert log.read().count() == 20
    assert_dense_offsets(log.read())


def test_publish_raises_when_retries_are_exhausted(spark, tmp_path):
    log = make_flaky_log(spark, tmp_path, failures=4)
    with pytest.raises(ConnectionError):
        publish_with_retries(
            log, make_numbered_messages(spark, 0, 1), "t", "batch", pause_seconds=0
        )


def test_order_messages_contain_all_fields_in_column_order(spark, data_dir):
    published_df = order_messages.order_publish_job(spark, data_dir)
    assert_matches_sql(
        published_df.drop("record_value"), order_messages_sql.MESSAGE_FIELDS, data_dir
    )
    for _, _, payload, *fields in collect_rows(published_df):
        assert list(json.loads(payload).items()) == list(
            zip(published_df.columns[3:], fields)
        )


def test_kafka_columns_are_mapped_on_read_and_write(spark, tmp_path):
    """Use Parquet files with the Kafka connector's schema in place of a broker."""
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    record = (None, "é".encode(), "t", 2, 7, utc("2020-04-09"))
    create_inline_dataframe(spark, [record], schema).write.parquet(f"{tmp_path}/in")
    source = KafkaLog(spark, {"path": f"{tmp_path}/in"}, format="parquet")
    assert_rows(source.read(["t"]), [("t", 2, 7, None, "é", utc("2020-04-09"))])
    KafkaLog(spark, {"path": f"{tmp_path}/out"}, format="parquet").publish(
        source.read(), "t", "k"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("key", "value"), [(None, "é")]
    )
