"""Tests that streaming results are unaffected by incremental input and replayed micro-batches."""

import shutil
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, remove_last_commit
from tillflow.functions.times import REPORTING_TIME
from tillflow.operators.joins import count_by
from tillflow.sources.message_log import ParquetLog
from tillflow.sources.tables import SCHEMAS, read_table, stream_parquet, table_path
from tillflow.streaming import (
    consumer,
    consumer_sql,
    hashtags,
    hashtags_sql,
    log_monitor,
    log_monitor_sql,
    order_topic,
    order_topic_sql,
    places,
    places_sql,
    tweet_audience,
    tweet_audience_sql,
    tweet_kpi,
    tweet_kpi_sql,
    tweet_quality,
    tweet_quality_sql,
    tweet_relay,
    tweet_relay_sql,
)


class StreamReplayHarness:
    """Feeds the edge-case tables to a job one file at a time, out of timestamp and offset order."""

    def __init__(self, spark, data_dir: str, root: Path) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.inbox = root / "in"
        self.folder = str(root / "job")
        self.inbox.mkdir()
        self.log = ParquetLog(spark, str(self.inbox))
        self.output_log = ParquetLog(spark, str(root / "published"))

    def feed(self):
        return stream_parquet(self.spark, str(self.inbox), SCHEMAS["tweets"])

    def run(self, job, table: str = "topic_records"):
        """Run the job after each input file is added.

        For all but the last file, simulate a crash between the writes and the checkpoint commit.
        """
        *first_files, last_file = sorted(
            Path(table_path(self.data_dir, table)).iterdir()
        )
        for path in first_files:
            shutil.copy(path, self.inbox)
            job()
            remove_last_commit(self.folder)
        shutil.copy(last_file, self.inbox)
        job()
        return job()

    def follow(self, job, topic: str | None = "tweets"):
        return self.run(lambda: job(self.log.stream(topic and [topic]), self.folder))

    def expect(self, result_df, sql: str) -> None:
        assert_matches_sql(result_df, sql, self.data_dir)


@pytest.fixture
def stage(spark, odd_dir, tmp_path):
    return StreamReplayHarness(spark, odd_dir, tmp_path)


def test_kpi_files(spark, stage):
    reader = consumer.Consumer.of_group(stage.log, "kpi", ["tweets"])
    stage.run(lambda: tweet_kpi.write_kpi_files(reader, stage.folder, REPORTING_TIME))
    stage.expect(
        tweet_kpi.read_kpi_files(spark, stage.folder),
        tweet_kpi_sql.TWEET_KPI_STREAM_JOB,
    )
    for period_dir in Path(stage.folder, "kpi").glob("period=*"):
        lines_per_file = [
            path.read_text().splitlines()[1:]
            for path in sorted(period_dir.glob("part-*"))
        ]
        quarter_hours = [
            line.split(",")[2] for lines in lines_per_file for line in lines
        ]
        assert quarter_hours == sorted(quarter_hours)


def test_running_kpi(spark, stage):
    stage.follow(tweet_kpi.follow_running_kpi)
    kpi_df = tweet_kpi.running_kpi(spark, stage.folder, REPORTING_TIME)
    stage.expect(kpi_df, tweet_kpi_sql.TWEET_KPI_RUNNING)


def test_places(spark, stage):
    reader = consumer.Consumer.of_group(stage.log, "loader", ["places"])
    stage.run(lambda: places.consume_places(reader, stage.folder))
    stored_df = places.get_places_table(spark, stage.folder).read()
    stage.expect(stored_df.drop("topic"), places_sql.PLACE_CONSUMER_JOB)
    assert (
        places.summarize_offset_coverage(stored_df)
        .where("stored_rows = distinct_offsets")
        .count()
        == 2
    )


def test_consumer_groups_resume_from_committed_offsets(spark, stage):
    offsets_df = read_table(spark, stage.data_dir, "group_offsets")
    reader = consumer.Consumer(
        stage.log, offsets_df.select("group_id", "topic").distinct()
    )
    reader.offsets(stage.folder).commit(offsets_df)
    stage.run(lambda: consumer.deliver_records(reader, stage.folder))
    stage.expect(
        consumer.deliveries(spark, stage.folder).read(), consumer_sql.CONSUMER_RESUME
    )


def test_order_cells(spark, stage):
    cells_df = read_table(spark, stage.data_dir, "order_cells")
    records_df = stage.log.stream(["orderline"])
    stage.run(
        lambda: order_topic.upsert_order_cells(records_df, cells_df, stage.folder)
    )
    stored_df = order_topic.upserted_orders(spark, stage.folder)
    stage.expect(stored_df, order_topic_sql.ORDER_TOPIC_UPSERT)


def test_city_report(spark, stage):
    stage.follow(order_topic.follow_city_report, "orderline")
    report_df = order_topic.city_report(spark, stage.folder)
    stage.expect(report_df, order_topic_sql.ORDER_TOPIC_CITY_REPORT)


def test_offset_ranges(spark, stage):
    stage.follow(log_monitor.follow_offset_ranges, topic=None)
    ranges_df = log_monitor.recorded_offset_ranges(spark, stage.folder)
    stage.expect(ranges_df, log_monitor_sql.BATCH_OFFSET_RANGES)


def test_empty_batch_notices(spark, stage):
    stage.follow(log_monitor.watch_for_silence)
    stage.expect(
        log_monitor.silences(spark, stage.folder), log_monitor_sql.EMPTY_BATCH_NOTICES
    )


def test_first_deliveries(spark, stage):
    stage.follow(tweet_quality.follow_first_deliveries)
    first_deliveries_df = tweet_quality.first_deliveries(spark, stage.folder)
    stage.expect(first_deliveries_df, tweet_quality_sql.TWEET_FIRST_DELIVERIES)


def test_quarantine(stage):
    rejected_df = stage.follow(tweet_quality.quarantine_tweets)
    stage.expect(rejected_df, tweet_quality_sql.TWEET_REJECTS_STREAM)


def test_department_activity(spark, stage):
    stage.follow(tweet_audience.follow_postal_codes)
    addresses_df = read_table(spark, stage.data_dir, "addresses")
    activity_df = tweet_audience.compute_department_activity(addresses_df, stage.folder)
    stage.expect(activity_df, tweet_audience_sql.TWEET_DEPARTMENT_ACTIVITY)


def test_hashtag_windows(spark, stage):
    windows = hashtags.SlidingHashtagWindows()
    stage.run(lambda: windows.follow(stage.feed(), stage.folder), "tweets")
    stage.expect(
        windows.read(spark, stage.folder), hashtags_sql.FRENCH_HASHTAG_WINDOW_JOB
    )


def test_element_relay(stage):
    relay_args = (
        tweet_relay.element_messages,
        stage.output_log,
        "elements",
        stage.folder,
    )
    stage.run(lambda: tweet_relay.relay(stage.feed(), *relay_args), "tweets")
    counts_df = count_by(
        stage.output_log.read(), ["record_key", "record_value"], "message_count"
    )
    stage.expect(counts_df, tweet_relay_sql.TWEET_ELEMENTS_RELAY_JOB)


def test_feed_to_kpi_pipeline(spark, stage, tmp_path):
    tracked_df = tweet_relay.filter_tracked_tweets(stage.feed(), ["banane", "#promo"])
    relay_args = (tweet_relay.json_messages, stage.output_log, "tweets", stage.folder)

    def run_pipeline():
        tweet_relay.relay(tracked_df, *relay_args)
        tweet_kpi.follow_running_kpi(
            stage.output_log.stream(["tweets"]), f"{tmp_path}/kpi"
        )

    stage.run(run_pipeline, "tweets")
    kpi_df = tweet_kpi.running_kpi(spark, f"{tmp_path}/kpi", REPORTING_TIME)
    stage.expect(kpi_df, tweet_kpi_sql.TWEET_FEED_TO_KPI)
