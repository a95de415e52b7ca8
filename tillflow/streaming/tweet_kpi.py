"""Tweet counts, retweet counts and retweet rates per quarter hour."""

import posixpath
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.functions.times import REPORTING_TIME, utc_text
from tillflow.operators.groups import sum_per_key
from tillflow.operators.layout import cached
from tillflow.operators.numbering import repeat_rows
from tillflow.plans.tweet_messages import (
    BUSINESS_HEADINGS,
    KPI_BATCH_SECONDS,
    TWEET_TOPIC,
    batch_start,
    kpi_columns,
    compute_kpi_increments,
)
from tillflow.sources.files import read_written_csv, write_csv
from tillflow.sources.message_log import open_archived_log, create_empty_log
from tillflow.sources.tables import stream_table
from tillflow.streaming import tweet_relay
from tillflow.streaming.consumer import Consumer
from tillflow.streaming.log_monitor import write_empty_batch_notice
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StateTable,
)

_COUNTS_SCHEMA = "quarter_start timestamp, tweet_count bigint, retweet_count bigint"
_RUNNING_COUNTS = StateTable(
    "figures", _COUNTS_SCHEMA, partial(sum_per_key, keys=["quarter_start"])
)
_PERIOD_COUNTS = StateTable(
    "counts",
    f"batch_start timestamp, {_COUNTS_SCHEMA}, rows bigint, last_batch bigint",
    lambda df: df.groupBy("batch_start", "quarter_start").agg(
        *(F.sum(name).alias(name) for name in ("tweet_count", "retweet_count", "rows")),
        F.max("last_batch").alias("last_batch"),
    ),
)
_KPI_FILE_SCHEMA = (
    "batch_start timestamp, event_day string, quarter_hour string, tweet_count bigint, "
    "retweet_count bigint, retweet_rate double"
)


def write_kpi_files(
    consumer: Consumer,
    folder: str,
    run_time: datetime,
    pace: TriggerConfig = AVAILABLE_NOW,
    period_seconds: int = KPI_BATCH_SECONDS,
    business_headings: bool = False,
) -> None:
    """Write one CSV row per tweet, with the KPIs for its publish period and quarter hour.

    Output under ``kpi`` is partitioned by period and sorted by quarter hour. Micro-batches only
    update the counts in the state table. Updated periods are written once the stream has caught
    up, so each is written once regardless of how many batches a backlog takes, and is rewritten
    only if a late record arrives. The tweets themselves are never shuffled.
    """
    spark = consumer.log.spark
    counts_table = _PERIOD_COUNTS.table(spark, folder)
    marker_path = posixpath.join(folder, "written.json")
    filesystem.make_folder(spark, _kpi_folder(folder))

    def upsert_counts(batch: MicroBatch) -> None:
        extra_cols = F.lit(1).alias("rows"), F.lit(batch.id).alias("last_batch")
        counts_table.upsert(
            compute_kpi_increments(
                batch.rows, batch_start(period_seconds), *extra_cols
            ),
            batch.id,
        )

    def write_updated_periods() -> None:
        first_unwritten_id = filesystem.read_marker(spark, marker_path) or 0
        next_batch_id = counts_table.next_batch_id()
        if first_unwritten_id == next_batch_id:
            return
        state_df = counts_table.versions()
        updated_df = state_df.join(
            state_df.where(F.col("last_batch") >= first_unwritten_id),
            "batch_start",
            "semi",
        )
        kpi_df = _PERIOD_COUNTS.fold(updated_df).select(
            F.translate(utc_text(F.col("batch_start")), " :", "T").alias("period"),
            "batch_start",
            *kpi_columns(run_time),
            "rows",
        )
        sort_cols = ["period", "quarter_hour", "event_day"]
        with cached(kpi_df):
            # Sort by period first, or the writer adds its own unstable sort on the partition column.
            output_df = repeat_rows(kpi_df, "rows", sort_cols).sortWithinPartitions(
                *sort_cols
            )
            output_df = output_df.withColumnsRenamed(
                BUSINESS_HEADINGS if business_headings else {}
            )
            write_csv(
                output_df,
                _kpi_folder(folder),
                partition_by=sort_cols[:1],
                keep_other_partitions=True,
            )
        filesystem.write_marker(spark, marker_path, next_batch_id)

    consumer.run(
        upsert_counts,
        folder,
        pace,
        partial(write_empty_batch_notice, spark, folder),
        write_updated_periods,
    )


def read_kpi_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files written by `write_kpi_files`, regardless of their header names."""
    schema = f"{_KPI_FILE_SCHEMA}, period string"
    return read_written_csv(spark, _kpi_folder(folder), schema).drop("period")


def follow_running_kpi(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain running counts per quarter hour across batches, with no cutoff for late tweets."""
    _RUNNING_COUNTS.follow(compute_kpi_increments(records), folder, pace)


def running_kpi(spark: SparkSession, folder: str, run_time: datetime) -> DataFrame:
    """Return the KPIs maintained by `follow_running_kpi`, one row per day and quarter hour."""
    return _RUNNING_COUNTS.table(spark, folder).read().select(*kpi_columns(run_time))


def _kpi_folder(folder: str) -> str:
    return posixpath.join(folder, "kpi")


def tweet_kpi_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the tweet topic's quarter-hour KPIs for each ten-minute period."""
    folder = filesystem.new_work_folder(spark, "kpi-files")
    consumer = Consumer.of_group(
        open_archived_log(spark, data_dir), "kpi-writer", [TWEET_TOPIC]
    )
    write_kpi_files(consumer, folder, REPORTING_TIME)
    return read_kpi_files(spark, folder)


def tweet_kpi_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tweet topic and return the final KPIs for each quarter hour."""
    folder = filesystem.new_work_folder(spark, "kpi-running")
    follow_running_kpi(open_archived_log(spark, data_dir).stream([TWEET_TOPIC]), folder)
    return running_kpi(spark, folder, REPORTING_TIME)


def tweet_feed_to_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tracked tweets to a new topic, then compute their KPIs in a separate stream."""
    log = create_empty_log(spark)
    feed_df = stream_table(spark, data_dir, "tweets")
    tracked_df = tweet_relay.filter_tracked_tweets(feed_df, tweet_relay.TRACKED_TERMS)
    relay_folder = filesystem.new_work_folder(spark, "feed-relay")
    tweet_relay.relay(
        tracked_df, tweet_relay.json_messages, log, TWEET_TOPIC, relay_folder
    )
    folder = filesystem.new_work_folder(spark, "feed-kpi")
    follow_running_kpi(log.stream([TWEET_TOPIC]), folder)
    return running_kpi(spark, folder, REPORTING_TIME)
