"""Message log monitoring: offset ranges per period and idle period detection."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.functions.numbers import floor_divide
from tillflow.operators.gaps import find_gaps
from tillflow.plans.log_health import PARTITION_KEYS, offset_ranges
from tillflow.plans.tweet_messages import KPI_BATCH_SECONDS, TWEET_TOPIC, batch_start
from tillflow.sources.message_log import open_archived_log
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StateTable,
    run_stream,
)

# Operators rely on this notice text and file name to detect an idle topic.
EMPTY_BATCH_NOTICE = "Aucun événement n'a été receptionné dans le quart d'heure"
NOTICE_FILE = "notice.csv"


def _merge_offset_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("batch_start", *PARTITION_KEYS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("record_count").alias("record_count"),
    )


_OFFSET_RANGES = StateTable(
    "ranges",
    "batch_start timestamp, topic string, partition_no int, from_offset bigint, "
    "until_offset bigint, record_count bigint",
    _merge_offset_ranges,
)
_ACTIVE_PERIODS = StateTable(
    "periods", "period_no bigint", lambda periods: periods.distinct()
)


def write_empty_batch_notice(spark: SparkSession, folder: str) -> None:
    """Overwrite the job's notice file. Its modification time shows when inactivity was detected."""
    filesystem.write_text(
        spark, posixpath.join(folder, NOTICE_FILE), EMPTY_BATCH_NOTICE + "\n"
    )


def follow_offset_ranges(
    records: DataFrame,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    period_seconds: int = 15,
) -> None:
    """Track the offset range received by each partition in each period."""
    table = _OFFSET_RANGES.table(records.sparkSession, folder)

    def upsert_ranges(batch: MicroBatch) -> None:
        table.upsert(offset_ranges(batch.rows, ["batch_start"]), batch.id)

    offsets = records.select(
        batch_start(period_seconds), *PARTITION_KEYS, "record_offset"
    )
    run_stream(offsets, upsert_ranges, folder, pace)


def recorded_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges recorded by `follow_offset_ranges`."""
    return _OFFSET_RANGES.table(spark, folder).read()


def watch_for_silence(
    records: DataFrame,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    period_seconds: int = KPI_BATCH_SECONDS,
) -> None:
    """Track active periods, and write the notice on a period gap or an empty batch or run."""
    table = _ACTIVE_PERIODS.table(records.sparkSession, folder)
    notify = partial(write_empty_batch_notice, records.sparkSession, folder)

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.id)
        incoming = table.versions(since=batch.id)
        existing = table.versions(before=batch.id)
        if incoming.isEmpty() or _has_period_gap(incoming, existing):
            notify()

    period_no = floor_divide(F.unix_seconds("record_ts"), period_seconds)
    run_stream(
        records.select(period_no.alias("period_no")),
        process_batch,
        folder,
        pace,
        notify,
    )


def _has_period_gap(incoming: DataFrame, existing: DataFrame) -> bool:
    """Return whether a batch skips a period after the latest stored one, ignoring late records."""
    latest_period = existing.agg(F.max("period_no"))
    new_periods = incoming.where(
        F.coalesce(F.col("period_no") > latest_period.scalar(), F.lit(True))
    )
    expected_count = F.max("period_no") - F.min("period_no") + 1
    return bool(
        new_periods.union(latest_period)
        .agg(F.count("period_no") < expected_count)
        .first()[0]
    )


def silences(
    spark: SparkSession, folder: str, period_seconds: int = KPI_BATCH_SECONDS
) -> DataFrame:
    """Return one row per gap between the active periods recorded by `watch_for_silence`."""
    gaps = find_gaps(_ACTIVE_PERIODS.table(spark, folder).versions(), [], "period_no")
    return gaps.select(
        F.timestamp_seconds(F.col("gap_from") * period_seconds).alias("silent_from"),
        F.timestamp_seconds(F.col("gap_until") * period_seconds).alias("silent_until"),
        (F.col("gap_until") - F.col("gap_from")).alias("empty_batches"),
        F.lit(EMPTY_BATCH_NOTICE).alias("notice"),
    )


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset range of each log partition for each 15-second batch."""
    folder = filesystem.new_work_folder(spark, "offset-ranges")
    follow_offset_ranges(open_archived_log(spark, data_dir).stream(), folder)
    return recorded_offset_ranges(spark, folder)


def empty_batch_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more empty ten-minute batches in the tweet topic."""
    folder = filesystem.new_work_folder(spark, "silences")
    watch_for_silence(open_archived_log(spark, data_dir).stream([TWEET_TOPIC]), folder)
    return silences(spark, folder)
