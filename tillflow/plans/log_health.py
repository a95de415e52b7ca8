"""Message log health reports: consumer lag and offset gaps that may indicate data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.gaps import find_gaps
from tillflow.operators.joins import null_safe_left_join
from tillflow.sources.group_offsets import GROUP_PARTITION_KEYS
from tillflow.sources.tables import read_table

PARTITION_KEYS = ["topic", "partition_no"]


def offset_ranges(
    records: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each partition's start offset, exclusive end offset and record count."""
    return records.groupBy(*group_by, *PARTITION_KEYS).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        F.count("*").alias("record_count"),
    )


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread count and oldest unread timestamp per group and subscribed partition.

    Lag is measured by counting records because offsets have gaps. To avoid a join fan-out across
    consumer groups, each partition is split into segments at the committed offsets and aggregated
    in one scan. A group's lag is the sum of the segments from its committed offset onward.
    """
    boundaries = commits.groupBy(*PARTITION_KEYS).agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda offset: offset <= F.col("record_offset"))
    )
    segments = (
        null_safe_left_join(records, boundaries, PARTITION_KEYS)
        .groupBy(*PARTITION_KEYS, segment_start.alias("stretch"))
        .agg(
            (F.max("record_offset") + 1).alias("until"),
            F.count("*").alias("records"),
            F.min("record_ts").alias("oldest"),
        )
    )
    group_segments = (
        commits.select("group_id", "topic").distinct().join(segments, "topic")
    )
    committed_offset = F.col("committed_offset")
    is_unread = committed_offset.isNull() | (F.col("stretch") >= committed_offset)
    return (
        group_segments.join(commits, GROUP_PARTITION_KEYS, "full")
        .groupBy(*GROUP_PARTITION_KEYS, committed_offset)
        .agg(
            F.max("until").alias("end_offset"),
            F.sum(F.when(is_unread, F.col("records")).otherwise(0)).alias(
                "unread_records"
            ),
            F.min(F.when(is_unread, F.col("oldest"))).alias("oldest_unread"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive records in each partition."""
    gaps = find_gaps(records, PARTITION_KEYS, "record_offset")
    return gaps.withColumn("missing_count", F.col("gap_until") - F.col("gap_from"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition."""
    records = read_table(spark, data_dir, "topic_records")
    return compute_consumer_lag(records, read_table(spark, data_dir, "group_offsets"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the message log."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))
