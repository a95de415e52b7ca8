"""Data quality jobs for the tweet topic: quarantine invalid messages and deduplicate tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.operators.json_messages import with_parsed_message
from tillflow.plans.tweet_messages import TWEET_TOPIC, find_rejected_records
from tillflow.sources.message_log import open_archived_log
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StateTable,
    write_parquet_stream,
)

# Column order matters: it defines the sort order used to pick the earliest delivery.
_DELIVERY_COLUMNS = ("record_ts", "partition_no", "record_offset", "record_value")


def _deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    aggregated_df = tweets.groupBy("tweet_id").agg(
        F.min(F.struct(*_DELIVERY_COLUMNS)).alias("first"),
        F.sum("deliveries").alias("deliveries"),
    )
    return aggregated_df.select("tweet_id", "first.*", "deliveries").select(
        *tweets.columns
    )


_FIRST_DELIVERIES = StateTable(
    "tweets",
    "tweet_id string, partition_no int, record_offset bigint, record_ts timestamp, "
    "record_value string, deliveries bigint",
    _deduplicate_tweets,
)


def quarantine_tweets(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Write schema-invalid records with a rejection reason and return all quarantined records."""
    rejected_df = find_rejected_records(
        records.select("partition_no", "record_offset", "record_value")
    )
    return write_parquet_stream(rejected_df, folder, pace)


def follow_first_deliveries(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Deduplicate by tweet ID with no time limit, keeping the earliest record and delivery count."""
    tweets = with_parsed_message(records, "id string").select(
        F.col("message.id").alias("tweet_id"),
        *_DELIVERY_COLUMNS,
        F.lit(1).alias("deliveries")
    )
    _FIRST_DELIVERIES.follow(tweets.dropna(subset="tweet_id"), folder, pace)


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state table maintained by `follow_first_deliveries`, one row per tweet ID."""
    return _FIRST_DELIVERIES.table(spark, folder).read()


def tweet_rejects_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the tweet topic's invalid messages and return them with rejection reasons."""
    records = open_archived_log(spark, data_dir).stream([TWEET_TOPIC])
    return quarantine_tweets(records, new_work_folder(spark, "tweet-quarantine"))


def tweet_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tweet topic and return the earliest record for each tweet."""
    folder = new_work_folder(spark, "first-deliveries")
    follow_first_deliveries(
        open_archived_log(spark, data_dir).stream([TWEET_TOPIC]), folder
    )
    return first_deliveries(spark, folder)
