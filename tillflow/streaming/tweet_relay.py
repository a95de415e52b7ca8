"""Relay the live tweet feed to the message log."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.strings import characters, contains_any
from tillflow.operators.joins import count_by
from tillflow.operators.layout import repartition_small_scan
from tillflow.plans.tweet_messages import tweet_message
from tillflow.sources.message_log import (
    MessageLog,
    as_messages,
    create_empty_log,
    publish_with_retries,
)
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

# Default search terms and the message key used to publish the feed.
TRACKED_TERMS = ("banane", "#promo")
FEED_KEY = "1"

TEXT_TOPIC = "tweet-text"
ELEMENT_TOPIC = "tweet-elements"


def filter_tracked_tweets(tweets: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return tweets whose text contains any of the terms as a substring."""
    return tweets.where(contains_any(F.col("tweet_text"), terms))


def text_messages(tweets: DataFrame) -> DataFrame:
    """Build one message per tweet, with the tweet text as its value."""
    return as_messages(tweets, F.col("tweet_text"), FEED_KEY)


def json_messages(tweets: DataFrame) -> DataFrame:
    """Serialize each tweet as a JSON message using the tweet topic's schema."""
    return as_messages(tweets, tweet_message(), FEED_KEY)


def element_messages(tweets: DataFrame) -> DataFrame:
    """Explode tweets into one message per element, building keyed and unkeyed output in one pass.

    Unkeyed messages contain the characters of the text. Keyed messages contain the same
    characters, followed by the contributor IDs and the characters of the language code.
    """
    text_chars = characters(F.col("tweet_text"))
    contributors = F.coalesce(F.col("contributors").cast("array<string>"), F.array())
    all_elements = F.concat(text_chars, contributors, characters(F.col("lang")))
    message_structs = [
        F.struct(
            F.lit(key).cast("string").alias("record_key"), elements.alias("elements")
        )
        for key, elements in ((None, text_chars), (FEED_KEY, all_elements))
    ]
    return (
        repartition_small_scan(tweets)
        .select(F.inline(F.array(*message_structs)))
        .select("record_key", F.explode("elements").alias("record_value"))
        .dropna(subset="record_value")
    )


def relay(
    tweets: DataFrame,
    to_messages: Callable[[DataFrame], DataFrame],
    log: MessageLog,
    topic: str,
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Publish a stream of tweets to a topic in micro-batches. Empty batches publish nothing."""

    def publish_batch(batch: MicroBatch) -> None:
        publish_with_retries(log, to_messages(batch.rows), topic, batch.key)

    run_stream(tweets, publish_batch, folder, trigger)


def tweet_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text of each tracked tweet to a new topic and return the topic's messages."""
    log = create_empty_log(spark)
    tweets = filter_tracked_tweets(
        stream_table(spark, data_dir, "tweets"), TRACKED_TERMS
    )
    relay(tweets, text_messages, log, TEXT_TOPIC, new_work_folder(spark, "text-relay"))
    return log.read([TEXT_TOPIC]).select("topic", "record_key", "record_value")


def tweet_elements_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the elements of every tweet to a new topic and count messages by key and value."""
    log = create_empty_log(spark)
    tweets = stream_table(spark, data_dir, "tweets")
    relay(
        tweets,
        element_messages,
        log,
        ELEMENT_TOPIC,
        new_work_folder(spark, "element-relay"),
    )
    return count_by(
        log.read([ELEMENT_TOPIC]), ["record_key", "record_value"], "message_count"
    )
