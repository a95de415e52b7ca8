"""Streaming commands that write their checkpoint and results to ``--output``.

They run until interrupted or, with ``--once``, until all available data has been processed.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.order_messages import ORDER_TOPIC
from tillflow.plans.tweet_messages import KPI_BATCH_SECONDS, TWEET_TOPIC
from tillflow.settings import Settings
from tillflow.sources.tables import SCHEMAS, stream_parquet
from tillflow.streaming import (
    log_monitor,
    order_topic,
    spool,
    tweet_audience,
    tweet_quality,
)
from tillflow.streaming import tweet_relay as relay
from tillflow.streaming.consumer import Consumer, deliver_records
from tillflow.streaming.hashtags import EventTimeHashtagWindows, SlidingHashtagWindows
from tillflow.streaming.places import PLACE_TOPIC, consume_places
from tillflow.streaming.runner import AVAILABLE_NOW, TriggerConfig
from tillflow.streaming.tweet_kpi import (
    follow_running_kpi,
    running_kpi,
    write_kpi_files,
)

# Jobs whose only input is a record stream, with their default topics, keyed by result name.
_RESULT_STREAMS = {
    "running-kpi": (follow_running_kpi, [TWEET_TOPIC]),
    "authors": (tweet_audience.follow_authors, [TWEET_TOPIC]),
    "postal-codes": (tweet_audience.follow_postal_codes, [TWEET_TOPIC]),
    "first-deliveries": (tweet_quality.follow_first_deliveries, [TWEET_TOPIC]),
    "quarantine": (tweet_quality.quarantine_tweets, [TWEET_TOPIC]),
    "silences": (log_monitor.watch_for_silence, [TWEET_TOPIC]),
    "city-report": (order_topic.follow_city_report, [ORDER_TOPIC]),
    "offset-ranges": (log_monitor.follow_offset_ranges, None),
}
_MESSAGE_FORMATTERS = {
    "text": relay.text_messages,
    "json": relay.json_messages,
    "elements": relay.element_messages,
}


def tweet_kpi(
    spark: SparkSession,
    settings: Settings,
    *,
    group: str,
    output: str,
    topics: Sequence[str] = (TWEET_TOPIC,),
    start: str = "earliest",
    offsets: str | None = None,
    run_time: datetime | None = None,
    batch_seconds: int = KPI_BATCH_SECONDS,
    business_headings: bool = False,
    once: bool = False,
) -> None:
    """Write 15-minute tweet and retweet KPIs as CSV, with one directory per batch interval."""
    consumer = _create_consumer(spark, settings, group, topics, start, offsets)
    run_time = run_time or datetime.now(timezone.utc)
    trigger = _build_trigger(batch_seconds, once)
    write_kpi_files(
        consumer, output, run_time, trigger, batch_seconds, business_headings
    )


def place_consumer(
    spark: SparkSession,
    settings: Settings,
    *,
    group: str,
    output: str,
    topics: Sequence[str] = (PLACE_TOPIC,),
    start: str = "earliest",
    offsets: str | None = None,
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Write place messages as typed rows and commit the consumed offsets."""
    consumer = _create_consumer(spark, settings, group, topics, start, offsets)
    consume_places(consumer, output, _build_trigger(batch_seconds, once))


def order_consumer(
    spark: SparkSession,
    settings: Settings,
    *,
    group: str,
    output: str,
    topics: Sequence[str] = (ORDER_TOPIC,),
    start: str = "earliest",
    offsets: str | None = None,
    batch_seconds: float = 2,
    once: bool = False,
) -> None:
    """Write each message with its log position and commit the consumed offsets."""
    consumer = _create_consumer(spark, settings, group, topics, start, offsets)
    deliver_records(consumer, output, _build_trigger(batch_seconds, once))


def order_upsert(
    spark: SparkSession,
    settings: Settings,
    *,
    cells: str,
    output: str,
    topics: Sequence[str] = (ORDER_TOPIC,),
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Upsert order messages into a copy of a Parquet cell table."""
    records_df = settings.message_log(spark).stream(topics)
    cells_df = spark.read.parquet(cells)
    order_topic.upsert_order_cells(
        records_df, cells_df, output, _build_trigger(batch_seconds, once)
    )


def follow(
    spark: SparkSession,
    settings: Settings,
    *,
    result: str,
    output: str,
    topics: Sequence[str] | None = None,
    batch_seconds: float = KPI_BATCH_SECONDS,
    once: bool = False,
) -> None:
    """Incrementally update the selected result from the message log.

    The results are running-kpi, authors, postal-codes, first-deliveries, quarantine and silences
    for tweets, city-report for orders, and offset-ranges for any topic.
    """
    job, default_topics = _resolve_choice(_RESULT_STREAMS, result)
    records_df = settings.message_log(spark).stream(topics or default_topics)
    job(records_df, output, _build_trigger(batch_seconds, once))


def tweet_relay(
    spark: SparkSession,
    settings: Settings,
    *,
    feed: str,
    output: str,
    terms: Sequence[str] | None = None,
    form: str = "text",
    topic: str = relay.TEXT_TOPIC,
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Stream tweets from a Parquet directory to a topic in the log configured in [log].

    With --terms, only tweets containing a term are sent. --form is text, json or elements.
    """
    tweets_df = (
        relay.filter_tracked_tweets(_read_tweet_stream(spark, feed), terms)
        if terms
        else _read_tweet_stream(spark, feed)
    )
    formatter = _resolve_choice(_MESSAGE_FORMATTERS, form)
    message_log = settings.message_log(spark)
    relay.relay(
        tweets_df,
        formatter,
        message_log,
        topic,
        output,
        _build_trigger(batch_seconds, once),
    )


def hashtag_windows(
    spark: SparkSession,
    settings: Settings,
    *,
    feed: str,
    output: str,
    language: str = SlidingHashtagWindows.language,
    length_seconds: int = SlidingHashtagWindows.length_seconds,
    slide_seconds: int = SlidingHashtagWindows.slide_seconds,
    close_after_seconds: int | None = None,
    batch_seconds: int = EventTimeHashtagWindows.batch_seconds,
    once: bool = False,
) -> None:
    """Count hashtags over sliding windows for tweets streamed from a Parquet directory.

    With --close-after-seconds, the windows use event time, and each is appended once,
    that many seconds after it ends.
    """
    window_args = (language, length_seconds, slide_seconds)
    if close_after_seconds is None:
        windows = SlidingHashtagWindows(*window_args)
    else:
        windows = EventTimeHashtagWindows(
            *window_args, batch_seconds, close_after_seconds
        )
    windows.follow(
        _read_tweet_stream(spark, feed), output, _build_trigger(batch_seconds, once)
    )


def spool_ingest(
    spark: SparkSession,
    settings: Settings,
    *,
    inbox: str,
    output: str,
    pattern: str = spool.FILE_PATTERN,
    topic: str = spool.SPOOL_TOPIC,
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Stream valid invoice lines from a directory to a topic in the log configured in [log]."""
    source = spool.Spool(spark, inbox, output, pattern)
    spool.publish_lines(
        source, settings.message_log(spark), topic, _build_trigger(batch_seconds, once)
    )


def spool_load(
    spark: SparkSession,
    settings: Settings,
    *,
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Publish valid lines to a [log] topic, using the directory and schema set in [spool]."""
    source = spool.Spool.from_settings(spark, settings)
    topic = settings.get("spool", "topic")
    spool.publish_lines(
        source, settings.message_log(spark), topic, _build_trigger(batch_seconds, once)
    )


def spool_income(
    spark: SparkSession,
    settings: Settings,
    *,
    inbox: str,
    output: str,
    pattern: str = spool.FILE_PATTERN,
    batch_seconds: float = 15,
    once: bool = False,
) -> None:
    """Aggregate income by country from invoice files as they arrive in a directory."""
    source = spool.Spool(spark, inbox, output, pattern)
    spool.follow_country_income(source, _build_trigger(batch_seconds, once))


def export_result(
    spark: SparkSession,
    settings: Settings,
    *,
    result: str,
    folder: str,
    output: str,
    addresses: str | None = None,
    run_time: datetime | None = None,
    length_seconds: int = SlidingHashtagWindows.length_seconds,
    slide_seconds: int = SlidingHashtagWindows.slide_seconds,
) -> None:
    """Export the current result from a streaming job's directory to new Parquet files.

    The results are running-kpi, authors, departments (from postal-codes, with --addresses),
    first-deliveries, silences, city-report, offset-ranges, orders, hashtag-windows and income.
    """

    def read_department_activity(spark: SparkSession, folder: str) -> DataFrame:
        if addresses is None:
            raise SystemExit("the departments need --addresses")
        return tweet_audience.compute_department_activity(
            spark.read.parquet(addresses), folder
        )

    windows = SlidingHashtagWindows(
        length_seconds=length_seconds, slide_seconds=slide_seconds
    )
    readers = {
        "running-kpi": partial(
            running_kpi, run_time=run_time or datetime.now(timezone.utc)
        ),
        "authors": tweet_audience.author_estimates,
        "departments": read_department_activity,
        "first-deliveries": tweet_quality.first_deliveries,
        "silences": log_monitor.silences,
        "city-report": order_topic.city_report,
        "offset-ranges": log_monitor.recorded_offset_ranges,
        "orders": order_topic.upserted_orders,
        "hashtag-windows": windows.read,
        "income": spool.country_income,
    }
    _resolve_choice(readers, result)(spark, folder).write.parquet(output)


def _build_trigger(batch_seconds: float, once: bool) -> TriggerConfig:
    return AVAILABLE_NOW if once else TriggerConfig(batch_seconds)


def _read_tweet_stream(spark: SparkSession, path: str) -> DataFrame:
    return stream_parquet(spark, path, SCHEMAS["tweets"])


def _create_consumer(
    spark: SparkSession,
    settings: Settings,
    group: str,
    topics: Sequence[str],
    start: str,
    offsets: str | None,
) -> Consumer:
    message_log = settings.message_log(spark)
    return Consumer.of_group(
        message_log, group, topics, start=start, offsets_path=offsets
    )


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]
