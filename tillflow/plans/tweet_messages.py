"""Parse messages from the tweet topic and compute KPIs per 15-minute window."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions import times
from tillflow.functions.numbers import floor_divide, percentage
from tillflow.operators.groups import sum_per_key
from tillflow.operators.json_messages import json_object, with_parsed_message
from tillflow.operators.layout import materialize, evaluate_once
from tillflow.operators.numbering import repeat_rows
from tillflow.sources.files import read_csv, write_csv
from tillflow.sources.message_log import open_archived_log

TWEET_TOPIC = "tweets"

# Tweet message fields with their JSON types, followed by the required (non-null) fields.
TWEET_FIELDS = {
    "event_date": "string",
    "id": "string",
    "text": "string",
    "lang": "string",
    "userid": "string",
    "name": "string",
    "screenName": "string",
    "location": "string",
    "followersCount": "int",
    "retweetCount": "int",
    "favoriteCount": "int",
    "Zipcode": "string",
    "ZipCodeType": "string",
    "City": "string",
    "State": "string",
}
REQUIRED_FIELDS = (
    "id",
    "userid",
    "name",
    "followersCount",
    "retweetCount",
    "favoriteCount",
)

# Languages included in the KPIs, and the reporting batch interval.
LANGUAGES = ("en", "fr")
KPI_BATCH_SECONDS = 600

# Business-facing column headers for the KPI report.
BUSINESS_HEADINGS = {
    "event_day": "Date de l'event",
    "quarter_hour": "Quart d'heure de l'event",
    "tweet_count": "Nbre de Tweets par QH",
    "retweet_count": "Nbre de Retweets par QH",
    "retweet_rate": "Niveau de ReTweet (en %)",
}


def parse_tweets(
    records: DataFrame,
    fields: Iterable[str] = TWEET_FIELDS,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Parse tweet records, filter them by language and add ``fields`` as columns.

    The new column names are lowercased, and ``event_date`` is parsed as a timestamp. Request only
    the fields you need: the others are skipped without being decoded.
    """
    fields = list(fields)
    tweets = (
        with_parsed_message(records, _schema(["lang", *fields]))
        .where(F.col("message.lang").isin(*languages))
        .select(
            *records.columns,
            *(F.col("message")[name].alias(name.lower()) for name in fields),
        )
    )
    if "event_date" in fields:
        return tweets.withColumn(
            "event_date", evaluate_once(times.parse_iso_8601(F.col("event_date")))
        )
    return tweets


def tweet_message() -> Column:
    """Serialize a live feed row as a tweet topic message. Fields missing from the feed are null."""
    field_mapping = {
        "event_date": F.col("created_at"),
        "id": F.col("status_id").cast("string"),
        "text": F.col("tweet_text"),
        "lang": F.col("lang"),
        "userid": F.col("user_id").cast("string"),
        "retweetCount": F.col("retweet_count"),
    }
    return json_object(
        *(F.lit(field_mapping.get(name)).alias(name) for name in TWEET_FIELDS)
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail schema validation, each with the first applicable ``reason``."""
    message = F.col("message")
    event_date = message["event_date"]
    has_null_required_field = F.array_contains(
        F.array(*(message[name].isNull() for name in REQUIRED_FIELDS)), True
    )
    reason = (
        F.when(message.isNull(), "not_json")
        .when(has_null_required_field, "bad_count")
        .when(
            event_date.isNotNull() & times.parse_iso_8601(event_date).isNull(),
            "bad_date",
        )
    )
    rejected_df = (
        with_parsed_message(records, _schema(["event_date", *REQUIRED_FIELDS]))
        .select(*records.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )
    # Missing and wrongly typed counts both parse to null as integers. Re-parse the few rejected
    # records with a string schema to tell them apart.
    reparsed_df = with_parsed_message(
        rejected_df, ", ".join(f"{name} string" for name in REQUIRED_FIELDS)
    )
    reason = F.when(
        message.isNotNull() & has_null_required_field, "missing_field"
    ).otherwise(F.col("reason"))
    return reparsed_df.select(*records.columns, reason.alias("reason"))


def quarter_start() -> Column:
    """Return the start of a parsed tweet's 15-minute event-time window."""
    return times.floor_time(F.col("event_date"), times.QUARTER_HOUR_SECONDS).alias(
        "quarter_start"
    )


def batch_start(batch_seconds: int) -> Column:
    """Return the start of the ``batch_seconds`` interval in which a record was published."""
    return times.floor_time(F.col("record_ts"), batch_seconds).alias("batch_start")


def is_retweeted() -> Column:
    """Return whether a parsed tweet was retweeted, treating a null count as false."""
    return F.coalesce(F.col("retweetcount") > 0, F.lit(False))


def compute_kpi_increments(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each tweet's increments to the ``tweet_count`` and ``retweet_count`` of its window."""
    return parse_tweets(records, ["event_date", "id", "retweetCount"]).select(
        *extra_columns,
        quarter_start(),
        F.col("id").isNotNull().cast("bigint").alias("tweet_count"),
        is_retweeted().cast("bigint").alias("retweet_count"),
    )


def kpi_columns(run_time: datetime) -> list[Column]:
    """Return the report columns for the summed output of `compute_kpi_increments`.

    ``event_day`` falls back to ``run_time`` for tweets without a date.
    """
    window_start = F.col("quarter_start")
    event_day = F.coalesce(
        times.utc_day(window_start).cast("string"), times.utc_text(F.lit(run_time))
    )
    return [
        event_day.alias("event_day"),
        times.quarter_hour_label(window_start).alias("quarter_hour"),
        F.col("tweet_count"),
        F.col("retweet_count"),
        percentage(F.col("retweet_count"), F.col("tweet_count")).alias("retweet_rate"),
    ]


def compute_kpis_per_tweet(
    records: DataFrame, run_time: datetime, date_only: bool = False
) -> DataFrame:
    """Return one row per tweet with the KPIs of its 15-minute window, sorted by ``quarter_hour``.

    A window's rows are identical, so they are generated from its counts to avoid shuffling tweets.
    With ``date_only`` the time of day is ignored, so all of a day's tweets are in its first window.
    """
    increments = compute_kpi_increments(records, F.lit(1).alias("rows"))
    if date_only:
        event_day = times.utc_day(F.col("quarter_start"))
        increments = increments.withColumn(
            "quarter_start", times.start_of_day(event_day)
        )
    counts = materialize(sum_per_key(increments, ["quarter_start"]))
    kpis = counts.select(*kpi_columns(run_time), "rows")
    return repeat_rows(kpis, "rows", order=["quarter_hour", "event_day"])


def export_kpi_report(
    records: DataFrame, folder: str, run_time: datetime, business_headings: bool = False
) -> None:
    """Overwrite a CSV folder with one row per day and 15-minute window, including late tweets."""
    report = sum_per_key(compute_kpi_increments(records), ["quarter_start"]).select(
        *kpi_columns(run_time)
    )
    report = report.orderBy("event_day", "quarter_hour")
    write_csv(
        report.withColumnsRenamed(BUSINESS_HEADINGS if business_headings else {}),
        folder,
    )


def build_daily_summary(spark: SparkSession, report_folder: str) -> DataFrame:
    """Roll an exported report up to daily KPIs with each day's peak window (earliest on ties)."""
    header_to_column = {header: name for name, header in BUSINESS_HEADINGS.items()}
    tweet_count = F.col("tweet_count").cast("bigint")
    retweet_count = F.col("retweet_count").cast("bigint")
    report = read_csv(spark, report_folder).withColumnsRenamed(header_to_column)
    return report.groupBy("event_day").agg(
        F.sum(tweet_count).alias("tweet_count"),
        F.sum(retweet_count).alias("retweet_count"),
        percentage(F.sum(retweet_count), F.sum(tweet_count)).alias("retweet_rate"),
        F.count("*").cast("int").alias("quarter_count"),
        F.min(F.struct(-tweet_count, "quarter_hour"))["quarter_hour"].alias(
            "peak_quarter"
        ),
        F.max(tweet_count).alias("peak_tweets"),
    )


def summarize_lateness(
    records: DataFrame, batch_seconds: int = KPI_BATCH_SECONDS
) -> DataFrame:
    """Summarize late arrivals, maximum publish delay and batch count per 15-minute window."""
    delay_micros = F.unix_micros("record_ts") - F.unix_micros("event_date")
    window_end = times.add_seconds(F.col("quarter_start"), times.QUARTER_HOUR_SECONDS)
    return (
        parse_tweets(records, ["event_date"])
        .dropna(subset="event_date")
        .select("record_ts", "event_date", quarter_start(), batch_start(batch_seconds))
        .groupBy("quarter_start")
        .agg(
            F.count("*").alias("tweet_count"),
            F.count_distinct("batch_start").alias("batch_count"),
            F.count_if(F.col("record_ts") >= window_end).alias("late_count"),
            floor_divide(F.max(delay_micros), 1_000_000).alias("max_delay_seconds"),
        )
    )


def _schema(fields: Iterable[str]) -> str:
    return ", ".join(f"{name} {TWEET_FIELDS[name]}" for name in dict.fromkeys(fields))


def tweets_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's English and French tweets as a typed table."""
    tweets = parse_tweets(open_archived_log(spark, data_dir).read([TWEET_TOPIC]))
    return tweets.select("partition_no", "record_offset", *map(str.lower, TWEET_FIELDS))


def kpi_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tweet KPI rows over the whole topic without batching, for backfills."""
    return compute_kpis_per_tweet(
        open_archived_log(spark, data_dir).read([TWEET_TOPIC]), times.REPORTING_TIME
    )


def kpi_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 15-minute KPI report with business headers and return its daily summary."""
    folder = new_work_folder(spark, "kpi-report")
    records = open_archived_log(spark, data_dir).read([TWEET_TOPIC])
    export_kpi_report(records, folder, times.REPORTING_TIME, business_headings=True)
    return build_daily_summary(spark, folder)


def tweet_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness metrics for the tweet topic per 15-minute window."""
    return summarize_lateness(open_archived_log(spark, data_dir).read([TWEET_TOPIC]))
