"""Tweet audience metrics: distinct authors and activity by French department."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.operators.groups import sum_per_key
from tillflow.operators.joins import count_by
from tillflow.plans.addresses import department_code
from tillflow.plans.tweet_messages import (
    TWEET_TOPIC,
    is_retweeted,
    parse_tweets,
    quarter_start,
)
from tillflow.sources.message_log import open_archived_log
from tillflow.sources.tables import read_table
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StateTable,
    run_stream,
)

# A sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def _merge_sketches(quarters: DataFrame) -> DataFrame:
    return quarters.groupBy("quarter_start").agg(
        F.sum("tweet_count").alias("tweet_count"),
        F.hll_union_agg("authors").alias("authors"),
    )


_AUTHORS = StateTable(
    "authors",
    "quarter_start timestamp, tweet_count bigint, authors binary",
    _merge_sketches,
)
_POSTAL_CODES = StateTable(
    "postal_codes",
    "code_postal string, tweet_count bigint, retweet_count bigint",
    partial(sum_per_key, keys=["code_postal"]),
)


def follow_authors(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain a bounded-size HyperLogLog sketch of authors for each 15-minute window."""
    table = _AUTHORS.table(records.sparkSession, folder)

    def upsert_sketches(batch: MicroBatch) -> None:
        sketches = batch.rows.groupBy("quarter_start").agg(
            F.count("*").alias("tweet_count"),
            F.hll_sketch_agg("author", _SKETCH_BITS).alias("authors"),
        )
        table.upsert(sketches, batch.id)

    # HLL sketches ignore empty strings, so add a prefix to ensure an empty user ID is counted.
    author = F.concat(F.lit("@"), F.col("userid")).alias("author")
    tweets = parse_tweets(records, ["event_date", "userid"]).dropna(subset="event_date")
    run_stream(tweets.select(quarter_start(), author), upsert_sketches, folder, pace)


def author_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact tweet count and approximate distinct author count per 15-minute window."""
    estimate = F.hll_sketch_estimate("authors").alias("author_estimate")
    return (
        _AUTHORS.table(spark, folder)
        .read()
        .select("quarter_start", "tweet_count", estimate)
    )


def follow_postal_codes(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain counts of tweets and retweeted tweets per French postal code."""
    tweets = parse_tweets(records, ["State", "Zipcode", "retweetCount"]).where(
        "state = 'FR'"
    )
    increments = tweets.where("zipcode != ''").select(
        F.col("zipcode").alias("code_postal"),
        F.lit(1).alias("tweet_count"),
        is_retweeted().cast("int").alias("retweet_count"),
    )
    _POSTAL_CODES.follow(increments, folder, pace)


def compute_department_activity(addresses: DataFrame, folder: str) -> DataFrame:
    """Aggregate the `follow_postal_codes` counts by department, with tweets per 1,000 addresses.

    Only postal codes in the address file are included. The join runs at read time, so streaming
    batches never read the addresses, and a new address file also applies to historical tweets.
    """
    tweet_counts = _POSTAL_CODES.table(addresses.sparkSession, folder).read()
    address_counts = count_by(addresses, ["code_postal"], "address_count")
    postal_code_counts = address_counts.join(
        tweet_counts, "code_postal", "left"
    ).select(
        department_code(F.col("code_postal")).alias("code_departement"),
        "tweet_count",
        "retweet_count",
        "address_count",
    )
    return (
        sum_per_key(postal_code_counts, ["code_departement"])
        .dropna(subset="tweet_count")
        .withColumn(
            "tweets_per_1000", F.col("tweet_count") * 1000 / F.col("address_count")
        )
    )


def tweet_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tweet authors per 15-minute window."""
    folder = new_work_folder(spark, "authors")
    follow_authors(open_archived_log(spark, data_dir).stream([TWEET_TOPIC]), folder)
    return author_estimates(spark, folder)


def tweet_department_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tweets per 1,000 addresses for each French department."""
    folder = new_work_folder(spark, "departments")
    follow_postal_codes(
        open_archived_log(spark, data_dir).stream([TWEET_TOPIC]), folder
    )
    return compute_department_activity(read_table(spark, data_dir, "addresses"), folder)
