"""Reports on the stored tweet feed: trends, topics and influential users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.filesystem import scratch_folder
from tillflow.functions.strings import hashtags
from tillflow.functions.times import QUARTER_HOUR_SECONDS, add_seconds, floor_time
from tillflow.operators import graphs
from tillflow.operators.groups import top_n_per_key
from tillflow.operators.joins import null_safe_left_join, count_by
from tillflow.plans.tweet_messages import LANGUAGES
from tillflow.sources.tables import read_table


def find_trending_hashtags(
    tweets: DataFrame, languages: Sequence[str] = LANGUAGES, top_n: int = 5
) -> DataFrame:
    """Return the top hashtags per 15-minute window and language, with the prior window's count."""
    window_start = F.col("quarter_start")
    counts = (
        tweets.where(F.col("lang").isin(*languages))
        .select(
            floor_time(F.col("created_at"), QUARTER_HOUR_SECONDS).alias(
                "quarter_start"
            ),
            "lang",
            F.explode(hashtags(F.col("tweet_text"))).alias("hashtag"),
            "status_id",
        )
        .groupBy(window_start, "lang", "hashtag")
        .agg(F.count_distinct("status_id").alias("tweet_count"))
    )
    # Popular hashtags cannot skew this window: a partition has at most one row per 15 minutes.
    previous_row = F.lag(F.struct(window_start, "tweet_count")).over(
        Window.partitionBy("lang", "hashtag").orderBy(window_start)
    )
    is_adjacent = (
        add_seconds(previous_row["quarter_start"], QUARTER_HOUR_SECONDS) == window_start
    )
    previous_count = F.when(is_adjacent, previous_row["tweet_count"]).otherwise(0)
    counts = counts.withColumn("previous_count", previous_count)
    sort_order = [F.desc("tweet_count"), F.asc("hashtag")]
    top_hashtags = top_n_per_key(counts, ["quarter_start", "lang"], sort_order, top_n)
    return top_hashtags.select(
        window_start, "lang", "place", "hashtag", "tweet_count", "previous_count"
    )


def topics(tweets: DataFrame) -> DataFrame:
    """Cluster hashtags into connected components, linking tags that share at least two tweets."""
    baskets = tweets.select(
        F.col("status_id").alias("owner"), hashtags(F.col("tweet_text")).alias("items")
    )
    with scratch_folder(tweets.sparkSession, "hashtag-links") as scratch_dir:
        components = graphs.connected_components(
            graphs.find_cooccurrence_edges(baskets, scratch_dir)
        )
    components = components.toDF("hashtag", "cluster_tag")
    tags = baskets.select(F.explode("items").alias("hashtag")).distinct()
    labelled_tags = tags.join(components, "hashtag", "left").withColumn(
        "cluster_tag", F.coalesce("cluster_tag", "hashtag")
    )
    non_root_counts = count_by(components, ["cluster_tag"], "others")
    return null_safe_left_join(labelled_tags, non_root_counts, ["cluster_tag"]).select(
        "hashtag",
        "cluster_tag",
        (F.coalesce("others", F.lit(0)) + 1).alias("cluster_size"),
    )


def compute_contributor_pagerank(tweets: DataFrame, iterations: int = 10) -> DataFrame:
    """Run PageRank on the author-to-contributor graph, excluding self-loops."""
    edges = tweets.select(
        F.col("user_id").alias("source"), F.explode("contributors").alias("target")
    ).where("source != target")
    return graphs.page_rank(edges, iterations).toDF("user_id", "named_by", "score")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used hashtags per 15-minute window, for English and for French."""
    return find_trending_hashtags(read_table(spark, data_dir, "tweets"))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all hashtags into topics."""
    return topics(read_table(spark, data_dir, "tweets"))


def contributor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence by PageRank on the contributor graph."""
    return compute_contributor_pagerank(read_table(spark, data_dir, "tweets"))
