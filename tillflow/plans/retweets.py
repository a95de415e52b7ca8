"""Feature engineering, training and scoring for the retweet prediction model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.strings import hashtags
from tillflow.operators.layout import materialize
from tillflow.plans.tweet_messages import TWEET_TOPIC, is_retweeted, parse_tweets
from tillflow.sources.message_log import open_archived_log


def build_labelled_examples(records: DataFrame) -> DataFrame:
    """Build each tweet's features (``signals``), label (``retweeted``) and ``held_out`` flag.

    The train/holdout split uses the id's last digit, so duplicate deliveries share the same split.
    """
    fields = ["id", "text", "lang", "followersCount", "retweetCount", "favoriteCount"]
    text = F.coalesce("text", F.lit(""))
    features = [
        _signed_log(F.col("followerscount")),
        F.col("followerscount").isNull(),
        _signed_log(F.col("favoritecount")),
        _signed_log(F.size(hashtags(text))),
        _signed_log(F.length(text)),
        text.contains("://"),
        F.col("lang") == "fr",
    ]
    return parse_tweets(records, fields).select(
        "partition_no",
        "record_offset",
        is_retweeted().alias("retweeted"),
        F.coalesce(F.substring("id", -1, 1).isin("0", "1"), F.lit(False)).alias(
            "held_out"
        ),
        F.array(*(feature.cast("double") for feature in features)).alias("signals"),
    )


def with_scores(tweets: DataFrame) -> DataFrame:
    """Replace the ``signals`` from `build_labelled_examples` with a retweet probability ``score``.

    Fits a logistic regression on the training split. If that split does not contain both classes,
    training is skipped and every tweet gets the same score.
    """
    tweets = materialize(tweets).withColumn("signals", array_to_vector("signals"))
    training = tweets.where("NOT held_out").withColumn(
        "label", F.col("retweeted").cast("double")
    )
    (positive_rate,) = training.agg(F.mean("label")).first()
    if positive_rate in (None, 0, 1):
        scored = tweets.withColumn(
            "score", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        estimator = LogisticRegression(
            featuresCol="signals", regParam=1e-3, maxIter=25, tol=1e-4
        )
        scored = estimator.fit(training).transform(tweets)
        scored = scored.withColumn("score", vector_to_array(F.col("probability"))[1])
    return scored.select(*tweets.drop("signals").columns, "score")


def _signed_log(count: Column) -> Column:
    """Compress a heavy-tailed count with an order-preserving signed log1p. Nulls become 0."""
    value = F.coalesce(count.cast("double"), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def retweet_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted retweet probability for every English and French tweet."""
    return with_scores(
        build_labelled_examples(open_archived_log(spark, data_dir).read([TWEET_TOPIC]))
    )
