"""Check approximate aggregations and ML models against exact results, within error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    make_table_df,
)
from tillflow.plans import (
    customers,
    customers_sql,
    orders,
    orders_sql,
    retweets,
    retweets_sql,
    texts,
    texts_sql,
)
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.message_log import ParquetLog
from tillflow.streaming import tweet_audience, tweet_audience_sql

CUSTOMER_FEATURES_SCHEMA = "order_count bigint, spend double, idle_days int"


def area_under_curve(labeled_scores: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in labeled_scores if not label)
    positives = [score for label, score in labeled_scores if label]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def assert_near_quantiles(values: list[float], estimates: list[float]) -> None:
    tolerance = 0.005 * len(values) + 1
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_by_state = dict(run_sql(orders_sql.SORTED_ORDER_VALUES, data_dir)[1])
    actual = collect_rows(orders.order_value_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        state: len(v) for state, v in values_by_state.items()
    }
    for state, _, *estimates in actual:
        assert_near_quantiles(values_by_state[state], estimates)


def test_approx_quantiles_stay_accurate_after_merging_sketches(spark):
    price = (F.col("id") * 7_919 % 300_000).cast("double").alias("totalprice")
    orders_df = spark.range(0, 300_000, 1, 16).select(F.lit("MA").alias("state"), price)
    ((_, _, *estimates),) = collect_rows(orders.estimate_value_quantiles(orders_df))
    assert_near_quantiles(range(300_000), estimates)


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(run_sql(texts_sql.EXACT_WORD_COUNTS, data_dir)[1])
    total = sum(exact_counts.values())
    actual = collect_rows(texts.frequent_words_approx(spark, data_dir))
    assert {word for word in exact_counts if exact_counts[word] >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= 0.0008 * total
        assert abs(estimate - exact_counts[word]) <= 0.0002 * total


def test_distinct_author_estimates_are_within_error_bounds(spark, data_dir):
    expected = sorted(run_sql(tweet_audience_sql.EXACT_AUTHOR_COUNTS, data_dir)[1])
    actual = sorted(collect_rows(tweet_audience.tweet_authors_approx(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_author_sketches_merge_across_batches(spark, tmp_path):
    def make_tweet(day, user_id):
        message = {"lang": "fr", "event_date": f"2020-04-{day}", "userid": user_id}
        return {"topic": "tweets", "record_value": json.dumps(message)}

    log = ParquetLog(spark, f"{tmp_path}/log")
    for user_ids in (range(20_000), range(10_000, 30_000)):
        batch = [
            *(make_tweet("09", user_id) for user_id in user_ids),
            make_tweet("10", None),
            make_tweet("11", ""),
        ]
        make_table_df(spark, "topic_records", *batch).write.parquet(
            log.path, mode="append"
        )
        tweet_audience.follow_authors(log.stream(), f"{tmp_path}/job")
    many_authors_row, null_author_row, empty_author_row = sorted(
        collect_rows(tweet_audience.author_estimates(spark, f"{tmp_path}/job"))
    )
    assert many_authors_row[1] == 40_000 and abs(many_authors_row[2] - 30_000) <= 1_500
    assert (null_author_row[1:], empty_author_row[1:]) == ((2, 0), (2, 1))


def test_segmentation_preserves_rfm_features(spark, data_dir):
    segmented_df = customers.customer_segments(spark, data_dir)
    valid_df = segmented_df.where(F.col("segment").between(0, 4)).drop("segment")
    assert_matches_sql(valid_df, customers_sql.RFM_FEATURES, data_dir)


def test_segments_are_non_empty_with_low_within_cluster_variance(spark, sample_dir):
    actual = np.array(collect_rows(customers.customer_segments(spark, sample_dir)))
    log_features = np.log1p(actual[:, 1:4])
    segments = actual[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    identical_df = create_inline_dataframe(
        spark, [(1, 2.0, 3)] * 4, CUSTOMER_FEATURES_SCHEMA
    )
    assert_rows(customers.with_segments(identical_df), [(1, 2.0, 3, 0)] * 4)
    two_segments_df = customers.with_segments(
        identical_df.union(
            create_inline_dataframe(spark, [(1, 9.0, 3)], CUSTOMER_FEATURES_SCHEMA)
        )
    )
    assert sorted(
        Counter(row[-1] for row in collect_rows(two_segments_df)).values()
    ) == [1, 4]


def test_every_tweet_is_labelled_and_scored(spark, data_dir):
    scored_df = retweets.retweet_model(spark, data_dir).where(
        F.col("score").between(0, 1)
    )
    assert_matches_sql(scored_df.drop("score"), retweets_sql.TWEET_LABELS, data_dir)


def test_holdout_auc_is_comparable_to_follower_count_baseline(spark, sample_dir):
    _, follower_rows = run_sql(retweets_sql.FOLLOWER_COUNTS, sample_dir)
    follower_counts = {row[:2]: row[2] for row in follower_rows}
    holdout_rows = collect_rows(
        retweets.retweet_model(spark, sample_dir).where("held_out")
    )
    model_auc = area_under_curve([(row[2], row[4]) for row in holdout_rows])
    baseline_auc = area_under_curve(
        [(row[2], follower_counts[row[:2]]) for row in holdout_rows]
    )
    assert model_auc >= baseline_auc - 0.02


def test_holdout_labels_do_not_leak_into_scores(spark):
    rng = random.Random(4)
    rows = [(n, rng.random() < n / 200, n % 5 == 0, [float(n)]) for n in range(200)]
    schema = "n int, retweeted boolean, held_out boolean, signals array<double>"
    tweets_df = create_inline_dataframe(spark, rows, schema)
    flipped_df = tweets_df.withColumn(
        "retweeted", F.col("retweeted") != F.col("held_out")
    )
    scores = dict(collect_rows(retweets.with_scores(tweets_df).select("n", "score")))
    flipped_scores = dict(
        collect_rows(retweets.with_scores(flipped_df).select("n", "score"))
    )
    assert all(abs(scores[n] - flipped_scores[n]) < 1e-9 for n in scores)
    assert scores[0] < 0.3 < 0.7 < scores[199]
