"""Tests for quarter-hour KPIs, using synthetic tweets and hand-calculated expected values."""

import json

import pytest

from tests.support import assert_rows, collect_rows, make_table_df, utc
from tillflow.plans.tweet_messages import compute_kpis_per_tweet, find_rejected_records

RUN_TIME = utc("2020-04-12")
COMPLETE_MESSAGE = {
    "id": 1,
    "userid": "u",
    "name": "",
    "followersCount": 0,
    "retweetCount": 0,
    "favoriteCount": 0,
}


def make_topic_records(spark, *messages):
    return make_table_df(
        spark, "topic_records", *({"record_value": json.dumps(m)} for m in messages)
    )


@pytest.fixture
def tweets(spark):
    def make_tweet(time_of_day, lang, retweet_count):
        event_date = time_of_day and f"2020-04-09T{time_of_day}Z"
        return {
            "id": "1",
            "event_date": event_date,
            "lang": lang,
            "retweetCount": retweet_count,
        }

    return make_topic_records(
        spark,
        make_tweet("23:45:00", "en", 2),
        make_tweet("09:29:59", "fr", "1"),
        make_tweet("09:14:59", "en", 0),
        make_tweet("09:15:00", "fr", 3),
        make_tweet("09:15:00", "de", 3),
        make_tweet(None, "en", 1),
        "not an object",
    )


def test_returns_sorted_quarter_hour_kpis_per_tweet(tweets):
    assert collect_rows(compute_kpis_per_tweet(tweets, RUN_TIME)) == [
        ("2020-04-12 00:00:00", None, 1, 1, 100.0),
        ("2020-04-09", "09:00 - 09:15", 1, 0, 0.0),
        ("2020-04-09", "09:15 - 09:30", 2, 1, 50.0),
        ("2020-04-09", "09:15 - 09:30", 2, 1, 50.0),
        ("2020-04-09", "23:45 - 23:60", 1, 1, 100.0),
    ]


def test_date_only_groups_each_day_into_one_window(tweets):
    kpi_df = compute_kpis_per_tweet(tweets, RUN_TIME, date_only=True).dropna()
    assert_rows(kpi_df, [("2020-04-09", "00:00 - 00:15", 4, 2, 50.0)] * 4)


def test_reports_first_matching_rejection_reason(spark):
    cases = [
        ([COMPLETE_MESSAGE], "not_json"),
        (
            COMPLETE_MESSAGE | {"retweetCount": None, "favoriteCount": "1"},
            "missing_field",
        ),
        (COMPLETE_MESSAGE | {"favoriteCount": "1", "event_date": "soon"}, "bad_count"),
        (COMPLETE_MESSAGE | {"event_date": 20200409}, "bad_date"),
    ]
    records_df = make_topic_records(
        spark,
        COMPLETE_MESSAGE,
        COMPLETE_MESSAGE | {"event_date": None},
        *(m for m, _ in cases),
    )
    rejected_df = find_rejected_records(records_df).select("record_value", "reason")
    assert_rows(
        rejected_df, [(json.dumps(message), reason) for message, reason in cases]
    )
