"""DuckDB SQL equivalents of the quarter-hour tweet KPI jobs."""

from tillflow.functions import duckdb_sql as sql
from tillflow.plans.tweet_messages_sql import VALID_TWEETS, QUARTER_COLUMNS, RATE_COLUMN
from tillflow.streaming.tweet_relay_sql import TRACKED_TWEETS

_KPI_AGGREGATES = f"""
    count(id) AS tweet_count, count(*) FILTER (retweetcount > 0) AS retweet_count, {RATE_COLUMN}
"""

TWEET_KPI_STREAM_JOB = f"""
SELECT batch_start, event_day, quarter_hour, count(id) OVER peers AS tweet_count,
       count(*) FILTER (retweetcount > 0) OVER peers AS retweet_count, {RATE_COLUMN}
FROM (
    SELECT *, {sql.floor_time("record_ts", 600)} AS batch_start, {QUARTER_COLUMNS}
    FROM ({VALID_TWEETS})
)
WINDOW peers AS (PARTITION BY batch_start, event_day, quarter_hour)
"""

TWEET_KPI_RUNNING = f"""
SELECT {QUARTER_COLUMNS}, {_KPI_AGGREGATES} FROM ({VALID_TWEETS}) GROUP BY event_day, quarter_hour
"""

TWEET_FEED_TO_KPI = f"""
SELECT {QUARTER_COLUMNS}, {_KPI_AGGREGATES}
FROM (
    SELECT {sql.to_utc("created_at")} AS event_date, status_id AS id, retweet_count AS retweetcount
    FROM ({TRACKED_TWEETS}) WHERE lang IN ('en', 'fr')
)
GROUP BY event_day, quarter_hour
"""
