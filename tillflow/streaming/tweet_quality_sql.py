"""DuckDB SQL equivalents of the tweet data quality jobs."""

from tillflow.functions import duckdb_sql as sql
from tillflow.plans.tweet_messages_sql import TWEET_RECORDS

TWEET_REJECTS_STREAM = f"""
SELECT partition_no, record_offset, record_value,
       CASE WHEN m IS NULL THEN 'not_json'
            WHEN list_count([m ->> 'id', m ->> 'userid', m ->> 'name', m ->> 'followersCount',
                             m ->> 'retweetCount', m ->> 'favoriteCount']) < 6 THEN 'missing_field'
            WHEN {sql.json_int("m", "followersCount")} IS NULL
              OR {sql.json_int("m", "retweetCount")} IS NULL
              OR {sql.json_int("m", "favoriteCount")} IS NULL THEN 'bad_count'
            WHEN (m ->> 'event_date') IS NOT NULL
             AND {sql.parse_iso_8601(sql.json_text("m", "event_date"))} IS NULL THEN 'bad_date'
       END AS reason
FROM ({TWEET_RECORDS})
WHERE reason IS NOT NULL
"""

TWEET_FIRST_DELIVERIES = f"""
SELECT tweet_id, partition_no, record_offset, {sql.to_utc("r.record_ts")} AS record_ts, record_value,
       count(*) OVER (PARTITION BY tweet_id) AS deliveries
FROM (SELECT *, m ->> 'id' AS tweet_id FROM ({TWEET_RECORDS})) r
WHERE tweet_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY tweet_id ORDER BY r.record_ts, partition_no, record_offset
)
"""
