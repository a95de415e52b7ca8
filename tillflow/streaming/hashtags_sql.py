"""DuckDB SQL equivalents of the hashtag jobs."""

from tillflow.functions import duckdb_sql as sql
from tillflow.plans.tweet_feed_sql import HASHTAG_USES

TWEET_HASHTAGS = f"""
SELECT status_id, lang, hashtag, coalesce(lang = 'fr', false) AS is_french FROM ({HASHTAG_USES})
"""

SLIDING_3MIN_HASHTAGS = f"""
SELECT window_start, window_start + INTERVAL 3 MINUTE AS window_end, hashtag, status_id
FROM (
    SELECT hashtag, status_id,
           {sql.floor_time("received_at", 15)} - to_seconds(15 * unnest(range(12))) AS window_start
    FROM ({HASHTAG_USES}) WHERE lang = 'fr'
)
"""

FRENCH_HASHTAG_WINDOW_JOB = f"""
SELECT window_start, window_end, hashtag, count(*) AS occurrences
FROM ({SLIDING_3MIN_HASHTAGS})
GROUP BY window_start, window_end, hashtag
"""

CLOSED_HASHTAG_WINDOWS = f"""
WITH uses AS (
    SELECT hashtag, {sql.floor_time("created_at", 15)} AS pane_start,
           max({sql.to_utc("created_at")}) OVER () AS newest,
           max({sql.to_utc("created_at")}) OVER (
               ORDER BY {sql.floor_time("received_at", 15)}
               RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS clock
    FROM ({HASHTAG_USES}) WHERE lang = 'fr'
)
SELECT window_start, window_start + INTERVAL 3 MINUTE AS window_end, hashtag,
       count(*) AS occurrences
FROM (SELECT *, pane_start - to_seconds(15 * unnest(range(12))) AS window_start FROM uses)
WHERE window_end + INTERVAL 10 MINUTE <= newest
  AND (clock IS NULL OR window_end + INTERVAL 10 MINUTE > clock)
GROUP BY window_start, hashtag
"""
