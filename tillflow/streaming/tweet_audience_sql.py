"""DuckDB SQL queries for the tweet audience metrics."""

from tillflow.functions import duckdb_sql as sql
from tillflow.plans.tweet_messages_sql import VALID_TWEETS

EXACT_AUTHOR_COUNTS = f"""
SELECT {sql.floor_time("event_date", 900)} AS quarter_start, count(*) AS tweet_count,
       count(DISTINCT userid) AS author_count
FROM ({VALID_TWEETS})
WHERE event_date IS NOT NULL
GROUP BY quarter_start
"""

TWEET_DEPARTMENT_ACTIVITY = f"""
WITH activity AS (
    SELECT left(zipcode, 2) AS code_departement, count(*) AS tweet_count,
           count(*) FILTER (retweetcount > 0) AS retweet_count
    FROM ({VALID_TWEETS})
    WHERE state = 'FR' AND zipcode <> '' AND zipcode IN (SELECT code_postal FROM addresses)
    GROUP BY code_departement
), sizes AS (
    SELECT left(code_postal, 2) AS code_departement, count(*) AS address_count
    FROM addresses GROUP BY code_departement
)
SELECT *, 1000 * tweet_count / address_count AS tweets_per_1000
FROM activity JOIN sizes USING (code_departement)
"""
