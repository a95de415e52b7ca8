"""The tweet topic reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

TWEET_RECORDS = f"""
    SELECT *, {sql.json_object("record_value")} AS m FROM topic_records WHERE topic = 'tweets'
"""

VALID_TWEETS = f"""
    SELECT partition_no, record_offset, record_ts,
           {sql.parse_iso_8601(sql.json_text("m", "event_date"))} AS event_date,
           m ->> 'id' AS id, m ->> 'text' AS text, m ->> 'lang' AS lang, m ->> 'userid' AS userid,
           m ->> 'name' AS name, m ->> 'screenName' AS screenname, m ->> 'location' AS location,
           {sql.json_int("m", "followersCount")} AS followerscount,
           {sql.json_int("m", "retweetCount")} AS retweetcount,
           {sql.json_int("m", "favoriteCount")} AS favoritecount,
           m ->> 'Zipcode' AS zipcode, m ->> 'ZipCodeType' AS zipcodetype,
           m ->> 'City' AS city, m ->> 'State' AS state
    FROM ({TWEET_RECORDS})
    WHERE lang IN ('en', 'fr')
"""

QUARTER_COLUMNS = """
    coalesce(strftime(event_date, '%Y-%m-%d'), '2020-04-12 00:00:00') AS event_day,
    printf('%02d:%02d - %02d:%02d', hour(event_date), minute(event_date) // 15 * 15,
           hour(event_date), minute(event_date) // 15 * 15 + 15) AS quarter_hour
"""
RATE_COLUMN = (
    "floor(retweet_count * 10000 / nullif(tweet_count, 0) + 0.5) / 100 AS retweet_rate"
)

TWEETS_PARSED = f"SELECT * EXCLUDE (record_ts) FROM ({VALID_TWEETS})"

KPI_QUARTER_HOUR = f"""
SELECT event_day, quarter_hour, count(id) OVER peers AS tweet_count,
       count(*) FILTER (retweetcount > 0) OVER peers AS retweet_count, {RATE_COLUMN}
FROM (SELECT *, {QUARTER_COLUMNS} FROM ({VALID_TWEETS}))
WINDOW peers AS (PARTITION BY event_day, quarter_hour)
"""

TWEET_LATENESS = f"""
SELECT quarter_start, count(*) AS tweet_count,
       count(DISTINCT {sql.floor_time("record_ts", 600)}) AS batch_count,
       count(*) FILTER ({sql.to_utc("record_ts")} >= quarter_start + INTERVAL 15 MINUTE) AS late_count,
       floor(max(epoch_us(record_ts) - epoch_us(event_date)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, {sql.floor_time("event_date", 900)} AS quarter_start FROM ({VALID_TWEETS}))
WHERE event_date IS NOT NULL
GROUP BY quarter_start
"""

KPI_DAILY_REPORT_JOB = f"""
SELECT event_day, sum(tweets)::BIGINT AS tweet_count, sum(retweets)::BIGINT AS retweet_count,
       {RATE_COLUMN}, count(*)::INTEGER AS quarter_count,
       first(quarter_hour ORDER BY tweets DESC, quarter_hour) AS peak_quarter,
       max(tweets) AS peak_tweets
FROM (
    SELECT {QUARTER_COLUMNS}, count(id) AS tweets, count(*) FILTER (retweetcount > 0) AS retweets
    FROM ({VALID_TWEETS}) GROUP BY event_day, quarter_hour
)
GROUP BY event_day
"""
