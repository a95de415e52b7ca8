"""The tweet feed reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

HASHTAG_USES = f"SELECT *, unnest({sql.hashtags('tweet_text')}) AS hashtag FROM tweets"

TRENDING_HASHTAGS = f"""
WITH counts AS (
    SELECT {sql.floor_time("created_at", 900)} AS quarter_start, lang, hashtag,
           count(DISTINCT status_id) AS tweet_count
    FROM ({HASHTAG_USES})
    WHERE lang IN ('en', 'fr')
    GROUP BY quarter_start, lang, hashtag
)
SELECT c.quarter_start, c.lang,
       row_number() OVER (
           PARTITION BY c.quarter_start, c.lang ORDER BY c.tweet_count DESC, c.hashtag
       )::INTEGER AS place,
       c.hashtag, c.tweet_count, coalesce(p.tweet_count, 0) AS previous_count
FROM counts c LEFT JOIN counts p
  ON p.lang = c.lang AND p.hashtag = c.hashtag
 AND p.quarter_start = c.quarter_start - INTERVAL 15 MINUTE
QUALIFY place <= 5
"""

HASHTAG_CLUSTERS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT status_id, tweet_text, hashtag FROM ({HASHTAG_USES})
), links AS (
    SELECT a.hashtag AS here, b.hashtag AS there
    FROM uses a JOIN uses b USING (status_id, tweet_text)
    GROUP BY here, there
    HAVING count(DISTINCT status_id) >= 2
), reached(origin, hashtag) AS (
    SELECT hashtag, hashtag FROM uses
    UNION
    SELECT origin, there FROM reached JOIN links ON here = hashtag WHERE there > origin
)
SELECT hashtag, cluster_tag, count(*) OVER (PARTITION BY cluster_tag) AS cluster_size
FROM (SELECT hashtag, min(origin) AS cluster_tag FROM reached GROUP BY hashtag)
"""

_RANK_STEP = """
, scores_{next} AS MATERIALIZED (
    SELECT user_id, (0.15 + 0.85 * (
               SELECT coalesce(sum(score), 0) FROM scores_{last}
               WHERE user_id NOT IN (SELECT author FROM links)
           )) / (SELECT count(*) FROM users) + 0.85 * coalesce(received, 0) AS score
    FROM users LEFT JOIN (
        SELECT named AS user_id, sum(score / fan_out) AS received
        FROM links JOIN scores_{last} s ON s.user_id = author GROUP BY named
    ) USING (user_id)
)"""

CONTRIBUTOR_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY author) AS fan_out
    FROM (SELECT DISTINCT user_id AS author, unnest(contributors) AS named FROM tweets)
    WHERE author <> named
), users AS MATERIALIZED (
    SELECT author AS user_id FROM links UNION SELECT named FROM links
), scores_0 AS (
    SELECT user_id, 1 / count(*) OVER () AS score FROM users
){"".join(_RANK_STEP.format(last=step, next=step + 1) for step in range(10))}
SELECT user_id, (SELECT count(*) FROM links WHERE named = user_id) AS named_by, score FROM scores_10
"""
