"""DuckDB SQL equivalents of the tweet relay jobs."""

from string import ascii_lowercase, ascii_uppercase

TRACKED_TWEETS = f"""
    SELECT * FROM tweets
    WHERE regexp_matches(
        translate(tweet_text, '{ascii_uppercase}', '{ascii_lowercase}'), 'banane|#promo')
"""

TWEET_RELAY_JOB = f"""
SELECT 'tweet-text' AS topic, '1' AS record_key, tweet_text AS record_value FROM ({TRACKED_TWEETS})
"""

TWEET_ELEMENTS_RELAY_JOB = """
SELECT record_key, record_value, count(*) AS message_count
FROM (
    SELECT NULL, unnest(regexp_extract_all(tweet_text, '(?s).')) FROM tweets
    UNION ALL SELECT '1', unnest(regexp_extract_all(tweet_text, '(?s).')) FROM tweets
    UNION ALL SELECT '1', unnest(contributors)::VARCHAR FROM tweets
    UNION ALL SELECT '1', unnest(regexp_extract_all(lang, '(?s).')) FROM tweets
) messages(record_key, record_value)
WHERE record_value IS NOT NULL
GROUP BY record_key, record_value
"""
