"""Reference queries for validating the retweet model, in DuckDB SQL."""

from tillflow.plans.tweet_messages_sql import VALID_TWEETS

TWEET_LABELS = f"""
SELECT partition_no, record_offset, coalesce(retweetcount > 0, false) AS retweeted,
       coalesce(right(id, 1) IN ('0', '1'), false) AS held_out
FROM ({VALID_TWEETS})
"""

FOLLOWER_COUNTS = f"""
SELECT partition_no, record_offset, coalesce(followerscount, 0) AS followers FROM ({VALID_TWEETS})
"""
