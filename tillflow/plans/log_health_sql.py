"""The message log health reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

CONSUMER_LAG = f"""
WITH offered AS (
    SELECT * FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
    JOIN topic_records USING (topic)
), marked AS (
    SELECT *, record_offset >= coalesce(committed_offset, record_offset) AS unread
    FROM offered FULL JOIN group_offsets USING (group_id, topic, partition_no)
)
SELECT group_id, topic, partition_no, committed_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (unread) AS unread_records,
       min({sql.to_utc("record_ts")}) FILTER (unread) AS oldest_unread
FROM marked
GROUP BY group_id, topic, partition_no, committed_offset
"""

OFFSET_GAPS = """
SELECT topic, partition_no, record_offset + 1 AS gap_from,
       lead(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset)
           AS gap_until,
       gap_until - gap_from AS missing_count
FROM topic_records
QUALIFY missing_count > 0
"""
