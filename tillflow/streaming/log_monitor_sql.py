"""DuckDB SQL equivalents of the log monitoring jobs."""

from tillflow.functions import duckdb_sql as sql

BATCH_OFFSET_RANGES = f"""
SELECT {sql.floor_time("record_ts", 15)} AS batch_start, topic, partition_no,
       min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset,
       count(*) AS record_count
FROM topic_records
GROUP BY batch_start, topic, partition_no
"""

EMPTY_BATCH_NOTICES = f"""
SELECT batch_start + INTERVAL 10 MINUTE AS silent_from,
       lead(batch_start) OVER (ORDER BY batch_start) AS silent_until,
       date_diff('second', silent_from, silent_until) // 600 AS empty_batches,
       'Aucun événement n''a été receptionné dans le quart d''heure' AS notice
FROM (
    SELECT DISTINCT {sql.floor_time("record_ts", 600)} AS batch_start
    FROM topic_records WHERE topic = 'tweets'
)
QUALIFY empty_batches > 0
"""
