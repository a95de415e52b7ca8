"""DuckDB SQL equivalent of the consumer group resume job."""

CONSUMER_RESUME = """
SELECT group_id, topic, partition_no, record_offset, record_key, record_value
FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
JOIN topic_records USING (topic)
LEFT JOIN group_offsets USING (group_id, topic, partition_no)
WHERE record_offset >= coalesce(committed_offset, record_offset)
"""
