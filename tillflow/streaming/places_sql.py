"""DuckDB SQL equivalent of the place consumer job."""

from tillflow.functions import duckdb_sql as sql

PLACE_CONSUMER_JOB = f"""
SELECT partition_no, record_offset, {sql.json_int("m", "Zipcode")} AS zipcode,
       m ->> 'ZipCodeType' AS zipcodetype, m ->> 'City' AS city, m ->> 'State' AS state
FROM (SELECT *, {sql.json_object("record_value")} AS m FROM topic_records WHERE topic = 'places')
"""
