"""DuckDB SQL equivalents of the order topic jobs."""

from tillflow.functions import duckdb_sql as sql
from tillflow.plans.order_store_sql import ORDER_CELLS, PIVOT_COLUMNS

_MESSAGES = f"""
    SELECT *, m ->> 'orderid' AS orderid
    FROM (SELECT *, {sql.json_object("record_value")} AS m FROM topic_records)
    WHERE topic = 'orderline' AND orderid <> ''
"""

ORDER_CONSUMER_JOB = """
SELECT topic, partition_no, record_offset, record_key, record_value
FROM topic_records
WHERE topic = 'orderline'
"""

ORDER_TOPIC_UPSERT = f"""
WITH cells AS (
    SELECT rowkey, qualifier, cell_value, cell_ts, false AS sent, 0 AS partition_no, 0 AS position
    FROM ({ORDER_CELLS})
    UNION ALL
    SELECT orderid, field, m ->> field, record_ts, true, partition_no, record_offset
    FROM (
        SELECT *, unnest(['customerid', 'campaignid', 'orderdate', 'city', 'state']) AS field
        FROM ({_MESSAGES})
    )
)
SELECT {PIVOT_COLUMNS}
FROM (
    SELECT * FROM cells
    WHERE cell_value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rowkey, qualifier
        ORDER BY cell_ts DESC, sent DESC, partition_no DESC, position DESC
    )
)
GROUP BY rowkey
"""

ORDER_TOPIC_CITY_REPORT = f"""
WITH latest AS (
    SELECT m FROM ({_MESSAGES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY orderid ORDER BY record_ts DESC, partition_no DESC, record_offset DESC
    )
)
SELECT m ->> 'state' AS state, m ->> 'city' AS city, count(*) AS order_count,
       sum(round(
           {sql.json_int("m", "numunit")} * {sql.double_to_decimal("json_extract(m, '$.totalprice')")}
       ))::DOUBLE AS commandes_totales
FROM latest
GROUP BY state, city
"""
