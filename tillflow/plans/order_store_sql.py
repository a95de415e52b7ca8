"""The wide-column order store reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

ORDER_CELLS = """
    SELECT * FROM order_cells
    WHERE cf = 'orders' AND qualifier IN ('customerid', 'campaignid', 'orderdate', 'city', 'state')
"""

PIVOT_COLUMNS = """
    rowkey AS order_id,
    max(cell_value) FILTER (qualifier = 'customerid') AS customer_id,
    max(cell_value) FILTER (qualifier = 'campaignid') AS campaign_id,
    max(cell_value) FILTER (qualifier = 'orderdate') AS order_date,
    max(cell_value) FILTER (qualifier = 'city') AS city,
    max(cell_value) FILTER (qualifier = 'state') AS state
"""

_EXPORT = f"""
    SELECT orderid::VARCHAR AS rowkey, customerid::VARCHAR AS customerid,
           campaignid::VARCHAR AS campaignid,
           strftime({sql.to_utc("orderdate")}, '%Y-%m-%d %H:%M:%S') AS orderdate, city, state
    FROM shop_orders
"""

WIDE_ORDERS_COPY_JOB = f"""
SELECT {PIVOT_COLUMNS}
FROM ({ORDER_CELLS} QUALIFY cell_ts = max(cell_ts) OVER (PARTITION BY rowkey, qualifier))
GROUP BY rowkey
"""

WIDE_ORDERS_IN_STATE = f"SELECT * FROM ({WIDE_ORDERS_COPY_JOB}) WHERE state = 'MA'"

ORDER_STORE_DIFF = f"""
SELECT order_id, customer_id, campaign_id, order_date, city, state,
       count(*) FILTER (side = 'export') AS export_count,
       count(*) FILTER (side = 'store') AS store_count
FROM (
    SELECT *, 'store' AS side FROM ({WIDE_ORDERS_COPY_JOB})
    UNION ALL SELECT *, 'export' FROM ({_EXPORT})
)
GROUP BY order_id, customer_id, campaign_id, order_date, city, state
HAVING export_count <> store_count
"""

EXPORTED_CELLS = f"""
SELECT rowkey, 'orders' AS cf, qualifier, max(cell_value) AS cell_value
FROM ({_EXPORT})
UNPIVOT (cell_value FOR qualifier IN (customerid, campaignid, orderdate, city, state))
GROUP BY rowkey, qualifier
"""
