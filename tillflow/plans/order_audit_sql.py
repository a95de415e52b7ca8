"""The order reconciliation and data quality checks in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

ORDER_RECONCILIATION = f"""
WITH totals AS (
    SELECT orderid, count(*) AS n, sum({sql.parse_plain_decimal(sql.trim("totalprice"))}) AS total
    FROM order_lines GROUP BY orderid
)
SELECT orderid, numorderlines, totalprice,
       coalesce(n, 0) AS line_count, coalesce(total, 0)::DOUBLE AS line_total,
       numorderlines IS DISTINCT FROM line_count AS count_differs,
       coalesce(abs(round({sql.double_to_decimal("totalprice")}, 2) - coalesce(total, 0)) >= 0.01, true)
           AS total_differs
FROM shop_orders LEFT JOIN totals USING (orderid)
WHERE count_differs OR total_differs
"""

ORDER_LINE_QUARANTINE = f"""
SELECT * FROM (
    SELECT l.*,
           (SELECT count(*) FROM shop_orders o WHERE o.orderid = l.orderid) AS order_matches,
           (SELECT count(*) FROM products p WHERE p.productid = l.productid) AS product_matches,
           {sql.parse_plain_decimal(sql.trim("numunits"), "DOUBLE")} IS NULL
               OR {sql.parse_plain_decimal(sql.trim("totalprice"), "DOUBLE")} IS NULL AS unpriced
    FROM order_lines l
)
WHERE unpriced OR order_matches <> 1 OR product_matches <> 1
"""
