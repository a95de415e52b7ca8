"""DuckDB reference queries for the customer reports."""

from tillflow.functions import duckdb_sql as sql

_IS_VALID_PHONE = r"""regexp_full_match(
    regexp_replace(phone_number, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0[0-9]{9}')"""

PHONE_VALIDATION = f"""
SELECT customerid, phone_number, {_IS_VALID_PHONE} AS is_valid, is_valid AS is_valid_sql FROM customer_phones
"""

PHONE_QUALITY_BY_STATE = f"""
SELECT state, count(DISTINCT customerid) AS customer_count,
       count(DISTINCT customerid) FILTER (phone_number IS NOT NULL) AS with_phone,
       count(DISTINCT customerid) FILTER ({_IS_VALID_PHONE}) AS with_valid_phone,
       with_valid_phone / customer_count AS valid_share
FROM shop_orders LEFT JOIN customer_phones USING (customerid)
WHERE customerid <> 0
GROUP BY state
"""

RFM_FEATURES = f"""
WITH per_order AS (
    SELECT customerid, max({sql.to_utc("orderdate")}) AS placed,
           max(totalprice) FILTER (isfinite(totalprice) AND totalprice > 0) AS price
    FROM shop_orders
    WHERE customerid <> 0 AND orderdate IS NOT NULL
    GROUP BY customerid, orderid
)
SELECT customerid, count(*) AS order_count, coalesce(sum(price), 0) AS spend,
       greatest(DATE '2020-04-12' - max(placed)::DATE, 0)::INTEGER AS idle_days
FROM per_order
GROUP BY customerid
"""
