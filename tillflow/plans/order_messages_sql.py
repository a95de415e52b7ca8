"""The content of the published order messages in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

MESSAGE_FIELDS = f"""
SELECT 'orderline' AS topic, NULL::VARCHAR AS record_key, orderid::VARCHAR AS orderid,
       customerid::VARCHAR AS customerid, coalesce(campaignid::VARCHAR, '') AS campaignid,
       coalesce(strftime({sql.to_utc("orderdate")}, '%d/%m/%Y'), '') AS orderdate,
       coalesce(city, '') AS city, coalesce(state, '') AS state, coalesce(zipcode, '') AS zipcode,
       coalesce(paymenttype, '') AS paymenttype,
       CASE WHEN isfinite(totalprice) THEN totalprice END AS totalprice, numorderlines, numunit
FROM shop_orders
"""
