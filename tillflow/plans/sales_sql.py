"""The sales reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

MATCHED_LINES = (
    "order_lines l JOIN shop_orders o USING (orderid) JOIN products p USING (productid)"
)

_AMOUNT = sql.rounded_product("l.numunits", "l.totalprice", 3)

ORDER_LINES_JOINED = f"""
SELECT orderlineid, orderid, productid, numunits, l.totalprice, customerid, campaignid,
       {sql.to_utc("orderdate")} AS orderdate, city, state, zipcode, paymenttype,
       o.totalprice AS totalprice_order, numorderlines, numunit,
       productgroupname, productgroupcode, instockflag
FROM {MATCHED_LINES}
"""

CITY_SALES_TOTALS = f"""
SELECT state, city, count(*) AS line_count, sum({_AMOUNT})::DOUBLE AS total_amount
FROM {MATCHED_LINES}
GROUP BY state, city
"""

TOP_PRODUCTS_BY_STATE = f"""
WITH sales AS (
    SELECT state, productid, sum({_AMOUNT}) AS amount FROM {MATCHED_LINES} GROUP BY state, productid
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY amount DESC, productid)::INTEGER AS place,
       productid, amount::DOUBLE AS product_sales,
       sum(amount) OVER (PARTITION BY state)::DOUBLE AS state_sales,
       product_sales / nullif(state_sales, 0) AS sales_share
FROM sales
WHERE amount IS NOT NULL
QUALIFY place <= 5
"""
