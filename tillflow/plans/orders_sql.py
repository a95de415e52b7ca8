"""The order reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

ORDER_TEN_MINUTE_PERIODS = f"""
SELECT orderid, {sql.to_utc("o.orderdate")} AS orderdate,
       {sql.floor_time("o.orderdate", 600)} AS period_start,
       period_start + INTERVAL 10 MINUTE AS period_end,
       TIMESTAMP '2020-04-12' AS read_at, strftime(read_at, '%d/%B/%Y %I:%M:%S') AS read_label
FROM shop_orders o
WHERE o.orderdate IS NOT NULL
"""

LARGEST_ORDERS = """
SELECT row_number() OVER (ORDER BY totalprice DESC, orderid, customerid)::INTEGER AS place,
       orderid, customerid, totalprice
FROM shop_orders
WHERE isfinite(totalprice)
QUALIFY place <= 50
"""

UNITS_PER_LINE = """
SELECT orderid, numunit, numorderlines,
       CASE WHEN numunit IS NULL THEN NULL WHEN numorderlines = 0 THEN 0
            ELSE trunc(numunit / numorderlines)::BIGINT END AS units_per_line,
       coalesce(numorderlines = 0, false) AS zero_divisor
FROM shop_orders
"""

STATE_NAME_LOOKUP = """
SELECT orderid, state,
       CASE state WHEN 'AK' THEN 'Alaska' WHEN 'IL' THEN 'Illinois' WHEN 'KY' THEN 'Kentucky' END
           AS state_name
FROM shop_orders
"""

ORDER_SIZE_BANDS = """
SELECT low::INTEGER AS band_start, low::INTEGER + 1 AS band_end,
       (SELECT count(*) FROM shop_orders WHERE numunit BETWEEN low AND low + 1) AS order_count
FROM range(1, 15, 2) bands(low)
"""

ORDER_UNIT_LISTS = f"""
WITH lists AS (
    SELECT orderid, list(n ORDER BY orderlineid, n) AS units
    FROM (SELECT *, {sql.parse_integer("numunits")} AS n FROM order_lines)
    WHERE orderid IS NOT NULL AND n IS NOT NULL
    GROUP BY orderid
)
SELECT orderid, units, list_transform(units, lambda n: 2 * n::BIGINT) AS doubled,
       list_filter(units, lambda n: n > 5) AS above_five,
       units[1] AS first_units, units[2] AS second_units
FROM lists
"""

ORDERS_TEXT_EXPORT = r"""
SELECT regexp_replace(
    '(' || coalesce(city, 'null') || ',' || coalesce(state, 'null') || ',' || orderid || ')',
    '[\r\n]', ' ', 'g') AS line_text
FROM shop_orders
"""

SORTED_ORDER_VALUES = """
SELECT state, list(totalprice ORDER BY totalprice) AS prices
FROM shop_orders
WHERE isfinite(totalprice)
GROUP BY state
"""
