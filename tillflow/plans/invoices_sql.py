"""The invoice reports in DuckDB SQL."""

from tillflow.functions import duckdb_sql as sql

INCOME_COLUMNS = f"""
    {sql.rounded_product("quantity", "unitprice", 2)} AS amount,
    CASE WHEN amount < 15 THEN 0 WHEN amount <= 20 THEN 3 WHEN amount > 20 THEN 4 END AS discount
"""

INVOICES_NOT_REDUCED = f"""
SELECT row_label AS id_client, invoiceno, country, amount::DOUBLE AS total_amount
FROM (SELECT *, {INCOME_COLUMNS} FROM invoice_lines)
WHERE amount < 15 AND country IN ('United Kingdom', 'France', 'USA')
"""

INVOICE_MONTHLY_INCOME = f"""
SELECT date_trunc('month', {sql.timestamp(sql.trim("invoicedate"))})::DATE AS month_start, country,
       count(*) AS line_count, sum(amount)::DOUBLE AS total_amount,
       sum(discount)::BIGINT AS reduction, sum(amount - discount)::DOUBLE AS net_income
FROM (SELECT *, {INCOME_COLUMNS} FROM invoice_lines)
GROUP BY month_start, country
"""

QUANTITY_SAFE_INTEGERS = f"""
SELECT row_label, quantity, coalesce({sql.parse_integer("quantity")}, 0) AS quantity_int,
       {sql.parse_integer("quantity")} IS NOT NULL AS converted
FROM invoice_lines
"""

INVOICE_KEYS_ORC_EXPORT = f"""
SELECT invoiceno, row_label AS id_client, {sql.parse_integer(sql.trim("stockcode"))} AS stock_code,
       invoiceno AS id_commande
FROM invoice_lines
"""
