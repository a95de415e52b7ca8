"""DuckDB reference query for the incremental invoice load."""

INVOICE_INCREMENTAL_LOAD = """
SELECT file_name, CASE WHEN file_name < '2011-07-01.csv' THEN 1 ELSE 2 END AS load_no,
       count(*) AS line_count, count(DISTINCT invoiceno) AS invoice_count
FROM invoice_lines
GROUP BY file_name
"""
