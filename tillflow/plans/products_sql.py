"""The product reports in DuckDB SQL."""

PRODUCT_TEXT_FEATURES = """
SELECT productid, substr(productgroupname, 2, 2) AS group_fragment,
       length(productgroupname)::INTEGER AS group_length,
       concat_ws('|', productid, instockflag) AS product_label,
       lower(productgroupcode) AS group_code_lower
FROM products
"""

PRODUCT_ID_CHECKS = """
SELECT productid, regexp_full_match(productid, ' *([0-9]{5})? *') AS whole_match,
       NOT regexp_matches(productid, '[0-9]{5}') AS lacks_five_digits,
       regexp_full_match(productid, ' *') AS passes_both
FROM products
"""
