"""Reconciliation and data quality checks for the order, order line and product exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.money import Money
from tillflow.functions.numbers import is_plain_decimal
from tillflow.operators.groups import sum_per_key
from tillflow.operators.joins import null_safe_left_join, count_by
from tillflow.plans.sales import Shop
from tillflow.sources.tables import read_table

_LINE_TOTAL = Money("line_total", 18)


def find_mismatched_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose header line count is wrong, or whose total is off by a cent or more."""
    headers = orders.select("orderid", "numorderlines", "totalprice")
    joined = null_safe_left_join(headers, _aggregate_line_totals(lines), ["orderid"])
    joined = joined.fillna(0, ["line_count", *_LINE_TOTAL.parts])
    line_count = F.col("line_count")
    exact_total = _LINE_TOTAL.exact()
    line_total = _LINE_TOTAL.value()

    header_total = F.col("totalprice").try_cast("decimal(21,2)")
    one_cent = F.expr("0.01")
    total_differs = F.coalesce(
        (exact_total >= header_total + one_cent)
        | (exact_total <= header_total - one_cent),
        F.abs(F.col("totalprice") - line_total) >= 0.01,
        F.lit(True),
    )
    return joined.select(
        *headers.columns,
        line_count.alias("line_count"),
        line_total.alias("line_total"),
        (~F.col("numorderlines").eqNullSafe(line_count)).alias("count_differs"),
        total_differs.alias("total_differs"),
    ).where("count_differs OR total_differs")


def _aggregate_line_totals(lines: DataFrame) -> DataFrame:
    priced_lines = _LINE_TOTAL.of_product(lines, F.lit("1"), "totalprice")
    metrics = priced_lines.select(
        "orderid", F.lit(1).alias("line_count"), *_LINE_TOTAL.parts
    )
    return sum_per_key(metrics, ["orderid"])


def find_invalid_lines(shop: Shop) -> DataFrame:
    """The lines that the sales reports drop, count more than once or cannot price."""
    lines = shop.lines
    for table, join_key, count_column in (
        (shop.orders, "orderid", "order_matches"),
        (shop.products, "productid", "product_matches"),
    ):
        match_counts = count_by(table.dropna(subset=join_key), [join_key], count_column)
        lines = null_safe_left_join(lines, match_counts, [join_key]).fillna(
            {count_column: 0}
        )
    is_priced = is_plain_decimal(F.trim("numunits")) & is_plain_decimal(
        F.trim("totalprice")
    )
    return lines.withColumn("unpriced", ~is_priced.eqNullSafe(True)).where(
        "unpriced OR order_matches != 1 OR product_matches != 1"
    )


def quarantine_lines(shop: Shop, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the result of `find_invalid_lines` and read it back."""
    invalid_lines = find_invalid_lines(shop)
    invalid_lines.write.parquet(output_dir, mode="overwrite")
    return invalid_lines.sparkSession.read.schema(invalid_lines.schema).parquet(
        output_dir
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header line count or total does not match their lines."""
    orders = read_table(spark, data_dir, "shop_orders")
    return find_mismatched_orders(orders, read_table(spark, data_dir, "order_lines"))


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order lines and return them with their order and product match counts."""
    return quarantine_lines(
        Shop.from_tables(spark, data_dir), new_work_folder(spark, "quarantine")
    )
