"""Sales reports built from order lines joined to orders and products.

The exports contain duplicate keys, and a line counts once per matching order row and product row.
Aggregations therefore weight each line by the duplicate counts to avoid join fan-out: a key that
is skewed in two tables costs the sum of its row counts, not their product.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import Money
from tillflow.functions.numbers import to_bigint
from tillflow.operators.groups import sum_per_key, top_n_per_key
from tillflow.operators.joins import (
    null_safe_left_join,
    can_hash_join,
    count_by,
    hash_join,
    salted_join,
)
from tillflow.operators.layout import cached, materialize
from tillflow.sources.files import read_csv, read_written_csv, write_csv
from tillflow.sources.tables import SCHEMAS, overwrite_catalogue_table, read_table

SALES_VIEW = "sales"
REPORT_TABLE = "report_orders"
STATE_SALES_HEADING = "Ventes_par_département"
TO_THOUSANDTHS = Money("amount", 3)
TO_WHOLES = Money("amount", 0)


@dataclass(frozen=True)
class Shop:
    """The three source tables of the sales reports."""

    orders: DataFrame
    lines: DataFrame
    products: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read the source tables from a data directory."""
        table_names = ("shop_orders", "order_lines", "products")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def from_files(
        cls, spark: SparkSession, orders: str, lines: str, products: str
    ) -> "Shop":
        """Read the TSV exports, using a fixed schema for orders and the header for the others."""

        def read_tsv(path: str, schema: str | None = None) -> DataFrame:
            df = read_csv(spark, path, schema, separator="\t")
            return df.toDF(*(name.lower() for name in df.columns))

        id_casts = {
            name: to_bigint(F.trim(name)) for name in ("orderlineid", "orderid")
        }
        typed_orders = read_tsv(orders, SCHEMAS["shop_orders"])
        return cls(
            typed_orders, read_tsv(lines).withColumns(id_casts), read_tsv(products)
        )


def join_sales(shop: Shop, salted: bool = True) -> DataFrame:
    """Inner join lines, orders and products, renaming the order total to ``totalprice_order``.

    With ``salted``, skewed order keys are detected eagerly; otherwise the join is fully lazy.
    """
    orders = shop.orders.withColumnRenamed("totalprice", "totalprice_order")
    if salted:
        lines_with_orders = salted_join(
            shop.lines, orders, "orderid", salt_by="orderlineid"
        )
    else:
        lines_with_orders = shop.lines.join(orders, "orderid")
    joined = lines_with_orders.join(shop.products, "productid")
    return joined.select(
        *dict.fromkeys(shop.lines.columns + orders.columns + joined.columns)
    )


def aggregate_sales(shop: Shop, by: list[str], amount: Money) -> DataFrame:
    """Compute the ``line_count`` and exact ``amount`` of the matched lines per group.

    ``by`` may contain order columns and ``productid``. Each line's amount is units times price,
    rounded to the scale of ``amount`` before summing; unparseable values contribute nothing.
    """
    line_keys = ["orderid", *(name for name in by if name == "productid")]
    order_keys = ["orderid", *(name for name in by if name != "productid")]
    product_counts = count_by(
        shop.products.dropna(subset="productid"), ["productid"], "line_count"
    )
    matched_lines = null_safe_left_join(
        shop.lines, product_counts, ["productid"]
    ).where(F.col("line_count").isNotNull())
    line_amounts = amount.of_product(matched_lines, "numunits", "totalprice")
    line_amounts = line_amounts.select(
        *line_keys, "line_count", *_apply_weight(amount.parts, "line_count")
    )
    order_counts = count_by(shop.orders, order_keys, "copies")
    # Pre-aggregating by order reuses the join's shuffle. Doing so by order and product needs
    # another shuffle, and orders rarely repeat a product, so it only pays off when the join would
    # otherwise sort a skewed order key.
    if "productid" in by and can_hash_join(shop.lines, order_counts):
        joined = hash_join(line_amounts, order_counts, "orderid")
    else:
        joined = sum_per_key(line_amounts, line_keys).join(order_counts, "orderid")
    return sum_per_key(
        joined.select(*by, *_apply_weight(["line_count", *amount.parts], "copies")), by
    )


def _apply_weight(metric_columns: list[str], weight: str) -> list[Column]:
    return [(F.col(name) * F.col(weight)).alias(name) for name in metric_columns]


def lines_with_state_sales(shop: Shop) -> DataFrame:
    """Return each matched order line with the total sales of its state.

    The totals are materialized first so that Spark knows their size and can join them without
    shuffling the lines by state.
    """
    totals = aggregate_sales(shop, ["state"], TO_THOUSANDTHS)
    totals = totals.select("state", TO_THOUSANDTHS.value().alias("state_sales"))
    sales = join_sales(shop).select(
        "orderlineid", "zipcode", "productgroupname", "state"
    )
    return null_safe_left_join(sales, materialize(totals), ["state"])


def get_best_sellers(shop: Shop, places: int = 5) -> DataFrame:
    """Return each state's top ``places`` products by sales, with their share of the state total."""
    sales = aggregate_sales(shop, ["state", "productid"], TO_THOUSANDTHS).dropna(
        subset="amount"
    )
    product_sales = TO_THOUSANDTHS.value()
    top_products = top_n_per_key(
        sales, ["state"], [product_sales.desc(), F.asc("productid")], places
    )
    totals = sum_per_key(sales.select("state", *TO_THOUSANDTHS.parts), ["state"])
    totals = totals.select("state", TO_THOUSANDTHS.value().alias("state_sales"))
    return null_safe_left_join(top_products, totals, ["state"]).select(
        "state",
        "place",
        "productid",
        product_sales.alias("product_sales"),
        "state_sales",
        F.try_divide(product_sales, "state_sales").alias("sales_share"),
    )


def save_orders_report(
    shop: Shop, table: str = REPORT_TABLE, location: str | None = None
) -> DataFrame:
    """Overwrite a catalogue table with the sales per state and city, and return that table.

    Each line's amount is rounded to a whole number before summing. The underlying joined rows are
    also registered as the temporary view ``sales``.
    """
    join_sales(shop, salted=False).createOrReplaceTempView(SALES_VIEW)
    report = aggregate_sales(shop, ["state", "city"], TO_WHOLES).select(
        "state", "city", TO_WHOLES.value().alias("commandes_totales")
    )
    overwrite_catalogue_table(report, table, location)
    return report.sparkSession.table(table)


def export_state_sales(shop: Shop, folder: str, single_file: bool = False) -> DataFrame:
    """Overwrite a CSV folder with `lines_with_state_sales` and read the result back.

    Each table is used more than once, so the required columns are cached to avoid re-parsing.
    """
    with (
        cached(shop.orders.select("orderid", "zipcode", "state")) as orders,
        cached(shop.lines) as lines,
        cached(shop.products.select("productid", "productgroupname")) as products,
    ):
        sales = lines_with_state_sales(Shop(orders, lines, products))
        export_df = sales.withColumnRenamed("state_sales", STATE_SALES_HEADING)
        write_csv(export_df, folder, single_file=single_file)
    written_df = read_written_csv(export_df.sparkSession, folder, export_df.schema)
    return written_df.withColumnRenamed(STATE_SALES_HEADING, "state_sales")


def order_lines_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized sales table: order lines joined to their orders and products."""
    return join_sales(Shop.from_tables(spark, data_dir))


def city_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total sales, to three decimals, per state and city."""
    totals = aggregate_sales(
        Shop.from_tables(spark, data_dir), ["state", "city"], TO_THOUSANDTHS
    )
    total_amount = TO_THOUSANDTHS.value().alias("total_amount")
    return totals.select("state", "city", "line_count", total_amount)


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each state."""
    return get_best_sellers(Shop.from_tables(spark, data_dir))
