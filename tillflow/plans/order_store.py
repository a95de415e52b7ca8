"""Query, load, copy and reconcile orders in the wide-column store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.times import REPORTING_TIME, utc_text
from tillflow.operators.diff import bag_difference
from tillflow.sources.tables import read_table
from tillflow.sources.wide_column import Catalogue, WideColumnTable

# Column mapping for the store's order table, and the number of regions for a new table.
ORDER_CATALOGUE = Catalogue.from_json("""{
    "table": {"namespace": "default", "name": "table_orders"},
    "rowkey": "key",
    "columns": {
        "order_id": {"cf": "rowkey", "col": "key"},
        "customer_id": {"cf": "orders", "col": "customerid"},
        "campaign_id": {"cf": "orders", "col": "campaignid"},
        "order_date": {"cf": "orders", "col": "orderdate"},
        "city": {"cf": "orders", "col": "city"},
        "state": {"cf": "orders", "col": "state"}
    }
}""")
NUM_REGIONS = 3

STORE_VIEW = "stored_orders"


def to_store_schema(orders: DataFrame) -> DataFrame:
    """Map the order export to the store's column names and convert its values to strings."""
    return orders.select(
        F.col("orderid").cast("string").alias("order_id"),
        F.col("customerid").cast("string").alias("customer_id"),
        F.col("campaignid").cast("string").alias("campaign_id"),
        utc_text(F.col("orderdate")).alias("order_date"),
        "city",
        "state",
    )


def get_orders_in_state(cells: DataFrame, state: str) -> DataFrame:
    """Return stored orders whose latest state value matches ``state``.

    Also registers all stored orders as the temporary view ``stored_orders``.
    """
    ORDER_CATALOGUE.to_rows(cells).createOrReplaceTempView(STORE_VIEW)
    query = f"SELECT * FROM {STORE_VIEW} WHERE state = :state"
    return cells.sparkSession.sql(query, args={"state": state})


def wide_orders_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders for Massachusetts."""
    return get_orders_in_state(read_table(spark, data_dir, "order_cells"), "MA")


def wide_orders_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest version of every order to a new wide-column table and return its rows."""
    target = WideColumnTable(
        spark, new_work_folder(spark, "order-store"), ORDER_CATALOGUE
    )
    target.copy_from(
        read_table(spark, data_dir, "order_cells"), NUM_REGIONS, REPORTING_TIME
    )
    return target.read()


def orders_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order export into a new wide-column table and return its cells."""
    table = WideColumnTable(
        spark, new_work_folder(spark, "order-store"), ORDER_CATALOGUE
    )
    table.create(
        to_store_schema(read_table(spark, data_dir, "shop_orders")),
        NUM_REGIONS,
        REPORTING_TIME,
    )
    return table.cells().drop("cell_ts")


def order_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the order export and the store."""
    return bag_difference(
        to_store_schema(read_table(spark, data_dir, "shop_orders")),
        ORDER_CATALOGUE.to_rows(read_table(spark, data_dir, "order_cells")),
        counts=("export_count", "store_count"),
    )
