"""Order-level reports: time windows, sizes, values and locations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.numbers import is_finite, safe_quotient, to_int
from tillflow.functions.strings import format_tuple
from tillflow.functions.times import REPORTING_TIME, utc_day
from tillflow.operators.joins import count_by
from tillflow.sources.files import read_lines, write_lines
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.tables import read_table

# Default lookup of state codes to names.
STATE_NAMES = (("AK", "Alaska"), ("IL", "Illinois"), ("KY", "Kentucky"))

# Format of the read date label. It uses a 12-hour clock, so midnight renders as 12:00:00.
READ_LABEL_FORMAT = "dd/MMMM/yyyy hh:mm:ss"

SIZE_BANDS = range(1, 15, 2)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def assign_periods(
    orders: DataFrame, run_time: datetime, duration: str = "10 minutes"
) -> DataFrame:
    """Assign each order with a non-null date to a tumbling window and add the read timestamp."""
    return orders.select(
        "orderid", "orderdate", F.window("orderdate", duration)
    ).select(
        "orderid",
        "orderdate",
        F.col("window.start").alias("period_start"),
        F.col("window.end").alias("period_end"),
        F.lit(run_time).alias("read_at"),
        F.date_format(utc_day(F.lit(run_time)), READ_LABEL_FORMAT).alias("read_label"),
    )


def get_top_orders_by_value(orders: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` orders by value, breaking ties by id for deterministic results."""
    sort_keys = [F.desc("totalprice"), "orderid", "customerid"]
    top_orders = (
        orders.where(is_finite(F.col("totalprice"))).orderBy(*sort_keys).limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return top_orders.select(rank, "orderid", "customerid", "totalprice")


def with_units_per_line(orders: DataFrame) -> DataFrame:
    """Compute units per line by integer division: 0 for an order without lines, null if unknown."""
    units = F.col("numunit")
    line_count = F.col("numorderlines")
    return orders.select(
        "orderid",
        units,
        line_count,
        safe_quotient(units, line_count).alias("units_per_line"),
        line_count.eqNullSafe(0).alias("zero_divisor"),
    )


def with_state_names(orders: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``state_name`` from a list of codes and names, without adding or dropping rows."""
    if len(dict(names)) < len(names):
        raise ValueError("a state code is listed more than once")
    lookup = create_inline_dataframe(
        orders.sparkSession, names, "state string, state_name string"
    )
    return orders.join(lookup, "state", "left").select(*orders.columns, "state_name")


def count_orders_by_size_band(orders: DataFrame, starts: range) -> DataFrame:
    """Count orders per unit-count band. Each band ends just before the next one starts."""
    if not starts or starts.step < 0:
        raise ValueError("the bands need a rising range of starts")
    units = F.col("numunit")
    banded_orders = orders.where(
        units.between(starts[0], starts[-1] + starts.step - 1)
    ).select(
        (units - F.pmod(units - starts.start, F.lit(starts.step))).alias("band_start")
    )
    bands = orders.sparkSession.range(starts.start, starts.stop, starts.step).select(
        F.col("id").cast("int").alias("band_start"),
        (F.col("id") + starts.step - 1).cast("int").alias("band_end"),
    )
    counts = count_by(banded_orders, ["band_start"], "order_count")
    return bands.join(counts, "band_start", "left").fillna({"order_count": 0})


def estimate_value_quantiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate order value quantiles per state, with relative rank error at most ``1 / accuracy``.

    Tasks emit mergeable sketches, so a skewed state is never sorted in a single task.
    """
    estimates = F.percentile_approx("totalprice", list(QUANTILES.values()), accuracy)
    return (
        orders.where(is_finite(F.col("totalprice")))
        .groupBy("state")
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def collect_unit_lists(lines: DataFrame) -> DataFrame:
    """Collect each order's valid quantities into an array in line order, and add derived columns.

    Large orders are sorted in blocks of line ids, and only the quantities are merged in the final
    aggregation. The array is a single value, so it is subject to Spark's row size limit.
    """
    quantities = lines.select(
        "orderid", "orderlineid", to_int(F.col("numunits")).alias("units")
    )
    return (
        quantities.dropna(subset=["orderid", "units"])
        .groupBy("orderid", F.shiftright("orderlineid", 16).alias("block"))
        .agg(_units_sorted_by("orderlineid").alias("units"))
        .groupBy("orderid")
        .agg(F.flatten(_units_sorted_by("block")).alias("units"))
        .withColumns(
            {
                "doubled": F.transform("units", lambda units: units.cast("bigint") * 2),
                "above_five": F.filter("units", lambda units: units > 5),
                "first_units": F.get("units", 0),
                "second_units": F.get("units", 1),
            }
        )
    )


def _units_sorted_by(sort_key: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_key, "units")))["units"]


def export_as_text(
    orders: DataFrame, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Write one ``(city,state,orderid)`` line per order to a new directory and read them back."""
    line = format_tuple(F.col("city"), F.col("state"), F.col("orderid"))
    write_lines(
        orders.select(F.translate(line, "\r\n", "  ")),
        output_dir,
        single_file=single_file,
    )
    return read_lines(orders.sparkSession, output_dir).select("line_text")


def order_ten_minute_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orders to ten-minute tumbling windows."""
    return assign_periods(read_table(spark, data_dir, "shop_orders"), REPORTING_TIME)


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 orders by value."""
    return get_top_orders_by_value(read_table(spark, data_dir, "shop_orders"), 50)


def units_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's units per line, truncated to an integer."""
    return with_units_per_line(read_table(spark, data_dir, "shop_orders"))


def state_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its state name from the default lookup, or null if unmatched."""
    orders = read_table(spark, data_dir, "shop_orders").select("orderid", "state")
    return with_state_names(orders, STATE_NAMES)


def order_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with 1 to 2 units, 3 to 4 units and so on up to 14."""
    return count_orders_by_size_band(
        read_table(spark, data_dir, "shop_orders"), SIZE_BANDS
    )


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of order value per state."""
    return estimate_value_quantiles(read_table(spark, data_dir, "shop_orders"))


def order_unit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line quantities as original, doubled and filtered arrays."""
    return collect_unit_lists(read_table(spark, data_dir, "order_lines"))


def orders_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all orders as plain text and return the exported lines."""
    orders = read_table(spark, data_dir, "shop_orders")
    return export_as_text(orders, new_work_folder(spark, "order-text"))
