"""Invoice line transformations: amounts, discounts, date features and income reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.money import Money
from tillflow.functions.numbers import to_int
from tillflow.functions.times import start_of_day, parse_timestamp, utc_day
from tillflow.operators.groups import sum_per_key
from tillflow.sources.files import write_orc
from tillflow.sources.tables import read_table

TOTAL_AMOUNT = Money("total_amount", 2)
NET_INCOME = Money("net_income", 2)

# Discount tiers by line amount: 0 below 15, 3 from 15 to 20 inclusive, and 4 above 20.
DISCOUNT_FROM, SMALL_DISCOUNT_UP_TO = 15, 20
SMALL_DISCOUNT, LARGE_DISCOUNT = 3, 4

# The value of the constant column, and the markets covered by the undiscounted lines report.
CONSTANT_VALUE = 50
MAIN_MARKETS = ("United Kingdom", "France", "USA")

# Column names used in the ORC lookup files.
KEY_HEADINGS = {
    "invoiceno": "InvoiceNo",
    "id_client": "ID du client",
    "stock_code": "code de la marchandise",
    "id_commande": "ID de la commande",
}


def with_income(lines: DataFrame) -> DataFrame:
    """Add the `TOTAL_AMOUNT`, ``reduction`` and `NET_INCOME` columns to each line.

    All three are null if the quantity or the unit price cannot be parsed.
    """
    amount = TOTAL_AMOUNT.value()
    discount = (
        F.when(amount > SMALL_DISCOUNT_UP_TO, LARGE_DISCOUNT)
        .when(amount >= DISCOUNT_FROM, SMALL_DISCOUNT)
        .when(amount.isNotNull(), 0)
    )
    return TOTAL_AMOUNT.of_product(lines, "quantity", "unitprice").withColumns(
        {
            "reduction": discount,
            NET_INCOME.name: F.col(TOTAL_AMOUNT.name) - discount,
            NET_INCOME.high: F.col(TOTAL_AMOUNT.high),
        }
    )


def enrich_lines(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Enrich invoice lines with a numeric stock code, an order key, amounts and discounts.

    ``reduction_test`` is an alternative flat discount on amounts above the threshold.
    """
    flat_discount = F.when(
        TOTAL_AMOUNT.value() > DISCOUNT_FROM, SMALL_DISCOUNT
    ).otherwise(0)
    return with_income(lines).select(
        F.col("row_label").alias("id_client"),
        "invoiceno",
        _stock_number().alias("stockcode"),
        "description",
        "quantity",
        "invoicedate",
        "unitprice",
        "customerid",
        "country",
        "invoicetimestamp",
        F.lit(CONSTANT_VALUE).alias("valeur_constante"),
        F.concat_ws("|", "invoiceno", "row_label").alias("id_commande"),
        TOTAL_AMOUNT.value(),
        F.lit(run_time).alias("created_dt"),
        flat_discount.alias("reduction_test"),
        "reduction",
        NET_INCOME.value(),
    )


def build_date_features(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Derive each line's due dates, age, quarter and date keys; null if its date is invalid."""
    invoice_date = F.col("invoice_date")
    return lines.select(
        "row_label",
        "invoiceno",
        _invoice_day().alias("invoice_date"),
        parse_timestamp(F.trim("invoicetimestamp")).alias("invoice_ts"),
    ).withColumns(
        {
            "plus_2_months": F.add_months(invoice_date, 2),
            "plus_30_days": invoice_date + 30,
            "minus_25_days": invoice_date - 25,
            "age_days": F.datediff(utc_day(F.lit(run_time)), invoice_date),
            "quarter_no": F.quarter(invoice_date),
            "date_id": F.unix_seconds(start_of_day(invoice_date)),
            "date_text": F.date_format(invoice_date, "dd-MM-yyyy"),
        }
    )


def filter_undiscounted_lines(lines: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Return lines from the given countries whose amount is below the discount threshold."""
    return (
        with_income(lines.where(F.col("country").isin(*countries)))
        .where(F.col("reduction") == 0)
        .select(
            F.col("row_label").alias("id_client"),
            "invoiceno",
            "country",
            TOTAL_AMOUNT.value(),
        )
    )


def aggregate_monthly_income(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, amounts, discounts and net income by invoice month and country."""
    month = F.trunc(_invoice_day(), "month").alias("month_start")
    metrics = [
        F.lit(1).alias("line_count"),
        *TOTAL_AMOUNT.parts,
        "reduction",
        *NET_INCOME.parts,
    ]
    keys = ["month_start", "country"]
    totals = sum_per_key(with_income(lines).select(month, "country", *metrics), keys)
    return totals.select(
        *keys, "line_count", TOTAL_AMOUNT.value(), "reduction", NET_INCOME.value()
    )


def parse_quantities(lines: DataFrame) -> DataFrame:
    """Parse each quantity as an integer, defaulting to 0 with ``converted`` false on failure."""
    quantity = to_int(F.col("quantity"))
    return lines.select(
        "row_label",
        "quantity",
        F.coalesce(quantity, F.lit(0)).alias("quantity_int"),
        quantity.isNotNull().alias("converted"),
    )


def export_keys(lines: DataFrame, output_dir: str, **orc_options) -> DataFrame:
    """Write the lines' key columns to a new ORC directory and read them back.

    By default, invoice numbers get a bloom filter and the high-cardinality client ids skip
    dictionary encoding. ``orc_options`` are passed to `write_orc` and override these defaults.
    """
    keys = lines.select("invoiceno", "row_label", _stock_number(), "invoiceno")
    keys = keys.toDF(*KEY_HEADINGS.values())
    defaults = {
        "bloom_filter_columns": [KEY_HEADINGS["invoiceno"]],
        "direct_encoding_columns": [KEY_HEADINGS["id_client"]],
    }
    write_orc(keys, output_dir, **{**defaults, **orc_options})
    return (
        lines.sparkSession.read.schema(keys.schema).orc(output_dir).toDF(*KEY_HEADINGS)
    )


def _stock_number() -> Column:
    return to_int(F.trim("stockcode"))


def _invoice_day() -> Column:
    return utc_day(parse_timestamp(F.trim("invoicedate")))


def invoices_not_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice lines without a discount in the United Kingdom, France and the USA."""
    return filter_undiscounted_lines(
        read_table(spark, data_dir, "invoice_lines"), MAIN_MARKETS
    )


def invoice_monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice income by month and country."""
    return aggregate_monthly_income(read_table(spark, data_dir, "invoice_lines"))


def quantity_safe_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of every invoice line as an integer."""
    return parse_quantities(read_table(spark, data_dir, "invoice_lines"))


def invoice_keys_orc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keys of all invoice lines to ORC and return the exported rows."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return export_keys(lines, new_work_folder(spark, "invoice-keys"))
