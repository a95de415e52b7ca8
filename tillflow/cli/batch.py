"""CLI commands for batch jobs."""

import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tillflow.plans import (
    addresses,
    database,
    invoice_files,
    invoices,
    journeys,
    sales,
    texts,
)
from tillflow.plans.order_index import DocumentIndex, index_order_files
from tillflow.plans.order_messages import (
    ORDER_TOPIC,
    publish_orders_with_acks,
    publish_orders,
)
from tillflow.plans.order_store import ORDER_CATALOGUE, NUM_REGIONS
from tillflow.plans.tweet_messages import TWEET_TOPIC, export_kpi_report
from tillflow.reports import all_reports
from tillflow.settings import Settings
from tillflow.sources.listing import list_folders
from tillflow.sources.message_log import ParquetLog
from tillflow.sources.tables import SCHEMAS
from tillflow.sources.wide_column import WideColumnTable


def list_reports(spark: SparkSession, settings: Settings) -> None:
    """Print the name and summary of every built-in report."""
    for name, report_fn in sorted(all_reports().items()):
        print(f"{name}: {inspect.getdoc(report_fn).splitlines()[0]}")


def report(
    spark: SparkSession,
    settings: Settings,
    *,
    name: str,
    data_dir: str,
    output: str | None = None,
) -> None:
    """Run a built-in report on a data directory and show it or write a new Parquet dataset."""
    reports = all_reports()
    if name not in reports:
        raise SystemExit(f"no report {name!r}; see list-reports")
    report_df = reports[name](spark, data_dir)
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show()


def orders_report(
    spark: SparkSession,
    settings: Settings,
    *,
    orders: str,
    lines: str,
    products: str,
    table: str = sales.REPORT_TABLE,
    location: str | None = None,
) -> None:
    """Aggregate sales from TSV exports by state and city and save them as a catalog table."""
    shop = sales.Shop.from_files(spark, orders, lines, products)
    sales.save_orders_report(shop, table, location)


def state_sales(
    spark: SparkSession,
    settings: Settings,
    *,
    orders: str,
    lines: str,
    products: str,
    output: str,
    single_file: bool = False,
) -> None:
    """Export each order line with its state's total sales as CSV."""
    shop = sales.Shop.from_files(spark, orders, lines, products)
    sales.export_state_sales(shop, output, single_file)


def invoice_enrich(
    spark: SparkSession,
    settings: Settings,
    *,
    paths: Sequence[str],
    output: str,
    run_time: datetime | None = None,
) -> None:
    """Enrich invoice lines with amounts, discounts and net income and write them to Parquet."""
    lines_df = invoice_files.read_by_header(spark, list(paths))
    invoices.enrich_lines(
        lines_df, run_time or datetime.now(timezone.utc)
    ).write.parquet(output)


def invoice_calendar(
    spark: SparkSession,
    settings: Settings,
    *,
    paths: Sequence[str],
    output: str,
    run_time: datetime | None = None,
) -> None:
    """Derive calendar columns from invoice dates and write them to Parquet."""
    lines_df = invoice_files.read_by_position(spark, list(paths))
    invoices.build_date_features(
        lines_df, run_time or datetime.now(timezone.utc)
    ).write.parquet(output)


def invoice_types(
    spark: SparkSession, settings: Settings, *, folder: str, output: str
) -> None:
    """Infer column types per invoice file and across the directory and write them to Parquet."""
    invoice_files.infer_folder_types(spark, folder).write.parquet(output)


def invoice_typed(
    spark: SparkSession, settings: Settings, *, folder: str, output: str
) -> None:
    """Cast all invoice lines to the directory's inferred schema and write them to Parquet."""
    invoice_files.load_typed(spark, folder, output)


def invoice_load(
    spark: SparkSession,
    settings: Settings,
    *,
    folder: str,
    table: str,
    names: Sequence[str] | None = None,
    full: bool = False,
) -> None:
    """Append a directory's new invoice files to a table, or overwrite the table with --full."""
    invoice_table = invoice_files.InvoiceTable(spark, table)
    if not full:
        names = names or invoice_table.new_files_in(folder)
        invoice_table.append_new_files(
            invoice_files.read_named_files(spark, folder, names)
        )
    elif names:
        invoice_table.replace(invoice_files.read_named_files(spark, folder, names))
    else:
        invoice_table.replace(invoice_files.read_by_position(spark, folder))


def address_split(
    spark: SparkSession,
    settings: Settings,
    *,
    source: str,
    destination: str,
    single_file: bool = True,
) -> None:
    """Partition the address file into one CSV directory per department."""
    addresses.split_by_department(spark, source, destination, single_file)


def word_count(
    spark: SparkSession,
    settings: Settings,
    *,
    pattern: str,
    output: str,
    single_file: bool = True,
) -> None:
    """Count the words in the text files that match a pattern."""
    texts.save_word_counts(spark, pattern, output, single_file)


def list_files(
    spark: SparkSession, settings: Settings, *, root: str, output: str
) -> None:
    """List the files in the directories under a root path and write the listing to Parquet."""
    list_folders(spark, root).write.parquet(output)


def db_extract(
    spark: SparkSession, settings: Settings, *, output: str, split_by: str | None = None
) -> None:
    """Extract the table configured in [database] to Parquet."""
    table = settings.get("database", "table")
    database.extract_table(spark, settings.database(), table, output, split_by)


def db_summary(spark: SparkSession, settings: Settings, *, output: str) -> None:
    """Push the summary query in [database] down to the database and save the result."""
    sql = settings.file_text("database", "summary_query")
    database.summarize_orders(spark, settings.database(), sql, output)


def db_publish(
    spark: SparkSession, settings: Settings, *, snapshot_id: str | None = None
) -> None:
    """Publish a snapshot of the tables configured in [database] to topics in [log]."""
    tables, prefix = (
        settings.get("database", key) for key in ("snapshot_tables", "topic_prefix")
    )
    log = settings.message_log(spark)
    database.publish_snapshot(settings.database(), tables, log, prefix, snapshot_id)


def order_publish(
    spark: SparkSession,
    settings: Settings,
    *,
    orders: str,
    topic: str = ORDER_TOPIC,
    batch_key: str | None = None,
    receipts: str | None = None,
) -> None:
    """Publish a Parquet table of orders as JSON messages to a topic in [log].

    With --receipts, write each order's acknowledgement (partition, offset and timestamp) to a
    new Parquet dataset at that path.
    """
    orders_df = spark.read.schema(SCHEMAS["shop_orders"]).parquet(orders)
    log = settings.message_log(spark)
    if receipts is None:
        publish_orders(orders_df, log, topic, batch_key)
    elif isinstance(log, ParquetLog):
        publish_orders_with_acks(orders_df, log, topic, batch_key).write.parquet(
            receipts
        )
    else:
        raise SystemExit("Spark's Kafka sink gives no receipts")


def kpi_report(
    spark: SparkSession,
    settings: Settings,
    *,
    output: str,
    topic: str = TWEET_TOPIC,
    business_headings: bool = False,
    run_time: datetime | None = None,
) -> None:
    """Export tweet KPIs per day and quarter hour from a topic in [log] as CSV."""
    records_df = settings.message_log(spark).read([topic])
    export_kpi_report(
        records_df, output, run_time or datetime.now(timezone.utc), business_headings
    )


def order_index(spark: SparkSession, settings: Settings, *, pattern: str) -> None:
    """Append rows from semicolon-delimited order files to the index configured in [index]."""
    index = DocumentIndex(
        settings.get("index", "name"), settings.storage("index", "json")
    )
    index_order_files(spark, pattern, index)


def order_store_copy(
    spark: SparkSession,
    settings: Settings,
    *,
    cells: str,
    root: str,
    regions: int = NUM_REGIONS,
) -> None:
    """Copy the latest order versions from a Parquet table of cells to a new wide-column table."""
    table = WideColumnTable(spark, root, ORDER_CATALOGUE)
    table.copy_from(spark.read.parquet(cells), regions, datetime.now(timezone.utc))


def journey_load(
    spark: SparkSession,
    settings: Settings,
    *,
    writes: str,
    ttl_seconds: int = journeys.TTL_SECONDS,
) -> None:
    """Upsert a Parquet table of journey writes into the catalogue configured in [journeys]."""
    storage = settings.storage("journeys", "parquet")
    catalogue = journeys.open_journey_catalogue(
        spark, settings.get("journeys", "path"), storage
    )
    catalogue.upsert(
        spark.read.schema(SCHEMAS["journey_writes"]).parquet(writes), ttl_seconds
    )


def journey_compact(
    spark: SparkSession, settings: Settings, *, as_of: datetime | None = None
) -> None:
    """Compact the [journeys] catalogue to purge expired data and print the obsolete directories."""
    storage = settings.storage("journeys", "parquet")
    catalogue = journeys.open_journey_catalogue(
        spark, settings.get("journeys", "path"), storage
    )
    for obsolete_dir in catalogue.shed_expired(as_of or datetime.now(timezone.utc)):
        print(obsolete_dir)


def transfer(spark: SparkSession, settings: Settings) -> None:
    """Append rows from [source] to [target], each configured by a connector format and options."""
    source_df = settings.storage("source", "parquet").read(spark)
    settings.storage("target", "parquet").write(source_df, mode="append")
