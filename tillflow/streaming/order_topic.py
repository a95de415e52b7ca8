"""Streaming jobs for the order topic, which carries order inserts and updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.money import Money
from tillflow.functions.numbers import as_plain_decimal
from tillflow.operators.groups import latest_per_key, sum_per_key
from tillflow.operators.json_messages import with_parsed_message
from tillflow.plans.order_messages import ORDER_MESSAGE, ORDER_TOPIC
from tillflow.plans.order_store import ORDER_CATALOGUE
from tillflow.sources.batch_tables import lookup_optimized_storage
from tillflow.sources.message_log import open_archived_log
from tillflow.sources.tables import read_table
from tillflow.sources.wide_column import CELL_SCHEMA
from tillflow.streaming.consumer import Consumer, deliver_records, deliveries
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StateTable,
    run_stream,
)

# Pre-existing cells have a null partition and offset. Nulls sort first, so messages win ties.
_CELL_VERSION_COLUMNS = ["cell_ts", "partition_no", "record_offset"]
_CELLS = StateTable(
    "cells",
    f"{CELL_SCHEMA}, partition_no int, record_offset bigint",
    partial(
        latest_per_key,
        keys=["rowkey", "cf", "qualifier"],
        version=_CELL_VERSION_COLUMNS,
    ),
)

_AMOUNT = Money("amount", 0)
_MAX_LOOKUP_ORDERS = 1_000
_ORDERS = StateTable(
    "orders",
    "orderid string, version struct<record_ts timestamp, partition_no int, record_offset bigint>, "
    f"state string, city string, {_AMOUNT.schema}",
    partial(latest_per_key, keys=["orderid"], version=["version"]),
    lookup_optimized_storage("orderid"),
)
_CITY_REPORT = StateTable(
    "report",
    f"state string, city string, order_count bigint, priced_count bigint, {_AMOUNT.schema}",
    partial(sum_per_key, keys=["state", "city"]),
)


def upsert_order_cells(
    records: DataFrame,
    stored_cells: DataFrame,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Upsert order messages, cell by cell, into a snapshot of the wide-column order store.

    Each non-null field becomes a cell versioned by the record timestamp, so a late message never
    overwrites a newer cell. The snapshot is taken on the job's first run.
    """
    table = _CELLS.table(records.sparkSession, folder)
    null_position_cols = dict.fromkeys(
        ["partition_no", "record_offset"], F.lit(None).cast("int")
    )
    table.upsert(
        ORDER_CATALOGUE.mapped_cells(stored_cells).withColumns(null_position_cols), 0
    )
    cells = _parse_order_messages(records).select(
        F.col("message.orderid").alias("rowkey"),
        ORDER_CATALOGUE.unpivot(lambda column: F.col("message")[column.qualifier]),
        F.col("record_ts").alias("cell_ts"),
        "partition_no",
        "record_offset",
    )
    non_null_cells = cells.dropna(subset="cell_value")
    run_stream(
        non_null_cells,
        lambda batch: table.upsert(batch.rows, batch.id + 1),
        folder,
        pace,
    )


def upserted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order rows from the store maintained by `upsert_order_cells`."""
    return ORDER_CATALOGUE.to_rows(
        _CELLS.table(spark, folder).versions(), _CELL_VERSION_COLUMNS
    )


def follow_city_report(
    records: DataFrame, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Maintain order counts and totals per state and city, using each order's latest version.

    The report is updated incrementally: each batch adds its new versions and retracts superseded
    ones from their previous groups. Small batches look up their orders through bloom filters to
    avoid scanning the full history.
    """
    orders = _ORDERS.table(records.sparkSession, folder)
    report = _CITY_REPORT.table(records.sparkSession, folder)

    def update_report(batch: MicroBatch) -> None:
        orders.upsert(batch.rows, batch.id)
        incoming = orders.versions(since=batch.id)
        existing = orders.versions(before=batch.id)
        id_rows = (
            incoming.select("orderid").take(_MAX_LOOKUP_ORDERS + 1) if batch.id else []
        )
        if len(id_rows) <= _MAX_LOOKUP_ORDERS:
            existing = existing.where(
                F.col("orderid").isin([row.orderid for row in id_rows])
            )
        report.upsert(_compute_report_deltas(incoming, existing), batch.id)

    units = F.col("message.numunit")
    price = as_plain_decimal(F.col("message.totalprice"))
    versions = _AMOUNT.of_product(
        _parse_order_messages(records), units.cast("string"), price
    ).select(
        "message.orderid",
        F.struct("record_ts", "partition_no", "record_offset").alias("version"),
        "message.state",
        "message.city",
        *_AMOUNT.parts,
    )
    run_stream(versions, update_report, folder, pace)


def city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report maintained by `follow_city_report`, excluding groups with no orders."""
    total = F.when(F.col("priced_count") > 0, _AMOUNT.value())
    groups = _CITY_REPORT.table(spark, folder).read().where(F.col("order_count") > 0)
    return groups.select(
        "state", "city", "order_count", total.alias("commandes_totales")
    )


def _parse_order_messages(records: DataFrame) -> DataFrame:
    return with_parsed_message(records, ORDER_MESSAGE).where(
        F.col("message.orderid") != ""
    )


def _compute_report_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return a positive delta per new latest order version and a retraction per superseded one."""
    previous_versions = _ORDERS.fold(existing.join(incoming, "orderid", "semi"))
    changes = (
        incoming.alias("new")
        .join(previous_versions.alias("old"), "orderid", "left")
        .where("old.version IS NULL OR new.version > old.version")
    )
    deltas = [
        F.struct(
            F.col(f"{side}.version").isNotNull().alias("counts"),
            f"{side}.state",
            f"{side}.city",
            F.lit(sign).alias("order_count"),
            (F.col(f"{side}.amount").isNotNull().cast("int") * sign).alias(
                "priced_count"
            ),
            *((F.col(f"{side}.{part}") * sign).alias(part) for part in _AMOUNT.parts),
        )
        for side, sign in (("new", 1), ("old", -1))
    ]
    return changes.select(F.inline(F.array(*deltas))).where("counts").drop("counts")


def order_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the order topic with a new consumer group and return all delivered records."""
    folder = new_work_folder(spark, "order-consumer")
    consumer = Consumer.of_group(
        open_archived_log(spark, data_dir), "order-reader", [ORDER_TOPIC]
    )
    deliver_records(consumer, folder)
    return deliveries(spark, folder).read().drop("group_id")


def order_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders after upserting all messages from the order topic."""
    folder = new_work_folder(spark, "order-upsert")
    records = open_archived_log(spark, data_dir).stream([ORDER_TOPIC])
    upsert_order_cells(records, read_table(spark, data_dir, "order_cells"), folder)
    return upserted_orders(spark, folder)


def order_topic_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and city report after processing all messages from the order topic."""
    folder = new_work_folder(spark, "city-report")
    follow_city_report(open_archived_log(spark, data_dir).stream([ORDER_TOPIC]), folder)
    return city_report(spark, folder)
