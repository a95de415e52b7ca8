"""JSON serialization and publishing jobs for order messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.numbers import is_finite
from tillflow.functions.times import utc_day
from tillflow.operators.json_messages import json_object, with_parsed_message
from tillflow.sources.message_log import (
    MessageLog,
    ParquetLog,
    as_messages,
    create_empty_log,
    publish_with_retries,
)
from tillflow.sources.tables import read_table

# Topic, schema and date format for order messages.
ORDER_TOPIC = "orderline"
ORDER_MESSAGE = (
    "orderid string, customerid string, campaignid string, orderdate string, city string, "
    "state string, zipcode string, paymenttype string, totalprice double, numorderlines int, "
    "numunit int"
)
ORDER_DATE_FORMAT = "dd/MM/yyyy"

_NUMERIC_FIELDS = ("totalprice", "numorderlines", "numunit")


def encode_orders(orders: DataFrame) -> DataFrame:
    """Encode each order as a keyless message. Null strings become empty; null numbers stay null."""
    price = F.col("totalprice")
    orders = orders.withColumns(
        {
            "orderdate": F.date_format(utc_day(F.col("orderdate")), ORDER_DATE_FORMAT),
            "totalprice": F.when(is_finite(price), price),
        }
    )
    string_columns = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in orders.columns
        if name not in _NUMERIC_FIELDS
    }
    return as_messages(orders.withColumns(string_columns), json_object("*"))


def decode_orders(records: DataFrame) -> DataFrame:
    """Parse each record's order message and append its fields as columns."""
    return with_parsed_message(records, ORDER_MESSAGE).select(
        *records.columns, "message.*"
    )


def publish_orders(
    orders: DataFrame,
    log: MessageLog,
    topic: str = ORDER_TOPIC,
    batch_key: str | None = None,
) -> str:
    """Publish orders as one batch, retrying on failure, and return the batch key.

    A scheduler should pass its own ``batch_key`` so that reruns are idempotent.
    """
    batch_key = batch_key or f"orders-{uuid.uuid4()}"
    publish_with_retries(log, encode_orders(orders), topic, batch_key)
    return batch_key


def publish_orders_with_acks(
    orders: DataFrame,
    log: ParquetLog,
    topic: str = ORDER_TOPIC,
    batch_key: str | None = None,
) -> DataFrame:
    """Like `publish_orders`, but return each order's topic, partition, offset and timestamp.

    Acknowledgements are read from the stored records, so only persisted messages are acknowledged.
    """
    records = log.stored_batch(topic, publish_orders(orders, log, topic, batch_key))
    return with_parsed_message(records, "orderid string, customerid string").select(
        "topic",
        F.col("message.orderid").try_cast("bigint").alias("orderid"),
        F.col("message.customerid").try_cast("bigint").alias("customerid"),
        "partition_no",
        "record_offset",
        "record_ts",
    )


def order_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all orders to a new topic and return the messages with their decoded fields."""
    log = create_empty_log(spark)
    publish_orders(read_table(spark, data_dir, "shop_orders"), log)
    return decode_orders(
        log.read([ORDER_TOPIC]).select("topic", "record_key", "record_value")
    )
