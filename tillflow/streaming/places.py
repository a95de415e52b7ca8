"""Streaming consumer for the place topic."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.operators.json_messages import with_parsed_message
from tillflow.sources.batch_tables import AppendTable
from tillflow.sources.message_log import open_archived_log
from tillflow.streaming.consumer import Consumer
from tillflow.streaming.runner import AVAILABLE_NOW, MicroBatch, TriggerConfig

# Topic name and message schema.
PLACE_TOPIC = "places"
PLACE_MESSAGE_SCHEMA = "Zipcode int, ZipCodeType string, City string, State string"

MESSAGE_VIEW = "place_messages"

_PLACE_SCHEMA = f"topic string, partition_no int, record_offset bigint, {PLACE_MESSAGE_SCHEMA.lower()}"


def parse_places(records: DataFrame) -> DataFrame:
    """Parse each record into a typed row. Malformed messages are kept with null message fields."""
    places = with_parsed_message(records, PLACE_MESSAGE_SCHEMA)
    places = places.select("topic", "partition_no", "record_offset", "message.*")
    return places.toDF(*(name.lower() for name in places.columns))


def get_places_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table written by `consume_places`."""
    return AppendTable(spark, posixpath.join(folder, "places"), _PLACE_SCHEMA)


def consume_places(
    consumer: Consumer, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Store each place message as a typed row.

    Any session can query the latest batch's raw records as ``global_temp.place_messages``.
    """
    table = get_places_table(consumer.log.spark, folder)

    def write_batch(batch: MicroBatch) -> None:
        batch.rows.createOrReplaceGlobalTempView(MESSAGE_VIEW)
        table.append(parse_places(batch.rows), batch.id)

    consumer.run(write_batch, folder, trigger)


def summarize_offset_coverage(places: DataFrame) -> DataFrame:
    """Summarize offsets per partition. Equal row and distinct offset counts mean no duplicates."""
    return places.groupBy("partition_no").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("record_offset").alias("distinct_offsets"),
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        F.count("zipcode").alias("with_zipcode"),
    )


def place_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the place topic from the earliest offsets and return the parsed rows."""
    folder = new_work_folder(spark, "places")
    consumer = Consumer.of_group(
        open_archived_log(spark, data_dir), "place-loader", [PLACE_TOPIC]
    )
    consume_places(consumer, folder)
    return get_places_table(spark, folder).read().drop("topic")
