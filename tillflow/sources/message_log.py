"""Message logs: topics of keyed records, numbered by offset within partitions.

Jobs depend on the `MessageLog` interface, so the same job runs on a Kafka cluster or on topics
archived as Parquet. Records follow the schema of the ``topic_records`` table.
"""

import json
import logging
import posixpath
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.numbering import dense_numbers
from tillflow.sources import tables
from tillflow.sources.inline import create_inline_dataframe

RECORD_SCHEMA = tables.SCHEMAS["topic_records"]

_END_OFFSETS_FILE = "_end_offsets.json"
_HEAD_MARKER = "_markers/head"

logger = logging.getLogger(__name__)


class MessageLog(Protocol):
    """Interface for reading from and publishing to a message log."""

    spark: SparkSession

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the current records from the given topics (all topics by default)."""

    def stream(
        self, topics: Sequence[str] | None = None, gapless: bool = False
    ) -> DataFrame:
        """Stream records from the given topics, starting at the earliest offset.

        If ``gapless``, a record never arrives in a later micro-batch than a higher offset from
        the same partition.
        """

    def publish(self, messages: DataFrame, topic: str, batch_key: str) -> None:
        """Append ``record_key`` and ``record_value`` rows. ``batch_key`` identifies a retry."""


@dataclass(frozen=True)
class ParquetLog:
    """A message log stored as Parquet files at or below ``path``.

    Each topic supports one publisher at a time. A publisher that detects a concurrent commit fails
    and can retry, but no lock protects against simultaneous commits. Marker files point to the
    latest batch and to the batch for each batch key, so publishing need not list a topic's history.
    """

    spark: SparkSession
    path: str
    partitions: int = 6
    compression: str = "zstd"
    files_per_batch: int | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the current records from the given topics (all topics by default)."""
        reader = self.spark.read.schema(RECORD_SCHEMA)
        return _filter_by_topics(
            reader.parquet(self.path, recursiveFileLookup=True), topics
        )

    def stream(
        self, topics: Sequence[str] | None = None, gapless: bool = False
    ) -> DataFrame:
        """Stream records from the given topics.

        File order is not guaranteed, so a ``gapless`` micro-batch reads all available files.
        """
        records = tables.stream_parquet(
            self.spark,
            self.path,
            RECORD_SCHEMA,
            self.files_per_batch,
            bounded=not gapless,
        )
        return _filter_by_topics(records, topics)

    def publish(self, messages: DataFrame, topic: str, batch_key: str) -> None:
        """Append a batch atomically. Publishing is idempotent per ``batch_key``.

        Keyed messages are hash-partitioned and those with null keys are distributed round-robin.
        Offsets are contiguous within each partition. Multiple tasks may write to one partition,
        so order is preserved across batches but not guaranteed within a batch.
        """
        sequence, start_offsets = self._position(topic)
        if self._batch_folder(topic, batch_key):
            return
        partitioned_df = messages.select(
            F.col("record_key").cast("string"), F.col("record_value").cast("string")
        ).withColumn("partition_no", self._partition_no())
        batch_name = f"{sequence:010d}={_url_encode(batch_key)}"
        batch_dir = posixpath.join(self._topic_folder(topic), batch_name)
        with dense_numbers(partitioned_df, "partition_no", "number") as (
            numbered_df,
            counts,
        ):
            if not counts:
                return
            start_offset = F.get(
                F.lit(start_offsets).cast("array<bigint>"), F.col("partition_no")
            )
            records = numbered_df.select(
                F.lit(topic).alias("topic"),
                "partition_no",
                (start_offset + F.col("number")).alias("record_offset"),
                "record_key",
                "record_value",
                F.current_timestamp().alias("record_ts"),
            )
            end_offsets = [
                offset + counts.get(i, 0) for i, offset in enumerate(start_offsets)
            ]
            with filesystem.atomic_folder(self.spark, batch_dir) as staging_dir:
                records.write.parquet(staging_dir, compression=self.compression)
                filesystem.write_text(
                    self.spark,
                    f"{staging_dir}/{_END_OFFSETS_FILE}",
                    json.dumps(end_offsets),
                )
                if self._position(topic) != (sequence, start_offsets):
                    raise RuntimeError(
                        f"another publisher has appended to {topic!r} meanwhile"
                    )
                for marker in (_HEAD_MARKER, _batch_marker_path(batch_key)):
                    self._mark(topic, marker, batch_name)

    def stored_batch(self, topic: str, batch_key: str) -> DataFrame:
        """Return a batch's stored records, or an empty DataFrame if the batch does not exist."""
        batch_dir = self._batch_folder(topic, batch_key)
        if batch_dir is None:
            return create_inline_dataframe(self.spark, [], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(batch_dir)

    def _partition_no(self) -> Column:
        key = F.col("record_key")
        round_robin_id = F.monotonically_increasing_id() + F.spark_partition_id()
        partition_key = F.when(key.isNull(), round_robin_id).otherwise(F.xxhash64(key))
        return F.pmod(partition_key, F.lit(self.partitions)).cast("int")

    def _position(self, topic: str) -> tuple[int, list[int]]:
        """Return the topic's next batch sequence number and the next offset of each partition."""
        topic_dir = self._topic_folder(topic)
        last_batch = self._marked(topic, _HEAD_MARKER)
        last_batch = last_batch or filesystem.last_matching_name(
            self.spark, topic_dir, "[0-9]*=*"
        )
        if last_batch is None:
            return 0, [0] * self.partitions
        offsets = json.loads(
            filesystem.read_text(
                self.spark, f"{topic_dir}/{last_batch}/{_END_OFFSETS_FILE}"
            )
        )
        return int(last_batch.split("=")[0]) + 1, offsets + [0] * (
            self.partitions - len(offsets)
        )

    def _topic_folder(self, topic: str) -> str:
        return posixpath.join(self.path, f"topic-{_url_encode(topic)}")

    def _batch_folder(self, topic: str, batch_key: str) -> str | None:
        batch_name = self._marked(topic, _batch_marker_path(batch_key))
        return batch_name and posixpath.join(self._topic_folder(topic), batch_name)

    def _mark(self, topic: str, marker: str, name: str) -> None:
        filesystem.write_marker(
            self.spark, f"{self._topic_folder(topic)}/{marker}", name
        )

    def _marked(self, topic: str, marker: str) -> str | None:
        """Return the name of the batch a marker points to, or None if either is missing.

        Markers are written before their batch is committed, so the batch may not exist.
        """
        topic_dir = self._topic_folder(topic)
        name = filesystem.read_marker(self.spark, f"{topic_dir}/{marker}")
        return (
            name
            if name and filesystem.exists(self.spark, f"{topic_dir}/{name}")
            else None
        )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka, using Spark's ``spark-sql-kafka`` connector.

    ``options`` are passed to the connector: ``kafka.bootstrap.servers``, credentials and so on.
    Its sink provides at-least-once delivery, so republishing a batch creates duplicates.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    format: str = "kafka"

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the current records from the given topics (all topics by default)."""
        return self._records(self.spark.read, topics)

    def stream(
        self, topics: Sequence[str] | None = None, gapless: bool = False
    ) -> DataFrame:
        """Stream the given topics from the earliest offset. Kafka streams are always gapless."""
        return self._records(self.spark.readStream, topics)

    def publish(self, messages: DataFrame, topic: str, batch_key: str) -> None:
        """Append a batch, and return once all replicas have acknowledged it."""
        defaults = {"kafka.acks": "all", "kafka.compression.type": "gzip"}
        key_value_df = messages.select(
            F.col("record_key").cast("string"), "record_value"
        )
        writer = (
            key_value_df.toDF("key", "value").write.format(self.format).mode("append")
        )
        writer.options(**{**defaults, **self.options, "topic": topic}).save()

    def _records(self, reader, topics: Sequence[str] | None) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        options = {"startingOffsets": "earliest", **self.options, **subscription}
        return (
            reader.format(self.format)
            .options(**options)
            .load()
            .select(
                "topic",
                F.col("partition").alias("partition_no"),
                F.col("offset").alias("record_offset"),
                F.col("key").cast("string").alias("record_key"),
                F.col("value").cast("string").alias("record_value"),
                F.col("timestamp").alias("record_ts"),
            )
        )


def open_archived_log(spark: SparkSession, data_dir: str) -> ParquetLog:
    """Open the ``topic_records`` table in ``data_dir`` as a message log for reading."""
    return ParquetLog(spark, tables.table_path(data_dir, "topic_records"))


def create_empty_log(spark: SparkSession) -> ParquetLog:
    """Create an empty message log in a new work directory."""
    path = filesystem.new_work_folder(spark, "log")
    filesystem.make_folder(spark, path)
    return ParquetLog(spark, path)


def as_messages(
    df: DataFrame, value: Column, key: Column | str | None = None
) -> DataFrame:
    """Convert rows to the schema `MessageLog.publish` expects. A string ``key`` is a literal."""
    return df.select(
        F.lit(key).cast("string").alias("record_key"), value.alias("record_value")
    )


def publish_with_retries(
    log: MessageLog,
    messages: DataFrame,
    topic: str,
    batch_key: str,
    max_retries: int = 3,
    pause_seconds: float = 0.1,
) -> None:
    """Publish a batch, retrying on failure with exponential backoff."""
    for attempt in range(max_retries + 1):
        try:
            log.publish(messages, topic, batch_key)
            return
        except Exception as error:
            if attempt == max_retries:
                raise
            logger.warning(
                "sending batch %s to %s again after: %s", batch_key, topic, error
            )
            time.sleep(pause_seconds * 2**attempt)


def _filter_by_topics(records: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return records if topics is None else records.where(F.col("topic").isin(*topics))


def _batch_marker_path(batch_key: str) -> str:
    return f"_markers/key-{_url_encode(batch_key)}"


def _url_encode(name: str) -> str:
    return quote(name, safe="")
