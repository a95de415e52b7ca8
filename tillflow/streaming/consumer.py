"""Consumer groups that read topics from committed offsets and commit processed offsets."""

import json
import logging
import posixpath
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.layout import cached
from tillflow.plans.log_health import offset_ranges
from tillflow.sources.batch_tables import AppendTable
from tillflow.sources.group_offsets import GROUP_PARTITION_KEYS, OffsetStore
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.message_log import MessageLog, open_archived_log
from tillflow.sources.tables import read_table
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    run_stream,
)

START_POSITIONS = ("earliest", "latest")

_OFFSET_SCHEMA = (
    "group_id string, topic string, partition_no int, committed_offset bigint"
)
_DELIVERY_SCHEMA = (
    "group_id string, topic string, partition_no int, record_offset bigint, record_key string, "
    "record_value string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """Reads a log for the ``group_id`` and ``topic`` pairs in ``subscriptions``, in one pass.

    Each group resumes from its committed offsets, falling back to the ``start`` position. Offsets
    are stored in the job's folder, or at ``offsets_path`` so that another job can take over the
    group. As with Spark's Kafka source, starting offsets apply only to the first run; restarts
    resume from the checkpoint.
    """

    log: MessageLog
    subscriptions: DataFrame
    topics: Sequence[str] | None = None
    start: str = "earliest"
    offsets_path: str | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )

    @classmethod
    def of_group(
        cls, log: MessageLog, group_id: str, topics: Sequence[str], **options
    ) -> "Consumer":
        """Create a consumer for a single group."""
        pairs = [(group_id, topic) for topic in dict.fromkeys(topics)]
        subscriptions = create_inline_dataframe(
            log.spark, pairs, "group_id string, topic string"
        )
        return cls(log, subscriptions, topics, **options)

    def offsets(self, folder: str) -> OffsetStore:
        """Return the offset store for the consumer groups."""
        return OffsetStore(
            self.log.spark, self.offsets_path or posixpath.join(folder, "offsets")
        )

    def run(
        self,
        batch_handler: Callable[[MicroBatch], None],
        folder: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
        on_idle: Callable[[], None] = lambda: None,
        flush: Callable[[], None] = lambda: None,
    ) -> None:
        """Pass each non-empty batch of records, with their ``group_id``, to ``batch_handler``.

        The backlog is processed in bounded batches, which may leave lower offsets pending. Offsets
        are therefore committed only when no records are pending: after the backlog, then after each
        live batch. ``flush`` runs before each commit to finish any work the handler deferred.
        """
        spark = self.log.spark
        offset_store = self.offsets(folder)
        start_offsets = self._start_offsets(offset_store, folder)
        marker_path = posixpath.join(folder, "uncommitted.json")
        end_offsets = {
            tuple(key): end
            for *key, end in filesystem.read_marker(spark, marker_path) or []
        }

        def commit() -> None:
            flush()
            if end_offsets:
                offset_store.commit(
                    create_inline_dataframe(
                        spark, _offsets_to_rows(end_offsets), _OFFSET_SCHEMA
                    )
                )
                end_offsets.clear()
                filesystem.write_marker(spark, marker_path, [])

        def consume(batch: MicroBatch) -> None:
            with cached(batch.rows):
                ranges = sorted(offset_ranges(batch.rows, ["group_id"]).collect())
                if not ranges:
                    on_idle()
                    return
                batch_handler(batch)
            logger.info(
                "batch %d: %d records",
                batch.id,
                sum(row.record_count for row in ranges),
            )
            for row in ranges:
                logger.info(
                    "group %s read %s-%d from offset %d until %d: %d records", *row
                )
                end_offsets[row[:3]] = max(
                    end_offsets.get(row[:3], row.until_offset), row.until_offset
                )
            filesystem.write_marker(spark, marker_path, _offsets_to_rows(end_offsets))

        def consume_and_commit(batch: MicroBatch) -> None:
            consume(batch)
            commit()

        backlog_stream = self.unread(self.log.stream(self.topics), start_offsets)
        run_stream(backlog_stream, consume, folder, AVAILABLE_NOW, on_idle)
        commit()
        if trigger.batch_seconds is not None:
            live_stream = self.unread(
                self.log.stream(self.topics, gapless=True), start_offsets
            )
            run_stream(live_stream, consume_and_commit, folder, trigger, on_idle)

    def unread(
        self, records: DataFrame, start_offsets: Sequence[Sequence]
    ) -> DataFrame:
        """Return each record once per subscribed group, skipping those before its start offset.

        Records consumed by every group are filtered with simple predicates to allow pushdown.
        """
        subscribed_records = records.join(self.subscriptions, "topic")
        if not start_offsets:
            return subscribed_records
        group_counts = Counter(row.topic for row in self.subscriptions.collect())
        offsets_by_partition = defaultdict(list)
        for _, topic, partition, offset in start_offsets:
            offsets_by_partition[topic, partition].append(offset)
        offset, committed_offset = F.col("record_offset"), F.col("committed_offset")
        predicates = [
            (F.col("topic") != topic)
            | (F.col("partition_no") != partition_no)
            | (offset >= min(offsets))
            for (topic, partition_no), offsets in offsets_by_partition.items()
            if len(offsets) == group_counts[topic]
        ]
        return (
            subscribed_records.where(_build_balanced_conjunction(predicates))
            .join(
                create_inline_dataframe(self.log.spark, start_offsets, _OFFSET_SCHEMA),
                GROUP_PARTITION_KEYS,
                "left",
            )
            .where(committed_offset.isNull() | (offset >= committed_offset))
            .drop("committed_offset")
        )

    def _start_offsets(self, offset_store: OffsetStore, folder: str) -> list[list]:
        """Return the snapshot of committed offset rows, creating it on the job's first run.

        Files may arrive out of offset order, so filtering by later commits could skip records.
        """
        spark = self.log.spark
        snapshot_dir = posixpath.join(folder, "first-offsets")
        if not filesystem.exists(spark, snapshot_dir):
            if self.start == "latest":
                end_offsets = self.subscriptions.join(
                    offset_ranges(self.log.read(self.topics)), "topic"
                )
                end_offsets = end_offsets.join(
                    offset_store.read(), GROUP_PARTITION_KEYS, "anti"
                )
                offset_store.commit(
                    end_offsets.withColumnRenamed("until_offset", "committed_offset")
                )
            subscribed_offsets = offset_store.read().join(
                self.subscriptions, ["group_id", "topic"], "semi"
            )
            rows = (
                subscribed_offsets.select(*GROUP_PARTITION_KEYS, "committed_offset")
                .dropna()
                .collect()
            )
            with filesystem.atomic_folder(spark, snapshot_dir) as staging_dir:
                filesystem.write_text(
                    spark, f"{staging_dir}/offsets.json", json.dumps(rows)
                )
        return json.loads(filesystem.read_text(spark, f"{snapshot_dir}/offsets.json"))


def _offsets_to_rows(offsets: dict[tuple, int]) -> list[tuple]:
    return [(*key, offset) for key, offset in offsets.items()]


def _build_balanced_conjunction(conditions: list[Column]) -> Column:
    """AND the conditions as a balanced tree to limit recursion depth in the optimizer."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(True)
    return _build_balanced_conjunction(conditions[::2]) & _build_balanced_conjunction(
        conditions[1::2]
    )


def deliveries(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table written by `deliver_records`."""
    return AppendTable(spark, posixpath.join(folder, "deliveries"), _DELIVERY_SCHEMA)


def deliver_records(
    consumer: Consumer, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> None:
    """Append each unread record once per group, unparsed, with its topic, partition and offset."""
    table = deliveries(consumer.log.spark, folder)
    consumer.run(lambda batch: table.append(batch.rows, batch.id), folder, trigger)


def consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each known group from its committed offsets and return the delivered records."""
    committed_offsets = read_table(spark, data_dir, "group_offsets")
    subscriptions = committed_offsets.select("group_id", "topic").distinct()
    consumer = Consumer(open_archived_log(spark, data_dir), subscriptions)
    folder = filesystem.new_work_folder(spark, "resume")
    consumer.offsets(folder).commit(committed_offsets)
    deliver_records(consumer, folder)
    return deliveries(spark, folder).read()
