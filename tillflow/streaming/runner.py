"""Helpers for running checkpointed micro-batch streaming queries."""

import math
import posixpath
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sources.batch_tables import PARQUET, KeyedTable, Storage


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    If ``batch_seconds`` is None, the query processes all available input and stops. Otherwise it
    triggers a batch at that interval until ``stop_after_seconds`` elapses or it is interrupted.
    """

    batch_seconds: float | None = None
    stop_after_seconds: float = math.inf


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. All three fields are unchanged when it is replayed after a failure.

    ``id`` increases monotonically within a query, and ``key`` is unique across queries.
    """

    rows: DataFrame
    id: int
    key: str


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    folder: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
    on_idle: Callable[[], None] = lambda: None,
    on_tick: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch to ``batch_handler``, blocking until the query stops.

    A handler error stops the query with the batch uncommitted, so it is replayed on restart.
    Spark creates no batch when there is no input; ``on_idle`` is called for that interval or run.
    ``on_tick`` is called at every trigger interval while a live query is active.
    """
    batch_processed = threading.Event()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))
        batch_processed.set()

    def on_interval(query: StreamingQuery) -> None:
        has_pending_data = query.isActive and query.status["isDataAvailable"]
        if not has_pending_data and not batch_processed.is_set():
            on_idle()
        batch_processed.clear()
        if query.isActive:
            on_tick()

    _run_query(stream.writeStream.foreachBatch(on_batch), folder, trigger, on_interval)


def write_parquet_stream(
    stream: DataFrame, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append a stream to Parquet with Spark's exactly-once file sink and return the output."""
    path = posixpath.join(folder, "rows")
    _run_query(
        stream.writeStream.format("parquet").option("path", path), folder, trigger
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _run_query(
    writer: DataStreamWriter,
    folder: str,
    trigger: TriggerConfig,
    on_interval: Callable[[StreamingQuery], None] = lambda query: None,
) -> None:
    writer = writer.option("checkpointLocation", posixpath.join(folder, "checkpoint"))
    if trigger.batch_seconds is None:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(
            processingTime=f"{trigger.batch_seconds} seconds"
        ).start()
    deadline = time.monotonic() + trigger.stop_after_seconds
    try:
        should_stop = False
        while not should_stop:
            query.awaitTermination(trigger.batch_seconds)
            should_stop = not query.isActive or time.monotonic() >= deadline
            on_interval(query)
        if error := query.exception():
            raise error
    finally:
        query.stop()


@dataclass(frozen=True)
class StateTable:
    """A keyed state table maintained by a stream; see `KeyedTable` for ``fold``."""

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    storage: Storage = PARQUET

    def table(self, spark: SparkSession, folder: str) -> KeyedTable:
        """Return the table in a job's folder. It is safe to read while the job runs."""
        path = posixpath.join(folder, self.name)
        return KeyedTable(spark, path, self.schema, self.fold, self.storage)

    def follow(
        self, stream: DataFrame, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Upsert each micro-batch of the stream into the table."""
        table = self.table(stream.sparkSession, folder)
        run_stream(
            stream, lambda batch: table.upsert(batch.rows, batch.id), folder, trigger
        )
