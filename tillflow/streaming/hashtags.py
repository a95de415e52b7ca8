"""Hashtag extraction and sliding-window counts for the tweet stream."""

import math
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.filesystem import new_work_folder
from tillflow.functions.strings import hashtags
from tillflow.functions.times import floor_time
from tillflow.operators.groups import sum_per_key
from tillflow.operators.joins import null_safe_left_join
from tillflow.sources.batch_tables import AppendTable
from tillflow.sources.tables import stream_table
from tillflow.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    StateTable,
    run_stream,
    write_parquet_stream,
)

FRENCH = "fr"

_PANES = StateTable(
    "panes",
    "pane_start timestamp, hashtag string, occurrences bigint",
    partial(sum_per_key, keys=["pane_start", "hashtag"]),
)
_ARRIVALS = StateTable(
    "arrivals",
    "batch_start timestamp, pane_start timestamp, hashtag string, occurrences bigint",
    partial(sum_per_key, keys=["batch_start", "pane_start", "hashtag"]),
)
# Added to epoch seconds so that any timestamp maps to a positive 14-digit batch ID.
_EPOCH_ID_OFFSET = 2 * 10**13


@dataclass(frozen=True)
class SlidingHashtagWindows:
    """Hashtag counts for one language over sliding ingestion-time windows."""

    language: str = FRENCH
    length_seconds: int = 180
    slide_seconds: int = 15

    def follow(
        self, tweets: DataFrame, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Update the counts incrementally, accepting arbitrarily late tweets.

        Windows overlap, so each occurrence is counted once in a pane, a time slice that never
        crosses a window boundary. Panes are aggregated into windows at read time.
        """
        pane_seconds = math.gcd(self.length_seconds, self.slide_seconds)
        occurrences = self._uses(tweets).select(
            floor_time(F.col("received_at"), pane_seconds).alias("pane_start"),
            "hashtag",
            F.lit(1).alias("occurrences"),
        )
        _PANES.follow(occurrences, folder, trigger)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the counts maintained by `follow`, one row per window and hashtag."""
        panes = _PANES.table(spark, folder).versions()
        return self._per_window(panes, "pane_start", F.sum("occurrences"))

    def contents(self, tweets: DataFrame) -> DataFrame:
        """Return one row per hashtag occurrence and containing window. This is stateless."""
        windowed = self._uses(tweets).select(
            self._window("received_at"), "hashtag", "status_id"
        )
        return _flatten_window_bounds(windowed)

    def _uses(self, tweets: DataFrame) -> DataFrame:
        return explode_hashtags(tweets.where(F.col("lang") == self.language))

    def _window(self, time_col: str) -> Column:
        return F.window(
            time_col, f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )

    def _per_window(
        self, df: DataFrame, time_col: str, count_expr: Column
    ) -> DataFrame:
        grouped = df.groupBy(self._window(time_col), "hashtag")
        return _flatten_window_bounds(grouped.agg(count_expr.alias("occurrences")))


@dataclass(frozen=True)
class EventTimeHashtagWindows(SlidingHashtagWindows):
    """Event-time windows, each emitted once, for consumers that need append-only output.

    Tweets are batched by ingestion time into intervals of ``batch_seconds``. A window closes after
    the first batch containing a hashtag whose event time is at least ``wait_seconds`` (the
    watermark delay) past the window end. Late data for a closed window is dropped.
    """

    batch_seconds: int = 15
    wait_seconds: int = 600

    def follow(
        self, tweets: DataFrame, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> None:
        """Append each window's counts when it closes. The backlog may arrive out of order."""
        spark = tweets.sparkSession
        arrivals = _ARRIVALS.table(spark, folder)
        is_live = trigger.batch_seconds is not None
        pane_seconds = math.gcd(
            self.length_seconds, self.slide_seconds, self.wait_seconds
        )
        occurrences = self._uses(tweets.dropna(subset="created_at")).select(
            floor_time(F.col("received_at"), self.batch_seconds).alias("batch_start"),
            floor_time(F.col("created_at"), pane_seconds).alias("pane_start"),
            "hashtag",
            F.lit(1).alias("occurrences"),
        )

        def upsert_counts(batch: MicroBatch) -> None:
            arrivals.upsert(batch.rows, batch.id)

        def emit_closed_windows() -> None:
            panes = arrivals.versions()
            # On a live stream, the latest ingestion interval may still be incomplete.
            is_complete = (
                F.col("batch_start") < panes.agg(F.max("batch_start")).scalar()
            )
            self._append_closed(
                panes.where(is_complete) if is_live else panes,
                self._table(spark, folder),
            )

        def upsert_and_emit(batch: MicroBatch) -> None:
            upsert_counts(batch)
            emit_closed_windows()

        run_stream(occurrences, upsert_counts, folder)
        emit_closed_windows()
        if is_live:
            run_stream(occurrences, upsert_and_emit, folder, trigger)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the counts appended by `follow`, one row per closed window and hashtag."""
        return self._table(spark, folder).read()

    def _table(self, spark: SparkSession, folder: str) -> AppendTable:
        schema = "window_start timestamp, window_end timestamp, hashtag string, occurrences bigint"
        return AppendTable(spark, posixpath.join(folder, "closed"), schema)

    def _append_closed(self, panes: DataFrame, table: AppendTable) -> None:
        """Append newly closed windows. The batch ID encodes the max event time to resume from."""
        last_event_time = (table.last_batch_id() or 0) - _EPOCH_ID_OFFSET
        pane_time = F.unix_seconds("pane_start")
        panes = panes.where(
            pane_time > last_event_time - self.wait_seconds - self.length_seconds
        )
        batches = panes.groupBy("batch_start").agg(F.max(pane_time).alias("newest"))
        (max_event_time,) = batches.agg(F.max("newest")).first()
        if max_event_time is None or max_event_time <= last_event_time:
            return
        prior_batches = Window.orderBy("batch_start").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_max_times = batches.select(
            "batch_start", F.max("newest").over(prior_batches).alias("clock")
        )
        close_time = F.unix_seconds("window.end") + self.wait_seconds
        counts = (
            null_safe_left_join(panes, prior_max_times, ["batch_start"])
            .withColumn("window", self._window("pane_start"))
            .where(
                (close_time > F.greatest("clock", F.lit(last_event_time)))
                & (close_time <= max_event_time)
            )
            .groupBy("window", "hashtag")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        table.append(_flatten_window_bounds(counts), _EPOCH_ID_OFFSET + max_event_time)


def _flatten_window_bounds(windowed: DataFrame) -> DataFrame:
    return windowed.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *windowed.drop("window").columns,
    )


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode tweets into one row per ``hashtag`` occurrence."""
    return tweets.withColumn("hashtag", F.explode(hashtags(F.col("tweet_text"))))


def extract_hashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """Return every hashtag occurrence, flagging those from French tweets."""
    is_french = F.col("lang").eqNullSafe(FRENCH).alias("is_french")
    return explode_hashtags(tweets).select("status_id", "lang", "hashtag", is_french)


def tweet_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every hashtag occurrence from the tweet stream."""
    occurrences = extract_hashtag_occurrences(stream_table(spark, data_dir, "tweets"))
    return write_parquet_stream(occurrences, new_work_folder(spark, "hashtags"))


def french_hashtag_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags in French tweets over three-minute windows sliding every 15 seconds."""
    windows = SlidingHashtagWindows()
    folder = new_work_folder(spark, "hashtag-windows")
    windows.follow(stream_table(spark, data_dir, "tweets"), folder)
    return windows.read(spark, folder)


def sliding_3min_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtag occurrences from French tweets in each three-minute sliding window."""
    occurrences = SlidingHashtagWindows().contents(
        stream_table(spark, data_dir, "tweets")
    )
    return write_parquet_stream(occurrences, new_work_folder(spark, "window-contents"))


def closed_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hashtag counts for each closed three-minute window of French tweets."""
    windows = EventTimeHashtagWindows()
    folder = new_work_folder(spark, "closed-windows")
    windows.follow(stream_table(spark, data_dir, "tweets"), folder)
    return windows.read(spark, folder)
