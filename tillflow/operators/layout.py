"""Caching, materialization and partitioning helpers."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.session import setting

_MIN_BYTES_PER_TASK = 256 * 2**10
_BYTES_PER_SPLIT = 128 * 2**20
_MAX_OPEN_FILES = 32


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, folder: str | None = None, by: str | None = None
) -> DataFrame:
    """Write rows to shared storage and read them back, by default in a new work folder.

    This truncates lineage in a way that survives executor loss, freezes non-deterministic values,
    and gives the optimizer accurate size statistics. Upstream shuffle files are cleaned up
    immediately, since they cannot be reused.

    If ``by`` is set, the output is partitioned by that column, with one file per task and value.
    The column should have low cardinality, and its empty strings are read back as null.
    """
    spark = rows.sparkSession
    path = posixpath.join(
        folder or filesystem.new_work_folder(spark, "table"), uuid.uuid4().hex
    )
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        if by is None:
            rows.write.parquet(path)
        else:
            _write_partitioned(rows, path, by)
    return spark.read.schema(rows.schema).parquet(path)


def _write_partitioned(rows: DataFrame, path: str, by: str) -> None:
    # Spark sorts a task's rows unless it can keep a writer open per partition value. Each writer
    # buffers a row group, so divide a single file's memory budget among them.
    writer = rows.write.option(
        "parquet.block.size", _BYTES_PER_SPLIT // _MAX_OPEN_FILES
    )
    max_writers = str(_MAX_OPEN_FILES)
    with setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", max_writers
    ):
        writer.parquet(path, partitionBy=by)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(rows: DataFrame) -> int:
    """Choose a task count from the scan size: up to one per core, or more to limit task size."""
    size = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, size // _MIN_BYTES_PER_TASK), size // _BYTES_PER_SPLIT)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to be split, to parallelize expensive per-row work.

    Scans with enough bytes or files already have sufficient input splits and are not shuffled.
    """
    if rows.isStreaming or estimated_bytes(rows) >= _BYTES_PER_SPLIT:
        return rows
    num_tasks = estimate_task_count(rows)
    return (
        rows.repartition(num_tasks)
        if num_tasks > max(1, len(rows.inputFiles()))
        else rows
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often its column is referenced.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    but a generator acts as an optimization barrier. A ``select`` may contain only one such column.
    """
    return F.explode(F.array(expr))
