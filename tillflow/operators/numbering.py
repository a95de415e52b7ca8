"""Row numbering and replication without sending all rows of a key to one task."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.layout import materialize

_CHUNKS_PER_CORE = 1_000


@contextmanager
def dense_numbers(
    rows: DataFrame, key: str, name: str
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the rows numbered 0, 1, 2, ... per key in column ``name``, and each key's row count.

    ``key`` must be non-null and have low cardinality, such as the partitions of a topic. Each task
    streams its rows into one file per key without buffering them for a sort. A row's number is its
    index in that file plus the row counts of the key's preceding files, so only those counts are
    shuffled. The rows are materialized first, which keeps numbering stable across task retries.
    """
    with filesystem.scratch_folder(rows.sparkSession, "numbering") as scratch_dir:
        # Partition by the key's hash, since not every key is a valid directory name.
        hashed = rows.withColumn("_folder", F.xxhash64(key))
        stored = materialize(hashed, scratch_dir, by="_folder").withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_index": F.col("_metadata.row_index"),
            }
        )
        row_counts = stored.groupBy(key, "_file").agg(F.count("*").alias("length"))
        end = F.sum("length").over(Window.partitionBy(key).orderBy("_file"))
        offsets = materialize(
            row_counts.withColumn("_start", end - F.col("length")), scratch_dir
        )
        numbered = stored.join(
            offsets.select(key, "_file", "_start"), [key, "_file"]
        ).select(*rows.columns, (F.col("_start") + F.col("_index")).alias(name))
        yield numbered, dict(offsets.groupBy(key).sum("length").collect())


def repeat_rows(rows: DataFrame, count_col: str, order: Sequence[str]) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, sorted by ``order``.

    The copies are split into fixed-size chunks, which are repartitioned before being exploded.
    Only one row per chunk is shuffled, and a row with a skewed count is spread across many tasks.
    ``rows`` is evaluated more than once and should be cheap to compute.
    """
    count, start = F.col(count_col), F.col("_start")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    (total,) = rows.agg(F.sum(count)).first()
    chunk_size = F.lit(1 + (total or 0) // (cores * _CHUNKS_PER_CORE))
    copies = F.array_repeat(F.lit(True), F.least(count - start, chunk_size).cast("int"))
    return (
        rows.where(count > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartitionByRange(cores, *order, "_start")
        .sortWithinPartitions(*order)
        .withColumn("_copy", F.explode(copies))
        .drop(count_col, "_start", "_copy")
    )
