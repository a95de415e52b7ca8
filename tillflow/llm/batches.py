"""Helpers for running NumPy code on Spark's Arrow batches and groups.

Functions passed to the ``map_`` helpers must return or yield columns in schema order.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm import worker_memory
from tillflow.llm.arrays import slice_by_weight
from tillflow.session import ship_package

type Columns = Sequence[np.ndarray | pa.Array | list]
type ArrowColumn = pa.Array | pa.ChunkedArray

_MAX_TASKS_PER_CORE = 32
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under a power of two, because Arrow rounds buffer sizes up to the next one.
_MAX_BATCH_BYTES = "7m"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a generator function to the Arrow batches of each partition."""
    prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    step_id = uuid.uuid4().hex

    def process_partition(batches):
        worker_memory.begin_step(step_id)
        for columns in func(batches):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        worker_memory.release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must choose keys that bound the group size."""
    prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    step_id = uuid.uuid4().hex

    def process_group(group):
        worker_memory.begin_step(step_id)
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but pair each ``left`` group with its matching ``right`` rows, if any."""
    prepare_session(left.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    step_id = uuid.uuid4().hex

    def process_cogroup(left_group, right_group):
        worker_memory.begin_step(step_id)
        if not left_group.num_rows:
            return arrow_schema.empty_table()
        return pa.table(list(func(left_group, right_group)), schema=arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size to bound Python worker memory.

    Spark reads the setting at execution time, which may be long after an operator has returned,
    so it stays set for the session. A user-configured value is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def compute_shard_count(df: DataFrame, total_size: int, shard_size: int) -> int:
    """Return the shard count for ``total_size``, using smaller shards if cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, -(-total_size // shard_size), min(cores, 16 * total_size // shard_size)
    )


def spread(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into as many partitions as expensive groups, up to a per-core cap."""
    max_partitions = (
        _MAX_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(min(n_groups, max_partitions), *keys)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or only a single row."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def unpack(
    column: ArrowColumn, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null string or binary column into a flat numeric array and row offsets."""
    column = _combine_chunks(column).cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode numeric rows as a binary column, which Spark transfers without per-element work."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def flatten(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and row offsets of a non-null list column."""
    column = _combine_chunks(column)
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
