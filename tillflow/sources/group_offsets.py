"""Committed consumer group offsets for the message log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.groups import latest_per_key
from tillflow.sources.batch_tables import KeyedTable
from tillflow.sources.tables import SCHEMAS

GROUP_PARTITION_KEYS = ["group_id", "topic", "partition_no"]


class OffsetStore:
    """Stores the next offset to read per consumer group and partition. Offsets never decrease."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        keep_max_offset = partial(
            latest_per_key, keys=GROUP_PARTITION_KEYS, version=["committed_offset"]
        )
        self._table = KeyedTable(spark, path, SCHEMAS["group_offsets"], keep_max_offset)

    def commit(self, offsets_df: DataFrame) -> None:
        """Upsert each row's ``committed_offset``, unless a higher offset is already stored."""
        committed_at = F.current_timestamp().alias("committed_at")
        self._table.upsert(
            offsets_df.select(*GROUP_PARTITION_KEYS, "committed_offset", committed_at)
        )

    def read(self) -> DataFrame:
        """Return the current offsets in the ``group_offsets`` schema."""
        return self._table.read()
