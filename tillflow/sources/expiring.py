"""A keyed table with a per-row time to live (TTL)."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import add_seconds
from tillflow.operators.groups import latest_per_key
from tillflow.sources.batch_tables import PARQUET, KeyedTable, Storage


class ExpiringTable:
    """Stores the latest write for each key until its TTL expires.

    ``schema`` describes the incoming writes and must include ``written_at``. Writes with the same
    timestamp are ordered by ``tie_breakers``. A write replaces the whole row, including nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        tie_breakers: Sequence[str] = (),
        storage: Storage = PARQUET,
    ) -> None:
        deduplicate = partial(
            latest_per_key, keys=keys, version=["written_at", *tie_breakers]
        )
        table_schema = f"{schema}, expires_at timestamp"
        self._identity = {*keys, "written_at", *tie_breakers, "expires_at"}
        self._table = KeyedTable(spark, path, table_schema, deduplicate, storage)

    def upsert(self, updates_df: DataFrame, ttl_seconds: int) -> None:
        """Upsert a batch atomically. Batches may be replayed or arrive out of order."""
        expires_at = add_seconds(F.col("written_at"), ttl_seconds)
        self._table.upsert(updates_df.withColumn("expires_at", expires_at))

    def read(self, as_of: datetime) -> DataFrame:
        """Return rows that expire after ``as_of``. Expired keys never fall back to older writes."""
        return self._table.read().where(F.col("expires_at") > F.lit(as_of))

    def shed_expired(self, as_of: datetime) -> list[str]:
        """Rewrite expired rows as tombstones and return the superseded folders.

        A tombstone keeps the row's key and version, so it still takes precedence over an older,
        late-arriving write. Afterwards, the table can no longer be read as of an earlier time.
        """

        def tombstone_expired_rows(df: DataFrame) -> DataFrame:
            is_live = F.col("expires_at") > F.lit(as_of)
            value_columns = set(df.columns) - self._identity
            return df.withColumns(
                {name: F.when(is_live, F.col(name)) for name in value_columns}
            )

        self._table.rewrite(tombstone_expired_rows)
        return self._table.replaced_folders()
