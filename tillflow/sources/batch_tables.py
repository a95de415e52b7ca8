"""Tables with exactly-once batch writes.

Each batch is committed by an atomic rename to a folder named after its id, so readers never see a
partial batch. Retries are idempotent: a batch whose folder already exists is skipped. Concurrent
writers are not supported.
"""

import math
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.sources.inline import create_inline_dataframe


@dataclass(frozen=True)
class Storage:
    """A Spark data source format and its options."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str] | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        """Read from the data source. Connectors that take the table as an option need no path."""
        return spark.read.options(**self.options).load(paths, self.format, schema)

    def write(
        self, df: DataFrame, path: str | None = None, mode: str = "append"
    ) -> None:
        """Write a DataFrame to the data source."""
        df.write.options(**self.options).save(path, self.format, mode)


PARQUET = Storage()


def lookup_optimized_storage(column: str) -> Storage:
    """Return Parquet storage with small row groups and bloom filters to prune by ``column``."""
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        "parquet.block.size": str(8 * 2**20),
    }
    return Storage(options=options)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one folder per batch."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.has_batch(batch_id):
            with filesystem.atomic_folder(
                self.spark, self._folder(batch_id)
            ) as staging_dir:
                df.to(StructType.fromDDL(self.schema)).write.parquet(staging_dir)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return filesystem.exists(self.spark, self._folder(batch_id))

    def last_batch_id(self) -> int | None:
        """Return the id of the last committed batch, or None if there is none."""
        name = filesystem.last_matching_name(self.spark, self.path, "batch-*")
        return name and int(name.removeprefix("batch-"))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not filesystem.exists(self.spark, self.path):
            return create_inline_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _folder(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"batch-{batch_id:010d}")


class _BatchRange(NamedTuple):
    """The batches ``first`` to ``last`` (inclusive), merged into one folder."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010d}-{self.last:010d}"

    @property
    def length(self) -> int:
        return self.last - self.first + 1


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch, not table, size.

    ``merge_fn`` reduces rows to one per key, e.g. by summing counts or keeping the latest version.
    It must preserve the schema and be associative and commutative. It is applied within each batch
    on write and across batches on read, so late rows are always included and a stream needs
    neither a watermark nor unbounded in-memory state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        storage: Storage = PARQUET,
        max_folders: int = 32,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._fold = merge_fn
        self._storage = storage
        self._max_folders = max_folders
        self._own_folders = filesystem.OwnedFolderRegistry(spark)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table unless it is already committed. Batch ids must increase.

        Without ``batch_id`` the batch is always treated as new, which suits idempotent merges.
        """
        ranges = self._spans()
        next_id = ranges[-1].last + 1 if ranges else 0
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        if len(ranges) >= self._max_folders:
            self._compact(ranges)
        self._store(df, _BatchRange(batch_id, batch_id))

    def next_batch_id(self) -> int:
        """Return the last committed batch id plus one, or 0 if there are no batches."""
        return max((batch_range.last + 1 for batch_range in self._spans()), default=0)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        ranges = self._spans()
        df = self._load(ranges)
        return self._fold(df) if len(ranges) > 1 else df

    def versions(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Return unmerged row versions. The bounds can separate the latest batch from the rest."""
        return self._load(
            [r for r in self._spans() if since <= r.first and r.last < before]
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` and rewrite the table as one folder. This consumes a batch id."""
        if ranges := self._spans():
            self._store(
                transform(self.read()),
                _BatchRange(ranges[0].first, ranges[-1].last + 1),
            )

    def replaced_folders(self) -> list[str]:
        """List superseded folders that new readers do not need. A run deletes only its own."""
        names = filesystem.glob_names(self._spark, self._path, "batches-*")
        active_names = {batch_range.name for batch_range in self._spans()}
        return [
            posixpath.join(self._path, name)
            for name in names
            if name not in active_names
        ]

    def _compact(self, ranges: list[_BatchRange]) -> None:
        # Folders superseded by the previous compaction were kept until now for in-flight readers.
        self._own_folders.keep_only(map(self._folder, ranges))
        # Skip ranges with more batches than all later ones combined, to limit write amplification.
        while len(ranges) > 2 and ranges[0].length > ranges[-1].last - ranges[0].last:
            ranges = ranges[1:]
        self._store(self._load(ranges), _BatchRange(ranges[0].first, ranges[-1].last))

    def _spans(self) -> list[_BatchRange]:
        """Return the batch ranges not superseded by compaction, oldest first."""
        names = filesystem.glob_names(self._spark, self._path, "batches-*")
        stored_ranges = [_BatchRange(*map(int, name.split("-")[1:])) for name in names]
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(stored_ranges, key=lambda r: (r.first, -r.last)):
            if not active_ranges or batch_range.first > active_ranges[-1].last:
                active_ranges.append(batch_range)
        return active_ranges

    def _folder(self, batch_range: _BatchRange) -> str:
        return posixpath.join(self._path, batch_range.name)

    def _store(self, df: DataFrame, batch_range: _BatchRange) -> None:
        with self._own_folders.create(self._folder(batch_range)) as staging_dir:
            self._storage.write(
                self._fold(df).to(StructType.fromDDL(self._schema)), staging_dir
            )

    def _load(self, ranges: list[_BatchRange]) -> DataFrame:
        if not ranges:
            return create_inline_dataframe(self._spark, [], self._schema)
        return self._storage.read(
            self._spark, [self._folder(r) for r in ranges], self._schema
        )
