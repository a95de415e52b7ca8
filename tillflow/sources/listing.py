"""File listings as DataFrames."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow import filesystem
from tillflow.session import ship_package
from tillflow.sources.inline import create_inline_dataframe

LISTING_SCHEMA = "folder string, file_name string, size_bytes bigint, file_path string, modified_at timestamp"
_FILES_PER_BATCH = 1000


def arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path to an Arrow file system and path for use on executors."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the immediate subfolders of ``root`` in parallel on the executors, one row per file.

    Spark's ``binaryFile`` source skips empty files and names that start with ``.`` or ``_``, which
    are exactly the files to check for in a landing area. Arrow's file systems include them.

    On mounted file systems, names are streamed and repartitioned across all tasks, which fetch
    sizes and modification times. Other stores return that metadata with the listing, and Arrow
    loads a folder's entire listing at once.
    """
    root = filesystem.qualify_path(spark, root)
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))

    def list_subfolders(root_batches):
        for batch in root_batches:
            for arrow_fs, path in map(arrow_location, batch["root"]):
                entries = arrow_fs.get_file_info(fs.FileSelector(path))
                names = [entry.base_name for entry in entries if not entry.is_file]
                yield pd.DataFrame({"folder": pd.Series(names, dtype=object)})

    def list_entries(folder_batches):
        for batch in folder_batches:
            for folder in batch["folder"].to_pylist():
                yield from _to_record_batches(_entries(root, folder), arrow_schema)

    def stat_entries(entry_batches):
        rows = (row for batch in entry_batches for row in batch.to_pylist())
        return _to_record_batches(_stat_files(rows), arrow_schema)

    return (
        create_inline_dataframe(spark, [(root,)], "root string")
        .mapInPandas(list_subfolders, "folder string")
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(list_entries, LISTING_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(stat_entries, LISTING_SCHEMA)
    )


def _entries(root: str, folder: str) -> Iterator[dict]:
    """Yield a folder's listing rows, omitting size and mtime if they need a separate stat call."""
    location = f"{root.rstrip('/')}/{folder}"
    arrow_fs, path = arrow_location(location)

    def build_row(name):
        return {"folder": folder, "file_name": name, "file_path": f"{location}/{name}"}

    if isinstance(arrow_fs, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (build_row(entry.name) for entry in entries)
    else:
        entries = arrow_fs.get_file_info(fs.FileSelector(path))
        yield from (
            build_row(entry.base_name) | _get_file_metadata(entry)
            for entry in entries
            if entry.is_file
        )


def _stat_files(rows: Iterable[dict]) -> Iterator[dict]:
    """Fill in missing sizes and modification times, dropping entries that are not files."""
    for row in rows:
        if row["size_bytes"] is None:
            arrow_fs, path = arrow_location(row["file_path"])
            if not (file_info := arrow_fs.get_file_info(path)).is_file:
                continue
            row |= _get_file_metadata(file_info)
        yield row


def _get_file_metadata(file_info: fs.FileInfo) -> dict:
    return {"size_bytes": file_info.size, "modified_at": file_info.mtime}


def _to_record_batches(
    rows: Iterable[dict], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema=arrow_schema)
