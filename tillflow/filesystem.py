"""Path operations on Spark's Hadoop file system. This module does not process table data."""

import atexit
import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 8


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the scheme and authority of its file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names matching a glob, or an empty list if the directory is missing."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def last_matching_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name that `glob_names` would list, without fetching the others."""
    statuses = _glob(spark, folder, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of directories matching a glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return all names in a directory, sorted. Unlike a glob, this supports names with colons."""
    fs, hadoop_path = _resolve(spark, folder)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch all paths in one Py4J call; fetching names individually takes two calls per file.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(posixpath.basename(path) for path in joined_paths.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 control file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 control file, overwriting any existing content."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing content."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read an optional JSON marker file. Return None if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def write_marker(spark: SparkSession, path: str, value: Any) -> None:
    """Write a JSON marker file that `read_marker` can read."""
    write_text(spark, path, json.dumps(value))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target is never overwritten."""
    fs, destination = _resolve(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    # The local file system's checksum layer cannot build the .crc path for a name with a colon.
    if fs.getScheme() == "file" and ":" in posixpath.basename(
        source
    ) + posixpath.basename(target):
        fs = fs.getRaw()
    if not fs.rename(_hadoop_path(spark, source), destination):
        raise OSError(f"cannot move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Run `move` concurrently for each source and target pair."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda path_pair: move(spark, *path_pair), targets.items()))


@contextmanager
def atomic_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` if the block succeeds.

    Readers never see partial output, provided the file system renames atomically.
    """
    staging_dir = posixpath.join(posixpath.dirname(target), "_drafts", uuid.uuid4().hex)
    try:
        yield staging_dir
        move(spark, staging_dir, target)
    finally:
        _delete_owned_folder(spark, staging_dir)


class OwnedFolderRegistry:
    """Tracks the directories a writer created in this run, so that it deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    @contextmanager
    def create(self, target: str) -> Iterator[str]:
        """Yield a staging directory from `atomic_folder` and register ``target`` on success."""
        with atomic_folder(self._spark, target) as staging_dir:
            yield staging_dir
        self._created.add(target)

    def keep_only(self, retained_paths: Iterable[str]) -> None:
        """Delete the registered directories that are not in ``retained_paths``."""
        for folder in self._created.difference(retained_paths):
            _delete_owned_folder(self._spark, folder)
            self._created.remove(folder)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the folder that all executors share, ``spark.checkpoint.dir``."""
    return posixpath.join(
        _get_checkpoint_dir(spark), "tillflow", f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary work directory and delete it on exit."""
    folder = new_work_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_owned_folder(spark, folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _delete_owned_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that this module created in this run."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.delete(hadoop_path, True)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, posixpath.join(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or []


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
