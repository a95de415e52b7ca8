"""Input file discovery, including files with names that Spark cannot read.

Spark silently skips names that start with ``_`` or ``.``, and fails on names with a colon. These
files are copied to the shared work folder under escaped names, and `file_name_from_uri` recovers
the original name.
"""

import posixpath
import re
from collections.abc import Sequence
from fnmatch import fnmatchcase
from itertools import count
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.session import ship_package
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.listing import arrow_location

_ESCAPE_PREFIX = "~escaped~"
_UNREADABLE_NAME_PATTERN = re.compile(rf"\A(?:[._]|{_ESCAPE_PREFIX})|:")
# Success markers, checksums and temporary files that Hadoop writes alongside the data.
_IGNORED_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_")
_WILDCARD_PATTERN = re.compile(r"(?<!\\)[*?\[{]")


def safe_name(name: str, tag: str) -> str:
    """Escape a file name so Spark can read it, adding an alphanumeric ``tag`` for uniqueness."""
    return f"{_ESCAPE_PREFIX}{tag}~" + name.replace("%", "%25").replace(
        "+", "%2B"
    ).replace(":", "%3A")


def original_name(escaped_name: str) -> str:
    """Recover the original file name from the result of `safe_name`."""
    return unquote(escaped_name.removeprefix(_ESCAPE_PREFIX).partition("~")[2])


def file_name_from_uri(uri: Column) -> Column:
    """Extract the original, unescaped file name from a URI."""
    name = F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    unescaped_name = F.url_decode(
        F.regexp_replace(name, rf"\A{_ESCAPE_PREFIX}\w+~", "")
    )
    return F.when(name.startswith(_ESCAPE_PREFIX), unescaped_name).otherwise(name)


def list_input_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the data files in a folder that match a glob."""
    names = filesystem.list_names(spark, folder)
    return [
        name
        for name in names
        if _matches_glob(name, pattern) and not _IGNORED_FILE_PATTERN.fullmatch(name)
    ]


def resolve_readable_paths(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[str]:
    """Resolve files, folders and globs to paths Spark can read, copying files where needed."""
    readable_paths, unreadable_paths = [], []
    for path in [paths] if isinstance(paths, str) else paths:
        entries = _entries(spark, path)
        unsafe_entries = {
            entry
            for entry in entries
            if _UNREADABLE_NAME_PATTERN.search(posixpath.basename(entry))
        }
        unsafe_files = sorted(
            entry for entry in unsafe_entries if not filesystem.is_folder(spark, entry)
        )
        safe_paths = [
            filesystem.escape_glob(entry)
            for entry in entries
            if entry not in unsafe_entries
        ]
        readable_paths += [path] if entries and not unsafe_files else safe_paths
        unreadable_paths += unsafe_files
    return (
        [*readable_paths, _copy_to_safe_names(spark, unreadable_paths)]
        if unreadable_paths
        else readable_paths
    )


def _entries(spark: SparkSession, path: str) -> list[str]:
    """Expand a path to a single file, a folder's contents or a glob's matches."""
    if not _WILDCARD_PATTERN.search(path):
        literal_path = re.sub(r"\\(.)", r"\1", path)
        if not filesystem.is_folder(spark, literal_path):
            return [literal_path]
        return [
            posixpath.join(literal_path, name)
            for name in list_input_names(spark, literal_path)
        ]
    parent_glob, pattern = posixpath.split(path)
    folders = filesystem.glob_folders(spark, parent_glob or ".")
    if not folders:
        raise FileNotFoundError(f"no folder matches {parent_glob}")
    return [
        posixpath.join(folder, name)
        for folder in folders
        for name in list_input_names(spark, folder, pattern)
    ]


def _matches_glob(name: str, pattern: str) -> bool:
    """Match a name using Hadoop glob syntax, including ``{a,b}``, ``[^a]`` and backslash escapes."""
    if alternation := re.search(r"(?<!\\)\{([^{}]*)\}", pattern):
        prefix = pattern[: alternation.start()]
        suffix = pattern[alternation.end() :]
        return any(
            _matches_glob(name, prefix + option + suffix)
            for option in alternation[1].split(",")
        )
    return fnmatchcase(
        name, re.sub(r"\\(.)", r"[\1]", re.sub(r"(?<!\\)\[\^", "[!", pattern))
    )


def _copy_to_safe_names(spark: SparkSession, files: list[str]) -> str:
    """Copy files on the executors to a new folder under escaped names, and return its path."""
    staging_folder = filesystem.qualify_path(
        spark, filesystem.new_work_folder(spark, "inputs")
    )
    path_pairs = [
        (
            filesystem.qualify_path(spark, file),
            f"{staging_folder}/{safe_name(posixpath.basename(file), tag)}",
        )
        for tag, file in zip(map(str, count()), files)
    ]
    ship_package(spark)
    create_inline_dataframe(spark, path_pairs, "source string, target string").foreach(
        _copy
    )
    return filesystem.escape_glob(staging_folder)


def _copy(route: tuple[str, str]) -> None:
    (source_fs, source_path), (target_fs, target_path) = map(arrow_location, route)
    target_fs.create_dir(posixpath.dirname(target_path))
    fs.copy_files(source_path, target_path, source_fs, target_fs)
