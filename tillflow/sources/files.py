"""CSV, text and ORC file I/O, configured so that any text round-trips losslessly."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.functions.fields import ends_inside_quotes
from tillflow.sources.csv_records import extract_data_records
from tillflow.sources.inputs import file_name_from_uri, resolve_readable_paths

# Escape quotes by doubling them, preserve whitespace and use UTC for timestamps.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    with_file_name: bool = False,
) -> DataFrame:
    """Read delimited files with a header row. Empty and malformed values become null.

    With a ``schema``, fields are matched by position. Without one, they are read as strings and
    named from each file's header; all files must have the same column names, in any order. Records
    end at an unquoted LF or CRLF. Any other CR is preserved as data, and empty lines are skipped.

    Every file is split like any other Spark input. An initial scan finds the files with one record
    per line, which go straight to Spark's CSV reader. Records in the remaining files are
    reassembled from their lines before parsing.
    """
    paths = resolve_readable_paths(spark, paths)
    options = {**CSV_DIALECT, "sep": separator, "recursiveFileLookup": "true"}
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    dfs = []
    for header, is_single_line, file_filter in _classify_files(
        lines_df, separator, schema is None
    ):
        file_schema = schema or _schema_from_header(header, separator)
        if is_single_line:
            df = (
                spark.read.options(**options).csv(paths, file_schema).where(file_filter)
            )
            dfs.append(df.select(_source_file_name(), "*") if with_file_name else df)
        else:
            df = extract_data_records(lines_df.where(file_filter), separator).select(
                file_name_from_uri(F.col("file")).alias("file_name"),
                F.from_csv("record", _as_ddl(file_schema), options).alias("row"),
            )
            dfs.append(
                df.select(["file_name", "row.*"] if with_file_name else ["row.*"])
            )
    return reduce(DataFrame.unionByName, dfs)


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read comma-separated `write_csv` output. Files are not split, as one task wrote each."""
    return spark.read.options(**CSV_DIALECT).csv(
        folder, schema, multiLine=True, lineSep="\n"
    )


def _classify_files(
    lines_df: DataFrame, separator: str, group_by_header: bool
) -> list[tuple[str | None, bool, Column]]:
    """Group files by layout, returning (header or None, is_single_line, file_filter) per group."""
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    lines_df = lines_df.where(~line.isin("", "\r"))
    # Spark's CSV reader would also treat a lone CR as a line ending and skip whitespace-only lines.
    is_irregular = (
        ends_inside_quotes(line, separator)
        | (line.contains("\r") & line.rlike(r"\r(?!\z)"))
        | ((line < "!") & line.rlike(r"\A[\x00-\x20]++\z"))
    )
    if not group_by_header:
        irregular_paths = [
            path
            for (path,) in lines_df.where(is_irregular)
            .select(file_path)
            .distinct()
            .collect()
        ]
        regular_group = (None, True, ~file_path.isin(irregular_paths))
        return (
            [regular_group, (None, False, file_path.isin(irregular_paths))]
            if irregular_paths
            else [regular_group]
        )
    # collect_set makes Spark use hash aggregation; otherwise it would sort all lines.
    blocks_df = lines_df.groupBy(file_path, "_metadata.file_block_start").agg(
        F.first(line).alias("first"),
        F.array_max(F.collect_set(is_irregular)).alias("irregular"),
    )
    paths_by_layout = defaultdict(list)
    for path, file_blocks in groupby(
        sorted(blocks_df.collect()), key=lambda block: block.file_path
    ):
        file_blocks = list(file_blocks)
        paths_by_layout[
            file_blocks[0].first, not any(block.irregular for block in file_blocks)
        ].append(path)
    if not paths_by_layout:
        raise ValueError("none of the files has a header")
    needs_filter = len(paths_by_layout) > 1
    return [
        (*layout, file_path.isin(paths) if needs_filter else F.lit(True))
        for layout, paths in paths_by_layout.items()
    ]


def _schema_from_header(header: str, separator: str) -> StructType:
    (fields,) = csv.reader([header], delimiter=separator)
    names = [field or f"_c{position}" for position, field in enumerate(fields)]
    return StructType([StructField(name, StringType()) for name in names])


def _as_ddl(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toDDL()


def _source_file_name() -> Column:
    return file_name_from_uri(F.col("_metadata.file_name")).alias("file_name")


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    separator: str = ",",
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a folder with delimited files, each with a header row."""
    (
        _repartition_for_output(df, single_file)
        .write.options(**CSV_DIALECT)
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .csv(
            folder,
            "overwrite",
            sep=separator,
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
    )


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the matching UTF-8 files as one (``file_name``, ``line_text``) row per line.

    Only LF is treated as a line ending.
    """
    lines_df = spark.read.text(resolve_readable_paths(spark, pattern), lineSep="\n")
    return lines_df.select(_source_file_name(), F.col("value").alias("line_text"))


def write_lines(lines_df: DataFrame, folder: str, *, single_file: bool = False) -> None:
    """Write a single-column DataFrame to a new folder of UTF-8 text files, one line per row."""
    _repartition_for_output(lines_df, single_file).write.text(folder)


def write_orc(
    df: DataFrame,
    folder: str,
    *,
    bloom_filter_columns: Sequence[str] = (),
    direct_encoding_columns: Sequence[str] = (),
    dictionary_threshold: float = 1.0,
) -> None:
    """Write a new folder of ORC files tuned for point lookups."""
    options = {
        "orc.bloom.filter.columns": ",".join(bloom_filter_columns),
        "orc.dictionary.key.threshold": str(dictionary_threshold),
        "orc.column.encoding.direct": ",".join(direct_encoding_columns),
    }
    df.write.options(**options).orc(folder)


def _repartition_for_output(df: DataFrame, single_file: bool) -> DataFrame:
    # coalesce(1) would also collapse the upstream computation into a single task.
    return df.repartition(1) if single_file else df
