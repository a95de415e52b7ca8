"""Ingestion, schema inference and incremental loading of daily invoice files."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.functions.strings import look_up
from tillflow.operators import type_inference
from tillflow.operators.layout import materialize
from tillflow.sources.files import read_csv
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.inputs import list_input_names
from tillflow.sources.tables import SCHEMAS, read_table

# Invoice columns in file order. The first column has a blank header.
INVOICE_FIELDS = (
    "row_label",
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
    "invoicetimestamp",
)

TYPED_VIEW = "typed_invoices"

logger = logging.getLogger(__name__)


def read_by_position(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read invoice files as strings, mapping columns by position and adding ``file_name``."""
    schema = ", ".join(f"{name} string" for name in INVOICE_FIELDS)
    return read_csv(spark, paths, schema, with_file_name=True)


def read_by_header(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read invoice files by header name, so the order of named columns may vary per file."""
    lines = read_csv(spark, paths)
    renamed = lines.toDF(
        INVOICE_FIELDS[0], *(name.lower() for name in lines.columns[1:])
    )
    return renamed.select(*INVOICE_FIELDS)


def read_named_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the given files, logging and skipping missing ones (days without sales have no file)."""
    existing = set(file_names).intersection(list_input_names(spark, folder))
    for name in sorted(set(file_names) - existing):
        logger.warning("no invoice file %s", posixpath.join(folder, name))
    paths = [
        filesystem.escape_glob(posixpath.join(folder, name))
        for name in sorted(existing)
    ]
    return read_by_position(spark, paths)


def infer_folder_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type, both per file and across the whole folder.

    If a file's type matches the folder's and is wider than in other files, that file caused the
    widening. Also registers the temp view ``typed_invoices``, cast to the folder-level types.
    """
    lines = read_by_position(spark, folder)
    masks = materialize(
        type_inference.type_masks(lines, INVOICE_FIELDS, by=["file_name"])
    )
    types = type_inference.combined_types(masks, INVOICE_FIELDS)
    type_inference.apply_types(lines, types).createOrReplaceTempView(TYPED_VIEW)
    return masks.select(
        "file_name",
        "column_name",
        type_inference.type_name(F.col("type_mask")).alias("file_type"),
        look_up(F.col("column_name"), types).alias("folder_type"),
        "missing_count",
    )


def load_typed(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Load a folder's invoice lines into a new Parquet table, inferring types from all rows."""
    lines = read_by_position(spark, folder)
    typed_df = type_inference.apply_types(
        lines, type_inference.infer_types(lines, INVOICE_FIELDS)
    )
    typed_df.write.parquet(table_path)
    return spark.read.schema(typed_df.schema).parquet(table_path)


def cast_to_strings(typed_df: DataFrame) -> DataFrame:
    """Cast `load_typed` output to strings, listing the original types in ``column_types``."""
    types = dict(typed_df.select(*INVOICE_FIELDS).dtypes)
    casts = {
        name: type_inference.as_text(F.col(name), dtype)
        for name, dtype in types.items()
    }
    return typed_df.withColumns(
        {**casts, "column_types": F.lit(",".join(types.values()))}
    )


@dataclass(frozen=True)
class InvoiceTable:
    """A Parquet table of invoice lines, partitioned by ``load_no``. Each file is loaded once."""

    spark: SparkSession
    path: str

    def replace(self, lines: DataFrame) -> None:
        """Overwrite the entire table with ``lines`` as load 1."""
        writer = lines.withColumn("load_no", F.lit(1)).write.partitionBy("load_no")
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        filesystem.make_folder(self.spark, self._load_folder(1))

    def append_new_files(self, lines: DataFrame) -> None:
        """Atomically append a new load with the lines from files that are not yet loaded."""
        new_lines = lines.join(self._loaded_files(), "file_name", "anti")
        folder = self._load_folder(max(self._loads(), default=0) + 1)
        with filesystem.atomic_folder(self.spark, folder) as staging_dir:
            new_lines.write.parquet(staging_dir)

    def new_files_in(self, folder: str) -> list[str]:
        """List the files in ``folder`` that are not yet loaded, so callers can read only those."""
        listing = [(name,) for name in list_input_names(self.spark, folder)]
        files = create_inline_dataframe(self.spark, listing, "file_name string")
        return [
            name
            for (name,) in files.join(
                self._loaded_files(), "file_name", "anti"
            ).collect()
        ]

    def read(self) -> DataFrame:
        """Read all invoice lines with their ``load_no``."""
        return self.spark.read.schema(
            f"{SCHEMAS['invoice_lines']}, load_no int"
        ).parquet(self.path)

    def summary(self) -> DataFrame:
        """Return the load number, line count and distinct invoice count for each loaded file."""
        by_file = self.read().groupBy("file_name", "load_no")
        return by_file.agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoiceno").alias("invoice_count"),
        )

    def _loads(self) -> list[int]:
        partitions = filesystem.glob_names(self.spark, self.path, "load_no=*")
        return [int(name.removeprefix("load_no=")) for name in partitions]

    def _loaded_files(self) -> DataFrame:
        manifest_paths = [self._file_list(load_no) for load_no in self._loads()]
        return self.spark.read.schema("file_name string").parquet(*manifest_paths)

    def _load_folder(self, load_no: int) -> str:
        return posixpath.join(self.path, f"load_no={load_no}")

    def _file_list(self, load_no: int) -> str:
        """Return the path of a load's file manifest, creating it on first use to avoid rescans."""
        folder = self._load_folder(load_no)
        manifest_path = posixpath.join(folder, "_loaded", "files")
        if not filesystem.exists(self.spark, manifest_path):
            file_names = (
                self.spark.read.schema("file_name string").parquet(folder).distinct()
            )
            with filesystem.atomic_folder(self.spark, manifest_path) as staging_dir:
                file_names.write.parquet(staging_dir)
        return manifest_path


def invoice_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded files after a backfill up to July 2011 and two daily loads.

    Both daily loads receive every file, so the second adds no rows.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    table = InvoiceTable(spark, filesystem.new_work_folder(spark, "invoice-table"))
    table.replace(lines.where(F.col("file_name") < "2011-07-01.csv"))
    table.append_new_files(lines)
    table.append_new_files(lines)
    return table.summary()
