"""Wide-column tables: map cells, keyed by row key, column family and qualifier, to and from rows."""

import json
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import parse_timestamp, utc_text
from tillflow.sources.tables import SCHEMAS

CELL_SCHEMA = SCHEMAS["order_cells"]

_KEY_FAMILY = "rowkey"
_COLUMN_TYPES = {"string", "boolean", "int", "bigint", "double", "date", "timestamp"}
_SAMPLED_KEYS_PER_REGION = 100


@dataclass(frozen=True)
class CellColumn:
    """Maps a table column to the family and qualifier that store its values as strings."""

    name: str
    family: str
    qualifier: str
    type: str = "string"

    def is_cell(self) -> Column:
        """Return a predicate matching cells with this column's family and qualifier."""
        return (F.col("cf") == self.family) & (F.col("qualifier") == self.qualifier)

    def typed(self) -> Column:
        """Cast this column from string to its declared type. Malformed values become null."""
        raw_value = F.col(self.name)
        value = (
            parse_timestamp(raw_value)
            if self.type == "timestamp"
            else raw_value.try_cast(self.type)
        )
        return value.alias(self.name)


@dataclass(frozen=True)
class Catalogue:
    """The mapping between a table's columns and its cells."""

    namespace: str
    table: str
    key: CellColumn
    columns: tuple[CellColumn, ...]

    @classmethod
    def from_json(cls, text: str) -> "Catalogue":
        """Parse a catalogue in the JSON format used by Spark's HBase connectors."""
        spec = json.loads(text)
        all_columns = [
            CellColumn(name, entry["cf"], entry["col"], entry.get("type", "string"))
            for name, entry in spec["columns"].items()
        ]
        key_columns = [column for column in all_columns if column.family == _KEY_FAMILY]
        value_columns = tuple(
            column for column in all_columns if column.family != _KEY_FAMILY
        )
        if [key.qualifier for key in key_columns] != [
            spec["rowkey"]
        ] or not value_columns:
            raise ValueError(
                "a catalogue needs one column for its row key and at least one more"
            )
        if unsupported_types := {column.type for column in all_columns} - _COLUMN_TYPES:
            raise ValueError(f"unsupported column types: {sorted(unsupported_types)}")
        table = spec["table"]
        return cls(
            table.get("namespace", "default"),
            table["name"],
            key_columns[0],
            value_columns,
        )

    def mapped_cells(self, cells_df: DataFrame) -> DataFrame:
        """Filter to the cells that map to a catalogue column."""
        return cells_df.where(
            reduce(or_, (column.is_cell() for column in self.columns))
        )

    def to_rows(
        self, cells_df: DataFrame, version: Sequence[str] = ("cell_ts",)
    ) -> DataFrame:
        """Pivot mapped cells into one row per key, with the latest value of each column.

        Version selection and pivoting share one aggregation, so the cells are shuffled only once.
        """
        versioned_value = F.struct(*version, "cell_value")
        latest_values = [
            F.max(F.when(column.is_cell(), versioned_value))["cell_value"].alias(
                column.name
            )
            for column in self.columns
        ]
        rows_df = (
            self.mapped_cells(cells_df)
            .groupBy(F.col("rowkey").alias(self.key.name))
            .agg(*latest_values)
        )
        return rows_df.select([column.typed() for column in (self.key, *self.columns)])

    def to_cells(self, df: DataFrame) -> DataFrame:
        """Unpivot to one cell per key and non-null column, keeping the max string on conflict."""
        merged_df = df.groupBy(self.key.name).agg(
            *(
                F.max(_cast_to_string(df, column)).alias(column.name)
                for column in self.columns
            )
        )
        cell_generator = self.unpivot(lambda column: F.col(column.name))
        return merged_df.select(
            _cast_to_string(df, self.key).alias("rowkey"), cell_generator
        ).dropna()

    def unpivot(self, get_value: Callable[[CellColumn], Column]) -> Column:
        """Return a generator of one (``cf``, ``qualifier``, ``cell_value``) row per column."""
        cell_structs = [
            F.struct(
                F.lit(column.family).alias("cf"),
                F.lit(column.qualifier).alias("qualifier"),
                get_value(column).alias("cell_value"),
            )
            for column in self.columns
        ]
        return F.inline(F.array(*cell_structs))


@dataclass(frozen=True)
class WideColumnTable:
    """A table of cells under ``root``, partitioned into regions of disjoint row-key ranges."""

    spark: SparkSession
    root: str
    catalogue: Catalogue

    @property
    def path(self) -> str:
        """The path of the table's folder."""
        return posixpath.join(self.root, self.catalogue.namespace, self.catalogue.table)

    def create(
        self,
        df: DataFrame,
        regions: int,
        written_at: datetime,
        keys: DataFrame | None = None,
    ) -> None:
        """Write a new table with regions of roughly equal size. The table must not already exist.

        Each task writes its own part of every region, so the region count doesn't limit parallelism.
        Region boundaries are sampled from ``df``; pass ``keys`` if they are cheaper to compute.
        """
        if keys is None:
            keys = df.select(_cast_to_string(df, self.catalogue.key).alias("rowkey"))
        boundary_flags = [
            (F.col("rowkey") >= key).cast("int") for key in _split_keys(keys, regions)
        ]
        cells_df = self.catalogue.to_cells(df).withColumns(
            {"cell_ts": F.lit(written_at), "region_no": sum(boundary_flags, F.lit(0))}
        )
        cells_df.write.partitionBy("region_no").parquet(self.path)

    def copy_from(
        self, cells_df: DataFrame, regions: int, written_at: datetime
    ) -> None:
        """Create the table from the latest version of each cell, pivoting the cells only once."""
        keys_df = self.catalogue.mapped_cells(cells_df).select("rowkey").distinct()
        self.create(self.catalogue.to_rows(cells_df), regions, written_at, keys_df)

    def cells(self) -> DataFrame:
        """Read the stored cells, including their ``region_no``."""
        return self.spark.read.schema(f"{CELL_SCHEMA}, region_no int").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read the table as one row per key."""
        return self.catalogue.to_rows(self.cells())


def _cast_to_string(df: DataFrame, column: CellColumn) -> Column:
    value = F.col(column.name)
    is_timestamp = dict(df.dtypes)[column.name] == "timestamp"
    return utc_text(value) if is_timestamp else value.cast("string")


def _split_keys(keys: DataFrame, regions: int) -> list[str]:
    """Return the start key of each region after the first, estimated from a fixed-size sample."""
    hash_ordered_df = keys.dropna().orderBy(F.xxhash64("rowkey"))
    sample = sorted(
        row.rowkey for row in hash_ordered_df.take(regions * _SAMPLED_KEYS_PER_REGION)
    )
    return [
        sample[len(sample) * region // regions]
        for region in range(1, regions)
        if sample
    ]
