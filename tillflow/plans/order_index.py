"""Load semicolon-delimited order files into a document index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.fields import field_value, split_raw_fields
from tillflow.functions.numbers import to_bigint, to_double
from tillflow.functions.times import parse_day_and_clock
from tillflow.operators.type_inference import infer_types
from tillflow.sources.batch_tables import Storage
from tillflow.sources.inputs import resolve_readable_paths
from tillflow.sources.raw_lines import data_lines

# Order file fields in positional order, with the types that index readers expect.
FIELD_TYPES = {
    "orderid": "bigint",
    "customerid": "bigint",
    "campaignid": "bigint",
    "orderdate": "timestamp",
    "city": "string",
    "state": "string",
    "zipcode": "string",
    "paymenttype": "string",
    "totalprice": "double",
    "numorderlines": "bigint",
    "numunits": "bigint",
}


@dataclass(frozen=True)
class DocumentIndex:
    """A document sink: a JSON Lines directory or a search connector's index."""

    name: str
    storage: Storage = Storage("json")


def index_order_files(spark: SparkSession, pattern: str, index: DocumentIndex) -> None:
    """Append each data line of the matching files to the index as one document.

    To avoid data loss, a column is written as JSON numbers only if all its values across all files
    are numeric. Names and codes always remain strings, preserving leading zeros.
    """
    lines = data_lines(spark, resolve_readable_paths(spark, pattern))
    fields = lines.select(split_raw_fields(F.col("line_text"), ";").alias("fields"))
    orders = fields.select(
        [
            field_value(F.col("fields"), i).alias(name)
            for i, name in enumerate(FIELD_TYPES)
        ]
    )
    numeric_columns = [
        name for name, dtype in FIELD_TYPES.items() if dtype in ("bigint", "double")
    ]
    inferred_types = infer_types(orders, numeric_columns)
    typed_columns = {
        name: _document_value(name, dtype) for name, dtype in inferred_types.items()
    }
    index.storage.write(orders.withColumns(typed_columns), index.name, mode="append")


def _document_value(name: str, inferred_type: str) -> Column:
    raw_value = F.col(name)
    if inferred_type in ("int", "bigint"):
        return to_bigint(raw_value)
    if inferred_type != "double":
        return raw_value
    if FIELD_TYPES[name] == "double":
        return to_double(raw_value)
    # Use variants so one fractional id or count does not force a lossy cast of the rest to double.
    return F.coalesce(
        to_bigint(raw_value).cast("variant"), to_double(raw_value).cast("variant")
    )


def read_indexed_orders(spark: SparkSession, index: DocumentIndex) -> DataFrame:
    """Read the documents of a JSON index as typed rows. Values that fail to parse become null."""
    schema = ", ".join(
        f"{name} {'variant' if dtype == 'double' else 'string'}"
        for name, dtype in FIELD_TYPES.items()
    )
    parsers = {
        "bigint": to_bigint,
        "timestamp": parse_day_and_clock,
        "double": _parse_price,
    }
    return index.storage.read(spark, index.name, schema).withColumns(
        {
            name: parsers[dtype](F.col(name))
            for name, dtype in FIELD_TYPES.items()
            if dtype in parsers
        }
    )


def _parse_price(value: Column) -> Column:
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string, to_double(value.cast("string"))).otherwise(
        value.try_cast("double")
    )
