"""Strict parsing and serialization of JSON messages, each a single complete object."""

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.layout import evaluate_once

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_REFORMATTED_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+|-0"
)
_IN_NESTED_OBJECT_PATTERN = r'(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+\S'
_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_parsed_message(
    df: DataFrame, schema: str, json_col: str = "record_value"
) -> DataFrame:
    """Parse the JSON in ``json_col`` into a ``message`` struct with the given ``schema``.

    The struct is null unless the text is exactly one complete object. Field names are
    case-sensitive. A missing or mistyped field becomes null without affecting the others. String
    fields accept any value as JSON text and preserve the original formatting of numbers. Fields
    not in ``schema`` are skipped without being decoded.
    """
    # from_json stops after the first value and would accept trailing garbage. To detect it, wrap
    # the object in an array and require the next element to be a random, unguessable sentinel.
    text = _quote_numbers(F.col(json_col), re.findall(r"(\w+) string", schema))
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":true}}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{schema}, {_SENTINEL} boolean>>", _STRICT_READ_OPTIONS
    )
    is_valid = f"size(message) = 2 AND get(message, 1).{_SENTINEL}"
    message = F.expr(f"if({is_valid}, get(message, 0), NULL)").dropFields(_SENTINEL)
    return df.withColumn("message", evaluate_once(parsed)).withColumn(
        "message", message
    )


def _quote_numbers(text: Column, fields: list[str]) -> Column:
    """Quote numbers in ``fields`` that Spark would reformat, e.g. ``1.50`` to ``1.5``."""
    pattern = rf'("(?:{"|".join(fields)})"\s*+:\s*+)({_REFORMATTED_NUMBER_PATTERN})(?!{_IN_NESTED_OBJECT_PATTERN})'
    quoted = F.regexp_replace(text, pattern, '$1"$2"')
    return F.when(
        text.rlike(rf'"\s*+:\s*+(?:{_REFORMATTED_NUMBER_PATTERN})'), quoted
    ).otherwise(text)


def json_object(*fields: Column | str) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond ISO 8601 times."""
    return F.to_json(F.struct(*fields), _LOSSLESS_WRITE_OPTIONS)
