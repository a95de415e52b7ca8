"""Strict parsing of delimited text.

A field starting with a double quote extends to its closing quote. Embedded quotes are escaped by
doubling, and backslashes are literal. Spark's CSV reader silently repairs malformed lines; these
expressions let a job detect them and preserve the original text.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.strings import null_if_empty

_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    sep = re.escape(separator)
    field_pattern = f'{sep}((?:"{_QUOTED_TEXT_PATTERN})?+[^{sep}]*+)'
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, sep))


def is_well_quoted(line: Column, separator: str) -> Column:
    """Check that every quoted field closes right before a separator or the end of the line."""
    sep = re.escape(separator)
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^{sep}]*+)'
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"
    )


def split_raw_records(text: Column, separator: str) -> Column:
    """Split text into non-empty records on line feeds outside quotes."""
    sep = re.escape(separator)
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN})?+[^{sep}\n]*+'
    record_pattern = rf"\n(?!\r?(?:\n|\z))({field_pattern}(?:{sep}{field_pattern})*+)"
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(record_pattern), 1)


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether text, which may be multiline, ends in an unclosed quoted field."""
    sep = re.escape(separator)
    field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{sep}\n]*+'
    return text.contains('"') & ~text.rlike(
        rf"\A{field_pattern}(?:[{sep}\n]{field_pattern})*+\z"
    )


def field_value(fields: Column, index: int) -> Column:
    """Return the unquoted field value at a zero-based index; null if empty or missing."""
    raw_field = F.get(fields, index)
    unquoted = F.replace(
        F.regexp_extract(raw_field, f'"({_QUOTED_TEXT_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    return null_if_empty(
        F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    )
