"""String trimming, splitting and matching. A character is a Unicode code point."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def trim_space_and_control_chars(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROL_CHARS))


def trimmed_length(text: Column) -> Column:
    """Return the string length after applying `trim_space_and_control_chars`."""
    return F.length(trim_space_and_control_chars(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def capitalize_first(text: Column) -> Column:
    """Uppercase only the first character, unless it would expand to several (e.g. U+00DF)."""
    first_upper = F.upper(F.substring(text, 1, 1))
    return F.when(
        F.length(first_upper) == 1, F.concat(first_upper, F.substr(text, F.lit(2)))
    ).otherwise(text)


def words(line: Column) -> Column:
    """Split a line on spaces, dropping trailing empty tokens.

    Other empty tokens are kept, so joining with spaces restores the right-trimmed line. An empty
    line yields one empty token, and a line of only spaces yields an empty array.
    """
    trimmed = F.rtrim(line)
    is_only_spaces = (trimmed == "") & (line != "")
    return F.when(is_only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def characters(text: Column) -> Column:
    """Split a string into characters. Null or empty input yields an empty array."""
    return F.when(text != "", F.split(text, "")).otherwise(
        F.array().cast("array<string>")
    )


def hashtags(text: Column) -> Column:
    """Extract space-delimited tokens starting with ``#``, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"(?:\A| )(#[^ ]*+)"), 1)


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether a string contains any of the terms, ignoring case for ASCII letters only."""
    escaped_terms = [re.escape(term) for term in terms]
    return (
        text.rlike("(?i)" + "|".join(escaped_terms)) if escaped_terms else F.lit(False)
    )


def look_up(code: Column, labels: Mapping) -> Column:
    """Look up a code's label in a small static mapping; null for unknown codes."""
    map_literals = [F.lit(item) for pair in labels.items() for item in pair]
    return (
        F.try_element_at(F.create_map(*map_literals), code)
        if map_literals
        else F.lit(None)
    )


def format_tuple(*values: Column) -> Column:
    """Format values as ``(a,b,c)`` without quoting, rendering nulls as ``null``."""
    string_cols = [F.coalesce(value.cast("string"), F.lit("null")) for value in values]
    return F.concat(F.lit("("), F.concat_ws(",", *string_cols), F.lit(")"))
