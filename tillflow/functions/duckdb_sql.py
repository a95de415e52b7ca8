"""DuckDB SQL equivalents of the shared column expressions, for the ``*_sql`` report modules."""

_PLAIN_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_integer(text: str, sql_type: str = "INTEGER") -> str:
    """Parse an integer string; null if invalid."""
    return _cast_if_matches(text, "[+-]?[0-9]+", sql_type)


def parse_plain_decimal(text: str, sql_type: str = "DECIMAL(38, 9)") -> str:
    """Parse a decimal string with no exponent; null if invalid."""
    return _cast_if_matches(text, _PLAIN_DECIMAL_PATTERN, sql_type)


def trim(text: str) -> str:
    """Trim leading and trailing spaces."""
    return f"trim({text}, ' ')"


def rounded_product(left: str, right: str, scale: int) -> str:
    """Trim and multiply two plain decimal strings, rounding half away from zero."""
    return f"round({parse_plain_decimal(trim(left))} * {parse_plain_decimal(trim(right))}, {scale})"


def double_to_decimal(number: str) -> str:
    """Cast a double to a decimal via its string form; null if non-finite or out of range."""
    return f"try_cast(CAST({number} AS VARCHAR) AS DECIMAL(27, 12))"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "DATE")


def parse_timestamp(text: str) -> str:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")


def timestamp(text: str) -> str:
    """Parse a date with an optional time as a timestamp; null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}( {_TIME_PATTERN})?", "TIMESTAMP")


def parse_iso_8601(text: str) -> str:
    """Parse an ISO 8601 string as a UTC timestamp; null if invalid."""
    time_pattern = rf"T{_TIME_PATTERN}(\.[0-9]+)?"
    zoned_ts = _cast_if_matches(
        text, _DATE_PATTERN + time_pattern + "(Z|[+-][0-9]{2}:[0-9]{2})", "TIMESTAMPTZ"
    )
    return f"coalesce({to_utc(zoned_ts)}, {_cast_if_matches(text, f'{_DATE_PATTERN}({time_pattern})?', 'TIMESTAMP')})"


def to_utc(instant: str) -> str:
    """Convert an instant to a UTC timestamp without time zone."""
    return f"make_timestamp(epoch_us({instant}))"


def floor_time(instant: str, seconds: int) -> str:
    """Round an instant down to a multiple of ``seconds``, as a UTC timestamp without time zone."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {to_utc(instant)}, TIMESTAMP '1970-01-01')"


def words(line: str) -> str:
    """Split a line on spaces, dropping trailing empty tokens."""
    return (
        f"CASE WHEN regexp_full_match({line}, ' +') THEN [] "
        f"ELSE string_split(rtrim({line}, ' '), ' ') END"
    )


def hashtags(text: str) -> str:
    """Extract the hashtags from a string as a list."""
    return (
        f"list_filter(string_split({text}, ' '), lambda piece: starts_with(piece, '#'))"
    )


def json_object(text: str) -> str:
    """Return the string if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') THEN {text} END"


def json_text(message: str, field: str) -> str:
    """Extract a JSON field as a string."""
    return f"json_extract_string({message}, '$.{field}')"


def json_int(message: str, field: str) -> str:
    """Extract a JSON field as an integer; null unless it is an unquoted 32-bit integer."""
    return parse_integer(f"CAST(json_extract({message}, '$.{field}') AS VARCHAR)")


def _cast_if_matches(text: str, pattern: str, sql_type: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END)"
