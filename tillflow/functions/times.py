"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR_SECONDS = 900

# Run time for the built-in reports. Jobs take theirs as an argument, so reruns are reproducible.
REPORTING_TIME = datetime(2020, 4, 12, tzinfo=timezone.utc)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION_PATTERN = r"(?:\.[0-9]++)?"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return F.when(_matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_day_and_clock(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    return F.when(
        _matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        _parse_zoned_timestamp(text, "Z"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) timestamp; null if invalid."""
    return F.coalesce(parse_day_and_clock(text), start_of_day(parse_date(text)))


def parse_iso_8601(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, defaulting to UTC; null if invalid."""
    datetime_pattern = f"{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}"
    return (
        F.when(
            _matches(text, datetime_pattern + "(?:Z|[+-][0-9]{2}:[0-9]{2})"),
            _parse_zoned_timestamp(text, ""),
        )
        .when(_matches(text, datetime_pattern), _parse_zoned_timestamp(text, "Z"))
        .otherwise(start_of_day(parse_date(text)))
    )


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86_400)


def floor_time(instant: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(instant: Column, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(instant).cast("date")


def utc_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return _to_utc_timestamp_ntz(instant).cast("string")


def quarter_hour_label(instant: Column) -> Column:
    """Format the 15-minute window, e.g. ``09:00 - 09:15``. An hour's last one ends in ``:60``."""
    window_start = _to_utc_timestamp_ntz(floor_time(instant, QUARTER_HOUR_SECONDS))
    hour = F.hour(window_start)
    minute = F.minute(window_start)
    label = F.format_string("%02d:%02d - %02d:%02d", hour, minute, hour, minute + 15)
    return F.when(instant.isNotNull(), label)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_zoned_timestamp(text: Column, zone_suffix: str) -> Column:
    return F.concat(text, F.lit(zone_suffix)).try_cast("timestamp")


def _to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, truncated to the second."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
