"""Strict parsing of numeric strings, and exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"


def is_integer(text: Column) -> Column:
    """Check whether the entire string is an optional sign followed by ASCII digits."""
    return text.rlike(_INTEGER_PATTERN)


def is_plain_decimal(text: Column) -> Column:
    """Check whether the entire string is an optionally signed decimal with no exponent."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def to_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer; null if invalid or padded with whitespace."""
    return F.when(is_integer(text), text.try_cast("int"))


def to_bigint(text: Column) -> Column:
    """Parse a string as a 64-bit integer; null if invalid or padded with whitespace."""
    return F.when(is_integer(text), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a plain decimal string as a double; null if invalid or padded with whitespace."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def safe_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide like `truncating_divide`, but return 0 for a non-null dividend and a zero divisor."""
    return F.when(divisor != 0, truncating_divide(dividend, divisor)).when(
        dividend.isNotNull() & (divisor == 0), 0
    )


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive constant, rounding down."""
    return truncating_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` for counts, rounded half up to 2 places; null if whole is 0."""
    basis_points = truncating_divide(part * 20_000 + whole, whole * 2)
    return F.when(whole > 0, basis_points / 100)


def as_plain_decimal(number: Column) -> Column:
    """Format a double as a string without scientific notation; null if non-finite."""
    text = F.abs(number).cast("string")
    digits = F.rtrim(F.replace(F.substring_index(text, "E", 1), F.lit(".")), F.lit("0"))
    point_position = F.substring_index(text, "E", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_position + 1), "0")
    large_text = F.concat(
        F.left(padded, point_position), F.lit("."), F.substr(padded, point_position + 1)
    )
    small_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits)
    unsigned = (
        F.when(~text.contains("E"), text)
        .when(point_position > 0, large_text)
        .otherwise(small_text)
    )
    return F.when(
        is_finite(number), F.concat(F.when(number < 0, "-").otherwise(""), unsigned)
    )
