"""Monetary amounts of arbitrary size, without floating-point rounding."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import is_plain_decimal
from tillflow.operators.layout import evaluate_once

# Leaves enough decimal precision to sum 10**14 amounts without overflow.
_LOW_DIGITS = 24

_A = "translate(_left, '+-.', '')"
_B = "translate(_right, '+-.', '')"
_UNSCALED_VALUE_SQL = "try_cast(replace({}, '.') AS BIGINT)"
_PRODUCT_SIGN_SQL = "if(startswith(_left, '-') = startswith(_right, '-'), '', '-')"
_DECIMAL_PLACES_SQL = "if(contains({0}, '.'), length({0}) - instr({0}, '.'), 0)"
_PRODUCT_SCALE_SQL = (
    f"{_DECIMAL_PLACES_SQL.format('_left')} + {_DECIMAL_PLACES_SQL.format('_right')}"
)
_DIGIT_GROUPS_SQL = (
    "transform(regexp_extract_all(reverse({}), '.{{1,6}}', 0), g -> bigint(reverse(g)))"
)
# Compute the product's digits with 64-bit arithmetic, falling back on overflow to long
# multiplication in groups of six digits.
_PRODUCT_DIGITS_SQL = f"""coalesce(
    replace(string(try_multiply({_UNSCALED_VALUE_SQL.format("_left")}, {_UNSCALED_VALUE_SQL.format("_right")})), '-'),
    transform(
        array(named_struct('a', {_DIGIT_GROUPS_SQL.format(_A)}, 'b', {_DIGIT_GROUPS_SQL.format(_B)})),
        f -> aggregate(
            transform(
                sequence(0, size(f.a) + size(f.b) - 1),
                k -> aggregate(
                    sequence(0, size(f.a) - 1), 0L,
                    (s, i) -> s + f.a[i] * nvl(get(f.b, k - i), 0))),
            named_struct('carry', 0L, 'digits', ''),
            (done, s) -> named_struct(
                'carry', (done.carry + s) div 1000000,
                'digits', lpad(string((done.carry + s) % 1000000), 6, '0') || done.digits)
        ).digits
    )[0]
)"""


@dataclass(frozen=True)
class Money:
    """An amount with scale ``places``, stored in two columns that are summed and scaled separately.

    Column ``name`` is a decimal holding the 24 low-order digits, enough for any typical amount.
    The other is a double holding the high-order digits, so amounts and sums do not overflow. Sums
    are exact to 39 digits and have double precision beyond that.
    """

    name: str
    places: int

    @property
    def high(self) -> str:
        """The name of the column holding the high-order digits."""
        return f"{self.name}_high"

    @property
    def parts(self) -> list[str]:
        """The names of both columns."""
        return [self.name, self.high]

    @property
    def schema(self) -> str:
        """The DDL schema string for both columns."""
        return f"{self.name} decimal(38,{self.places}), {self.high} double"

    def of_product(
        self, df: DataFrame, left: Column | str, right: Column | str
    ) -> DataFrame:
        """Append the exact product of two plain decimal strings, rounded half away from zero.

        Surrounding spaces are ignored, and invalid input yields null. Casting the factors to a
        fixed scale would round them first, so their unscaled values are multiplied and rescaled.
        """
        is_valid = is_plain_decimal(F.col("_left")) & is_plain_decimal(F.col("_right"))
        low_length_sql = f"(_scale + {_LOW_DIGITS - self.places})"
        low_sql = f"concat(_sign, right(_digits, {low_length_sql}), 'E-', _scale)"
        high_sql = f"double(_sign || left(_digits, length(_digits) - {low_length_sql}))"
        digits = evaluate_once(F.when(is_valid, F.expr(_PRODUCT_DIGITS_SQL))).alias(
            "_digits"
        )
        return (
            df.withColumns({"_left": F.trim(left), "_right": F.trim(right)})
            .select(
                "*",
                digits,
                F.expr(f"{_PRODUCT_SIGN_SQL} AS _sign"),
                F.expr(f"{_PRODUCT_SCALE_SQL} AS _scale"),
            )
            .select(
                *df.columns,
                F.expr(f"CAST({low_sql} AS DECIMAL(38, {self.places})) AS {self.name}"),
                F.expr(
                    f"if(length(_digits) > {low_length_sql}, {high_sql}, 0D) AS {self.high}"
                ),
            )
        )

    def exact(self) -> Column:
        """Return the amount as a decimal; null if it has more than 37 digits."""
        return F.expr(self._exact())

    def value(self) -> Column:
        """Return the amount as a double, aliased to ``name``."""
        large_amount_sql = (
            f"nvl(double({self._exact()}), {self.high} * {self._unit()}D + {self.name})"
        )
        return F.expr(
            f"if({self.high} <> 0, {large_amount_sql}, double({self.name}))"
        ).alias(self.name)

    def _unit(self) -> int:
        return 10 ** (_LOW_DIGITS - self.places)

    def _exact(self) -> str:
        high_sql = f"try_cast({self.high} AS DECIMAL(13, 0)) * {self._unit()}BD"
        decimal_type = f"DECIMAL(37, {self.places})"
        return f"try_cast({high_sql} AS {decimal_type}) + try_cast({self.name} AS {decimal_type})"
