"""Check arbitrary-precision monetary amounts against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, make_table_df
from tillflow.functions.money import Money
from tillflow.functions.numbers import as_plain_decimal
from tillflow.plans import invoices
from tillflow.plans.order_audit import find_mismatched_orders
from tillflow.sources.inline import create_inline_dataframe


def products(spark, pairs, scale):
    """Return each pair's product as a decimal (null on overflow) and as a double."""
    amount = Money("amount", scale)
    df = amount.of_product(
        create_inline_dataframe(spark, list(pairs), "x string, y string"), "x", "y"
    )
    return collect_rows(df.select(amount.exact(), amount.value()))


def test_product_is_rounded_once_half_away_from_zero(spark):
    cases = {
        ("1", "1.005"): Decimal("1.01"),
        (" -1 ", "2.675"): Decimal("-2.68"),
        ("1", "0.00499999999999999999999999999"): Decimal("0.00"),
        ("4000000123", "9999999999.99"): Decimal("40000001229959999998.77"),
        ("1." + "0" * 60, "2.5"): Decimal("2.50"),
        ("+3." + "0" * 30, "0.145" + "0" * 30): Decimal("0.44"),
        **dict.fromkeys([("n/a", "1"), ("1", "12,50"), ("\t2", "1"), ("1", None)]),
    }
    assert [exact for exact, _ in products(spark, cases, 2)] == list(cases.values())


@pytest.mark.parametrize("places", [0, 2, 3, 18])
def test_product_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)

    def generate_factor(max_digits):
        bound = 10 ** rng.randint(1, max_digits)
        unscaled = rng.randint(-bound, bound)
        return f"{Decimal(unscaled).scaleb(-rng.randint(0, max_digits - 8)):f}"

    with localcontext(prec=200, rounding=ROUND_HALF_UP):
        pairs = [
            (generate_factor(digits), generate_factor(digits))
            for digits in (16, 60)
            for _ in range(500)
        ]
        for (x, y), (exact, value) in zip(
            pairs, products(spark, pairs, places), strict=True
        ):
            expected = (Decimal(x) * Decimal(y)).quantize(Decimal(1).scaleb(-places))
            assert exact == (expected if abs(expected) < 10 ** (37 - places) else None)
            assert value == pytest.approx(float(expected), rel=1e-15, abs=0)


def test_product_uses_decimal_representation_of_double_price(spark):
    cases = [
        (100, 1.005, 101),
        (1, -2.5, -3),
        (3, 1e12 + 0.5, 3 * 10**12 + 2),
        (None, 1.0, None),
    ]
    cases, amount = [*cases, (2, 1e21, 2 * 10**21)], Money("amount", 0)
    df = create_inline_dataframe(spark, [case[:2] for case in cases], "x int, y double")
    df = amount.of_product(df, F.col("x").cast("string"), as_plain_decimal(F.col("y")))
    assert_rows(df.select("x", "y", amount.exact()), cases)


def test_large_amounts_are_preserved_and_summed_without_overflow(spark):
    quantities_by_country = {
        "France": [-(10**37)],
        "USA": [9 * 10**35] * 2,
        "Peru": [10**50 + 1, -(10**50)],
    }
    rows = [
        {"country": country, "quantity": str(quantity), "unitprice": "1"}
        for country, quantities in quantities_by_country.items()
        for quantity in quantities
    ]
    lines_df = make_table_df(spark, "invoice_lines", *rows)
    assert_rows(
        invoices.filter_undiscounted_lines(lines_df, ["France"]).select("total_amount"),
        [(-1e37,)],
    )
    totals_df = invoices.aggregate_monthly_income(lines_df).select(
        "country", "total_amount", "net_income"
    )
    assert_rows(
        totals_df,
        [("France", -1e37, -1e37), ("USA", 1.8e36, 1.8e36), ("Peru", 1.0, -3.0)],
    )


def test_order_total_is_exact_with_large_offsetting_line_amounts(spark):
    prices = [f"{10**30}.01", f"-{10**30}"]
    lines_df = make_table_df(
        spark, "order_lines", *({"orderid": 1, "totalprice": p} for p in prices)
    )
    order_rows = [
        {"orderid": 1, "numorderlines": 2, "totalprice": total}
        for total in (0.01, 0.02)
    ]
    mismatched_df = find_mismatched_orders(
        make_table_df(spark, "shop_orders", *order_rows), lines_df
    )
    assert_rows(mismatched_df.select("totalprice", "line_total"), [(0.02, 0.01)])
