"""Tests for best-selling products under each strategy for joining order lines to orders."""

import re

import pytest

from tests.support import (
    assert_rows,
    get_executed_plan,
    session_settings,
    make_table_df,
)
from tillflow.operators import joins
from tillflow.plans import sales

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["broadcast", "hashed", "too large to hash"])
def any_join(spark, request, monkeypatch):
    if request.param == "too large to hash":
        monkeypatch.setattr(joins, "estimated_bytes", lambda df: 2**60)
    with session_settings(
        spark, {} if request.param == "broadcast" else {BROADCAST_THRESHOLD_KEY: "-1"}
    ):
        yield


@pytest.mark.parametrize(
    ("limit", "join"), [("-1", "ShuffledHashJoin"), ("10MB", "BroadcastHashJoin")]
)
def test_order_join_avoids_extra_shuffle_and_sort(spark, sample_dir, limit, join):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        plan = get_executed_plan(sales.top_products_by_state(spark, sample_dir))
    assert not re.search(
        r"hashpartitioning\(orderid#\w+, productid|Sort \[orderid", plan
    )
    assert re.search(rf"{join} \[orderid.*BuildRight", plan)


def test_duplicate_keys_fan_out_and_invalid_or_unmatched_rows_are_dropped(
    spark, any_join
):
    orders = [(1, "NY"), (1, "NY"), (1, None), (2, ""), (3, "TX"), (None, "CA")]
    products = ["a", "a", "b", "", None]
    # The unparseable numeric values are synthetic.
    lines = [
        *[(1, "a", "1", "0.0005")] * 2,
        (1, "a", "n/a", "5"),
        (1, "b", " 2 ", "0.006"),
        (1, "unlisted", "1", "9"),
        (1, None, "1", "9"),
        (2, "", "1", "2"),
        (2, "b", "-1", "2"),
        (3, "a", "1", None),
        (4, "a", "1", "9"),
        (None, "a", "1", "9"),
    ]
    columns = ("orderid", "productid", "numunits", "totalprice")
    shop = sales.Shop(
        make_table_df(
            spark, "shop_orders", *({"orderid": o, "state": s} for o, s in orders)
        ),
        make_table_df(
            spark, "order_lines", *(dict(zip(columns, line)) for line in lines)
        ),
        make_table_df(spark, "products", *({"productid": p} for p in products)),
    )
    assert_rows(
        sales.get_best_sellers(shop),
        [
            ("NY", 1, "b", 0.024, 0.032, 0.75),
            ("NY", 2, "a", 0.008, 0.032, 0.25),
            (None, 1, "b", 0.012, 0.016, 0.75),
            (None, 2, "a", 0.004, 0.016, 0.25),
            ("", 1, "", 2.0, 0.0, None),
            ("", 2, "b", -2.0, 0.0, None),
        ],
    )


def test_empty_input_returns_no_best_sellers(spark, empty_dir, any_join):
    assert_rows(sales.top_products_by_state(spark, empty_dir), [])
