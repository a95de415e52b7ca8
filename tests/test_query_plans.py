"""Tests for the physical plan properties that determine whether reports scale."""

import re

import pytest

from tests.support import get_executed_plan, session_settings
from tillflow.plans import (
    addresses,
    invoices,
    log_health,
    order_audit,
    order_store,
    orders,
    sales,
    tweet_feed,
    tweet_messages,
)
from tillflow.sources import wide_column


@pytest.mark.parametrize(
    "report",
    [
        sales.order_lines_joined,
        sales.city_sales_totals,
        sales.top_products_by_state,
        order_audit.order_reconciliation,
        order_store.order_store_diff,
        log_health.consumer_lag,
        log_health.offset_gaps,
        tweet_feed.trending_hashtags,
        tweet_messages.kpi_quarter_hour,
    ],
)
def test_plan_avoids_unscalable_operators_when_auto_broadcast_is_disabled(
    spark, sample_dir, report
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(report(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (sales.top_products_by_state, "numunits"),
        (addresses.commune_name_features, "nom_commume"),
        (log_health.consumer_lag, "record_offset"),
        (log_health.offset_gaps, "record_offset"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, report, column):
    plan = get_executed_plan(report(spark, sample_dir))
    assert len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(invoices.invoices_not_reduced(spark, sample_dir))
    assert "PushedFilters: [In(country" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    "report", [tweet_messages.tweets_parsed, tweet_messages.tweet_lateness]
)
def test_each_message_is_parsed_once(spark, sample_dir, report):
    assert get_executed_plan(report(spark, sample_dir)).count("from_json") == 1


def test_cell_version_resolution_and_pivot_use_one_shuffle(spark, sample_dir):
    assert (
        get_executed_plan(order_store.wide_orders_in_state(spark, sample_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_largest_orders_are_found_without_a_full_sort(spark, sample_dir):
    plan = get_executed_plan(orders.largest_orders(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_kpi_rows_are_sorted_before_they_are_repeated(spark, sample_dir):
    plan = get_executed_plan(tweet_messages.kpi_quarter_hour(spark, sample_dir))
    assert plan.index("Generate") < plan.index("Sort [")


def test_state_sales_export_reuses_cached_data(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        sales, "write_csv", lambda df, *_, **__: plans.append(get_executed_plan(df))
    )
    sales.export_state_sales(sales.Shop.from_tables(spark, sample_dir), str(tmp_path))
    assert plans[0].count("InMemoryTableScan") == 3


def test_region_bounds_are_sampled_without_reading_values(
    spark, sample_dir, monkeypatch
):
    def fake_split_keys(keys, regions):
        assert "cell_value" not in get_executed_plan(keys)
        return []

    monkeypatch.setattr(wide_column, "_split_keys", fake_split_keys)
    order_store.wide_orders_copy_job(spark, sample_dir)
