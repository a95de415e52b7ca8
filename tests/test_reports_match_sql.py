"""Compare each report expressible in SQL with DuckDB on typical, edge-case and empty tables."""

import pytest

from tests.support import assert_report_matches_sql
from tillflow.plans import (
    addresses,
    addresses_sql,
    customers,
    customers_sql,
    invoice_files,
    invoice_files_sql,
    invoices,
    invoices_sql,
    journeys,
    journeys_sql,
    log_health,
    log_health_sql,
    order_audit,
    order_audit_sql,
    order_store,
    order_store_sql,
    orders,
    orders_sql,
    products,
    products_sql,
    sales,
    sales_sql,
    texts,
    texts_sql,
    tweet_feed,
    tweet_feed_sql,
    tweet_messages,
    tweet_messages_sql,
)
from tillflow.streaming import (
    consumer,
    consumer_sql,
    hashtags,
    hashtags_sql,
    log_monitor,
    log_monitor_sql,
    order_topic,
    order_topic_sql,
    places,
    places_sql,
    tweet_audience,
    tweet_audience_sql,
    tweet_kpi,
    tweet_kpi_sql,
    tweet_quality,
    tweet_quality_sql,
    tweet_relay,
    tweet_relay_sql,
)

SQL_BY_REPORT = {
    addresses.address_departments: addresses_sql.ADDRESS_DEPARTMENTS,
    addresses.address_quality_by_source: addresses_sql.ADDRESS_QUALITY_BY_SOURCE,
    addresses.commune_name_features: addresses_sql.COMMUNE_NAME_FEATURES,
    customers.phone_validation: customers_sql.PHONE_VALIDATION,
    customers.phone_quality_by_state: customers_sql.PHONE_QUALITY_BY_STATE,
    invoice_files.invoice_incremental_load: invoice_files_sql.INVOICE_INCREMENTAL_LOAD,
    invoices.invoices_not_reduced: invoices_sql.INVOICES_NOT_REDUCED,
    invoices.invoice_monthly_income: invoices_sql.INVOICE_MONTHLY_INCOME,
    invoices.quantity_safe_integers: invoices_sql.QUANTITY_SAFE_INTEGERS,
    invoices.invoice_keys_orc_export: invoices_sql.INVOICE_KEYS_ORC_EXPORT,
    journeys.journey_ttl_upsert_job: journeys_sql.JOURNEY_TTL_UPSERT_JOB,
    log_health.consumer_lag: log_health_sql.CONSUMER_LAG,
    log_health.offset_gaps: log_health_sql.OFFSET_GAPS,
    order_audit.order_reconciliation: order_audit_sql.ORDER_RECONCILIATION,
    order_audit.order_line_quarantine: order_audit_sql.ORDER_LINE_QUARANTINE,
    order_store.wide_orders_in_state: order_store_sql.WIDE_ORDERS_IN_STATE,
    order_store.wide_orders_copy_job: order_store_sql.WIDE_ORDERS_COPY_JOB,
    order_store.order_store_diff: order_store_sql.ORDER_STORE_DIFF,
    orders.order_ten_minute_periods: orders_sql.ORDER_TEN_MINUTE_PERIODS,
    orders.largest_orders: orders_sql.LARGEST_ORDERS,
    orders.units_per_line: orders_sql.UNITS_PER_LINE,
    orders.state_name_lookup: orders_sql.STATE_NAME_LOOKUP,
    orders.order_size_bands: orders_sql.ORDER_SIZE_BANDS,
    orders.order_unit_lists: orders_sql.ORDER_UNIT_LISTS,
    orders.orders_text_export: orders_sql.ORDERS_TEXT_EXPORT,
    products.product_text_features: products_sql.PRODUCT_TEXT_FEATURES,
    products.product_id_checks: products_sql.PRODUCT_ID_CHECKS,
    sales.order_lines_joined: sales_sql.ORDER_LINES_JOINED,
    sales.city_sales_totals: sales_sql.CITY_SALES_TOTALS,
    sales.top_products_by_state: sales_sql.TOP_PRODUCTS_BY_STATE,
    texts.keyword_token_counts: texts_sql.KEYWORD_TOKEN_COUNTS,
    texts.document_tokens: texts_sql.DOCUMENT_TOKENS,
    tweet_feed.trending_hashtags: tweet_feed_sql.TRENDING_HASHTAGS,
    tweet_feed.hashtag_clusters: tweet_feed_sql.HASHTAG_CLUSTERS,
    tweet_feed.contributor_rank: tweet_feed_sql.CONTRIBUTOR_RANK,
    tweet_messages.tweets_parsed: tweet_messages_sql.TWEETS_PARSED,
    tweet_messages.kpi_quarter_hour: tweet_messages_sql.KPI_QUARTER_HOUR,
    tweet_messages.kpi_daily_report_job: tweet_messages_sql.KPI_DAILY_REPORT_JOB,
    tweet_messages.tweet_lateness: tweet_messages_sql.TWEET_LATENESS,
    consumer.consumer_resume: consumer_sql.CONSUMER_RESUME,
    hashtags.tweet_hashtags: hashtags_sql.TWEET_HASHTAGS,
    hashtags.french_hashtag_window_job: hashtags_sql.FRENCH_HASHTAG_WINDOW_JOB,
    hashtags.sliding_3min_hashtags: hashtags_sql.SLIDING_3MIN_HASHTAGS,
    hashtags.closed_hashtag_windows: hashtags_sql.CLOSED_HASHTAG_WINDOWS,
    log_monitor.batch_offset_ranges: log_monitor_sql.BATCH_OFFSET_RANGES,
    log_monitor.empty_batch_notices: log_monitor_sql.EMPTY_BATCH_NOTICES,
    order_topic.order_consumer_job: order_topic_sql.ORDER_CONSUMER_JOB,
    order_topic.order_topic_upsert: order_topic_sql.ORDER_TOPIC_UPSERT,
    order_topic.order_topic_city_report: order_topic_sql.ORDER_TOPIC_CITY_REPORT,
    places.place_consumer_job: places_sql.PLACE_CONSUMER_JOB,
    tweet_audience.tweet_department_activity: tweet_audience_sql.TWEET_DEPARTMENT_ACTIVITY,
    tweet_kpi.tweet_kpi_stream_job: tweet_kpi_sql.TWEET_KPI_STREAM_JOB,
    tweet_kpi.tweet_kpi_running: tweet_kpi_sql.TWEET_KPI_RUNNING,
    tweet_kpi.tweet_feed_to_kpi: tweet_kpi_sql.TWEET_FEED_TO_KPI,
    tweet_quality.tweet_rejects_stream: tweet_quality_sql.TWEET_REJECTS_STREAM,
    tweet_quality.tweet_first_deliveries: tweet_quality_sql.TWEET_FIRST_DELIVERIES,
    tweet_relay.tweet_relay_job: tweet_relay_sql.TWEET_RELAY_JOB,
    tweet_relay.tweet_elements_relay_job: tweet_relay_sql.TWEET_ELEMENTS_RELAY_JOB,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, data_dirs, report):
    assert_report_matches_sql(spark, report, SQL_BY_REPORT[report], data_dirs)
