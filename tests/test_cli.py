"""Tests for the CLI and the settings file."""

import re
from pathlib import Path

import pytest
from tillflow.functions.times import REPORTING_TIME
from tillflow.plans.journeys import open_journey_catalogue
from tillflow.plans.journeys_sql import JOURNEY_TTL_UPSERT_JOB
from tillflow.plans.orders_sql import ORDER_SIZE_BANDS
from tillflow.reports import all_reports
from tillflow.sources.tables import table_path
from tillflow.streaming.consumer import deliveries
from tillflow.streaming.log_monitor_sql import BATCH_OFFSET_RANGES
from tillflow.streaming.order_topic_sql import ORDER_TOPIC_UPSERT
from tillflow.streaming.tweet_audience_sql import TWEET_DEPARTMENT_ACTIVITY
from tillflow.streaming.tweet_kpi_sql import TWEET_KPI_RUNNING

ROOT = Path(__file__).parents[1]


def test_every_report_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "reports.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(all_reports())
