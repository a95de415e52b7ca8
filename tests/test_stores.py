"""Tests for the batch tables, the wide-column layout and the TTL table."""

import json
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    make_table_df,
    utc,
)
from tillflow.operators.groups import sum_per_key
from tillflow.plans import order_store, order_store_sql
from tillflow.plans.journeys import open_journey_catalogue
from tillflow.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    Storage,
    lookup_optimized_storage,
)
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.wide_column import Catalogue, WideColumnTable

COUNTS_SCHEMA = "key string, n bigint"
NOW = utc("2020-04-12")

CATALOGUE = {
    "table": {"name": "parcels"},
    "rowkey": "k",
    "columns": {
        "parcel": {"cf": "rowkey", "col": "k", "type": "bigint"},
        "weight": {"cf": "facts", "col": "v", "type": "double"},
        "seen": {"cf": "audit", "col": "v", "type": "timestamp"},
    },
}


def make_counter_table(spark, path, **options):
    return KeyedTable(
        spark, str(path), COUNTS_SCHEMA, partial(sum_per_key, keys=["key"]), **options
    )


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", COUNTS_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(
            create_inline_dataframe(spark, [("a", batch_id)], COUNTS_SCHEMA), batch_id
        )
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_failed_batch_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    df = spark.range(0, 4, 1, 4).select(F.lit("a").alias("key"), F.col("id").alias("n"))
    with pytest.raises(Exception, match="unreadable"):
        table.upsert(df.where(F.assert_true(F.col("n") < 3, "unreadable").isNull()), 0)
    assert table.read().isEmpty()
    table.upsert(df, 0)
    assert_rows(table.read(), [("a", 6)])


def test_compaction_preserves_totals_and_batch_idempotency(spark, tmp_path):
    table = make_counter_table(spark, tmp_path, max_folders=3)
    batch_df = create_inline_dataframe(spark, [("a", 1), (None, 2)], COUNTS_SCHEMA)
    for batch_id in [*range(12), 0, 11]:
        table.upsert(batch_df, batch_id)
    assert_rows(make_counter_table(spark, tmp_path).read(), [("a", 12), (None, 24)])
    assert_rows(table.versions(since=11), collect_rows(batch_df))
    assert_rows(table.versions(before=11).agg(F.sum("n")), [(33,)])
    assert len(list(tmp_path.glob("batches-*"))) <= 5


def test_compaction_retains_directories_from_previous_runs(spark, tmp_path):
    batch_df = create_inline_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    make_counter_table(spark, tmp_path).upsert(batch_df)
    (previous_run_dir,) = tmp_path.glob("batches-*")
    table = make_counter_table(spark, tmp_path, max_folders=2)
    for _ in range(4):
        table.upsert(batch_df)
    assert previous_run_dir.exists()
    assert_rows(table.read(), [("a", 5)])


@pytest.mark.parametrize(
    "storage", [Storage(), Storage("orc", {"compression": "zlib"})]
)
def test_rows_expire_at_ttl_without_resurrecting_older_writes(spark, tmp_path, storage):
    def make_write_record(write_id, journey_id, age_seconds):
        written_at = NOW - timedelta(seconds=age_seconds)
        return {
            "write_id": write_id,
            "journey_id": journey_id,
            "written_at": written_at,
        }

    catalogue = open_journey_catalogue(spark, str(tmp_path), storage)
    recent_df = make_table_df(
        spark,
        "journey_writes",
        make_write_record(1, "alive", 99),
        make_write_record(2, "expired", 100),
    )
    catalogue.upsert(recent_df, ttl_seconds=100)
    catalogue.upsert(
        make_table_df(spark, "journey_writes", make_write_record(3, "expired", 500)),
        10_000,
    )
    catalogue.upsert(recent_df, ttl_seconds=100)
    unexpired_df = catalogue.read(as_of=NOW).select("journey_id", "expires_at")
    assert_rows(unexpired_df, [("alive", NOW + timedelta(seconds=1))])
    assert list(tmp_path.rglob(f"*.{storage.format}"))


def test_purging_expired_rows_leaves_tombstones_that_mask_older_writes(spark, tmp_path):
    def upsert_journey(journey_id, days_ago, ttl_days):
        row = {
            "journey_id": journey_id,
            "summary": "text",
            "written_at": NOW - timedelta(days_ago),
        }
        catalogue.upsert(make_table_df(spark, "journey_writes", row), ttl_days * 86_400)

    catalogue = open_journey_catalogue(spark, str(tmp_path))
    upsert_journey("expired", days_ago=5, ttl_days=1)
    upsert_journey("live", days_ago=5, ttl_days=9)
    obsolete_dirs = catalogue.shed_expired(NOW)
    (compacted_dir,) = {str(path) for path in tmp_path.glob("batches-*")} - set(
        obsolete_dirs
    )
    stored_df = spark.read.parquet(compacted_dir).select("journey_id", "summary")
    assert_rows(stored_df, [("expired", None), ("live", "text")])
    upsert_journey("expired", days_ago=6, ttl_days=99)
    assert_rows(catalogue.read(NOW).select("journey_id"), [("live",)])


def test_key_lookup_reads_only_matching_batches(spark, tmp_path):
    table = make_counter_table(spark, tmp_path, storage=lookup_optimized_storage("key"))
    for batch_index in range(4):
        table.upsert(
            spark.range(batch_index, 4_000, 4).selectExpr("string(id) AS key", "1 AS n")
        )
    matched_df = table.versions().where(
        F.col("key").isin([str(key) for key in range(0, 4_000, 200)])
    )
    assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1_000


def test_typed_rows_round_trip_through_wide_column_table(spark, tmp_path):
    rows = [(1, 2.5, NOW), (2, None, NOW), (3, 1e-9, None), (4, 1e22, None)]
    schema = "parcel bigint, weight double, seen timestamp"
    df = create_inline_dataframe(spark, [*rows, (5, None, None)], schema)
    table = WideColumnTable(
        spark, str(tmp_path), Catalogue.from_json(json.dumps(CATALOGUE))
    )
    table.create(df, regions=3, written_at=NOW)
    assert table.cells().count() == 5
    assert_rows(table.read(), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        table.create(df, regions=3, written_at=NOW)


@pytest.mark.parametrize(
    "change",
    [
        {"rowkey": "other"},
        {"columns": {"parcel": CATALOGUE["columns"]["parcel"]}},
        {
            "columns": CATALOGUE["columns"]
            | {"photo": {"cf": "f", "col": "p", "type": "binary"}}
        },
    ],
)
def test_invalid_catalogues_are_rejected(change):
    with pytest.raises(ValueError):
        Catalogue.from_json(json.dumps(CATALOGUE | change))


def test_exported_cells_are_range_partitioned_into_regions(spark, data_dir):
    cells_df = order_store.orders_to_cells(spark, data_dir)
    assert_matches_sql(
        cells_df.drop("region_no"), order_store_sql.EXPORTED_CELLS, data_dir
    )
    region_stats_df = cells_df.groupBy("region_no").agg(
        F.min("rowkey"), F.max("rowkey"), F.count("*")
    )
    regions = sorted(collect_rows(region_stats_df))
    assert [region_no for region_no, *_ in regions] in ([], [0, 1, 2])
    assert all(lower[2] < higher[1] for lower, higher in pairwise(regions))
    assert all(size < cells_df.count() / 2 for *_, size in regions)
