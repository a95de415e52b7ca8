"""Helpers for building small DataFrames and comparing results as multisets of rows."""

import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from tillflow.sources.inline import create_inline_dataframe
from tillflow.sources.tables import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps normalized to UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def make_table_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling omitted columns with null."""
    names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return create_inline_dataframe(
        spark, [[row.get(name) for name in names] for row in rows], SCHEMAS[table]
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate a column expression for each input, given as a tuple or a single value."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value
        for (value,) in collect_rows(
            create_inline_dataframe(spark, rows, schema).select(expression)
        )
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in a data directory and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly these rows, in any order, within float tolerance."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    mismatches = [
        pair for pair in zip(extra, missing) if not all(map(_values_match, *pair))
    ]
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (found, wanted): {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_report_matches_sql(
    spark: SparkSession, report: Callable, sql: str, data_dirs: Iterable[str]
) -> None:
    """Check a report on several directories concurrently, each in its own session and database."""

    def check_report(data_dir: str) -> None:
        session = spark.newSession()
        database = f"test_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        try:
            assert_matches_sql(report(session, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_report, data_dirs))


def assert_dense_offsets(records_df: DataFrame) -> None:
    """Assert that each partition's offsets are consecutive and start at 0."""
    offsets_by_partition = defaultdict(list)
    for partition, offset in collect_rows(
        records_df.select("partition_no", "record_offset")
    ):
        offsets_by_partition[partition].append(offset)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and list its executed physical operators, including subqueries."""
    df.collect()
    lines = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif not node.nodeName().startswith("Reused"):
            lines.append(node.simpleString(100))
            for nodes in (node.children(), node.subqueries()):
                stack += [nodes.apply(i) for i in range(nodes.size())]
    return "\n".join(lines)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run an action with event logging to `log_dir` and return its task metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the Spark part files in a directory."""
    return sorted(directory.rglob("part-*"))


def remove_last_commit(job_dir: str) -> None:
    """Delete the last checkpoint commit, simulating a crash between a batch's writes and commit."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc) if value.tzinfo else utc(value.isoformat())
        )
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13)
    return found == wanted
