"""Tests for the database jobs, using Apache Derby embedded in the test JVM."""

import json
import uuid
from importlib.resources import files

import duckdb
import pytest

from tests.support import assert_rows
from tillflow.sources.inline import create_inline_dataframe

CREATE_ORDERS = """
    CREATE TABLE orders (
        orderid BIGINT, state VARCHAR(9), city VARCHAR(9), totalprice DOUBLE, numunit INTEGER)
"""
ORDERS = [
    (1, "MA", "Lyon", 1.005, 100),
    (1, "MA", "Lyon", 1.005, 100),
    (50, "MA ", "Lyon ", -1.25, 2),
    (None, "MA", " Lyon", 0.495, 1),
    (2**53 + 1, None, None, None, 3),
    (60, "NY", "vast", 2e16, 2),
    (61, "NY", "near tie", 1.00499999999, 1),
]
TOTALS = [
    ("MA", "Lyon", 199.0, 199.5),
    ("MA", " Lyon", 1.0, 0.5),
    (None, None, None, None),
    ("NY", "vast", 4e16, 4e16),
    ("NY", "near tie", 1.0, 1.0),
]
INSERT_ORDERS = "INSERT INTO orders VALUES " + ", ".join(map(repr, ORDERS)).replace(
    "None", "NULL"
)


@pytest.fixture(scope="module")
def url(spark):
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    products_sql = [
        "CREATE TABLE products (id VARCHAR(9))",
        "INSERT INTO products VALUES ' 7', NULL",
    ]
    for statement in (CREATE_ORDERS, INSERT_ORDERS, *products_sql):
        connection.createStatement().execute(statement)
    yield jdbc_url
    connection.close()


def test_portable_query_returns_same_totals_on_spark_and_duckdb(spark):
    non_finite_orders = [
        (70, "MA", "Lyon", float(price), 1) for price in ("nan", "inf", "-inf")
    ]
    schema = "orderid bigint, state string, city string, totalprice double, numunit int"
    session = spark.newSession()
    create_inline_dataframe(session, ORDERS + non_finite_orders, schema).createTempView(
        "orders"
    )
    sql = (files("tillflow.plans") / "order_totals_by_city.sql").read_text()
    assert_rows(session.sql(sql), TOTALS)
    with duckdb.connect() as connection:
        connection.execute(f"{CREATE_ORDERS}; {INSERT_ORDERS}")
        assert set(connection.sql(sql).fetchall()) == set(TOTALS)
