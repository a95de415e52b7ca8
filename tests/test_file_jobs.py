"""Tests for file-based batch jobs, run through the CLI where a command exists."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_rows,
    list_data_files,
    collect_rows,
    make_table_df,
    utc,
)
from tillflow.plans import invoices, orders, texts
from tillflow.plans.order_index import DocumentIndex, read_indexed_orders
from tillflow.sources.files import read_lines

INVOICE_HEADER = (
    ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,"
    "InvoiceTimestamp"
)


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def read_output_lines(output_dir):
    return [
        line
        for path in list_data_files(output_dir)
        for line in path.read_text().splitlines()
    ]


@pytest.fixture
def shop_files(tmp_path):
    def write_tsv(name, *lines):
        return write(tmp_path / name, *(line.replace("|", "\t") for line in lines))

    return {
        "orders": write_tsv(
            "orders.txt",
            "any|header",
            "1|5||2020-01-01 10:00:00|Lyon|MA|01485|CB|9.5|2|3",
            "2|5||not a date|Nice||06000|CB|n/a|1|1",
        ),
        "lines": write_tsv(
            "lines.txt",
            "productid|orderlineid|orderid|shipdate|totalprice|numunits",
            "7|10|1||0.25|2",
            "7|11|1||1.0005|1",
            "8|12|2||n/a|1",
            " 7|13|1||100|1",
            "7|14|3||100|1",
        ),
        "products": write_tsv(
            "products.txt", "PRODUCTID|PRODUCTGROUPNAME", "7|ART", "8|A, B", "8|C"
        ),
    }


def test_invoice_keys_are_exported_with_expected_column_names(spark, tmp_path):
    line = {"invoiceno": "", "stockcode": "00417"}
    invoices.export_keys(
        make_table_df(spark, "invoice_lines", line), f"{tmp_path}/keys"
    )
    exported_df = spark.read.orc(f"{tmp_path}/keys")
    expected_columns = [
        "InvoiceNo",
        "ID du client",
        "code de la marchandise",
        "ID de la commande",
    ]
    assert (exported_df.columns, collect_rows(exported_df)) == (
        expected_columns,
        [("", None, 417, "")],
    )


def test_line_profiles_follow_full_unicode_rules(spark, tmp_path):
    write(tmp_path / "n.txt", "Straße ΟΔΟΣ banane", " Banane😀", "", "  ")
    assert_rows(
        texts.profile_lines(read_lines(spark, str(tmp_path)), "banane").drop(
            "file_name"
        ),
        [
            ("straße οδος banane", "STRASSE ΟΔΟΣ BANANE", 18, False, True, "straße"),
            (" banane😀", " BANANE😀", 8, False, False, ""),
            ("", "", 0, True, False, ""),
            ("  ", "  ", 2, False, False, None),
        ],
    )


def test_state_lookup_rejects_duplicate_join_keys(spark):
    with pytest.raises(ValueError, match="more than once"):
        orders.with_state_names(
            make_table_df(spark, "shop_orders"), [("AK", "a"), ("AK", "b")]
        )


def test_size_bands_support_any_ascending_range(spark):
    orders_df = make_table_df(
        spark, "shop_orders", *({"numunit": n} for n in (-6, -5, -1, 9, 10, None))
    )
    assert_rows(
        orders.count_orders_by_size_band(orders_df, range(-5, 6, 5)),
        [(-5, -1, 2), (0, 4, 0), (5, 9, 1)],
    )
