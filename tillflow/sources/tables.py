"""Table schemas and I/O. A data folder stores each table as a ``<name>.parquet`` file or folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_orders": (
        "orderid bigint, customerid bigint, campaignid bigint, orderdate timestamp, city string, "
        "state string, zipcode string, paymenttype string, totalprice double, "
        "numorderlines int, numunit int"
    ),
    "order_lines": (
        "orderlineid bigint, orderid bigint, productid string, numunits string, totalprice string"
    ),
    "products": (
        "productid string, productgroupname string, productgroupcode string, instockflag string"
    ),
    "invoice_lines": (
        "file_name string, row_label string, invoiceno string, stockcode string, "
        "description string, quantity string, invoicedate string, unitprice string, "
        "customerid string, country string, invoicetimestamp string"
    ),
    "customer_phones": "customerid bigint, phone_number string",
    "addresses": (
        "id_bano string, numero_voie string, nom_voie string, code_postal string, "
        "nom_commume string, code_source_bano string, latitude string, longitude string"
    ),
    "tweets": (
        "status_id bigint, user_id bigint, created_at timestamp, received_at timestamp, "
        "lang string, tweet_text string, contributors array<bigint>, retweet_count int"
    ),
    "topic_records": (
        "topic string, partition_no int, record_offset bigint, record_key string, "
        "record_value string, record_ts timestamp"
    ),
    "group_offsets": (
        "group_id string, topic string, partition_no int, committed_offset bigint, "
        "committed_at timestamp"
    ),
    "order_cells": (
        "rowkey string, cf string, qualifier string, cell_value string, cell_ts timestamp"
    ),
    "journey_writes": (
        "write_id bigint, journey_id string, spacecraft_name string, started_at timestamp, "
        "ended_at timestamp, active boolean, summary string, written_at timestamp"
    ),
    "file_lines": (
        "folder string, file_name string, line_no bigint, line_text string, arrived_at timestamp"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Micro-batch size limit per core, so a stream processes a large backlog incrementally.
BATCH_BYTES_PER_CORE = 512 * 2**20
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids a job to read Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def overwrite_catalogue_table(
    df: DataFrame, name: str, location: str | None = None
) -> None:
    """Overwrite a table in Spark's catalogue, stored in its database's folder by default.

    The location is always set explicitly. A catalogue without a metastore does not persist tables
    between runs, and would fail to create a managed table over the previous run's files.
    """
    catalog = df.sparkSession.catalog
    if location is None:
        database, _, table = name.rpartition(".")
        database_uri = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        location = posixpath.join(database_uri, table.lower())
    df.write.saveAsTable(name, mode="overwrite", path=location)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in ``data_dir``, reading files as they are added."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bounded: bool = True,
) -> DataFrame:
    """Stream the Parquet files at or below a path, limiting micro-batch size if ``bounded``."""
    options = (
        file_stream_options(spark, files_per_batch)
        if bounded
        else _MAX_FILE_AGE_OPTIONS
    )
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, str]:
    """Return file source options that limit micro-batch size and accept files of any age."""
    if files_per_batch:
        return {**_MAX_FILE_AGE_OPTIONS, "maxFilesPerTrigger": str(files_per_batch)}
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {**_MAX_FILE_AGE_OPTIONS, "maxBytesPerTrigger": str(batch_bytes)}
