"""Per-key aggregations. Each is partially computed map-side, so hot keys shuffle few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names."""
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``version`` columns."""
    value_cols = [name for name in rows.columns if name not in (*keys, *version)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*version, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in ``place``.

    Spark optimizes the row number filter into a window group limit, so each task keeps only ``n``
    rows per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)
