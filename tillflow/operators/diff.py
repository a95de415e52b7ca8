"""Row-level comparison of two DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_difference(
    left: DataFrame,
    right: DataFrame,
    counts: tuple[str, str] = ("left_count", "right_count"),
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, with both counts.

    The comparison is null-safe, and equal inputs produce no rows. It needs one shuffle, whereas
    ``exceptAll`` in both directions would read and shuffle each input twice.
    """
    if left.dtypes != right.dtypes:
        raise ValueError(f"cannot compare columns {left.dtypes} with {right.dtypes}")
    is_left = F.col("_is_left")
    return (
        left.withColumn("_is_left", F.lit(True))
        .union(right.withColumn("_is_left", F.lit(False)))
        .groupBy(*left.columns)
        .agg(
            F.count_if(is_left).alias(counts[0]), F.count_if(~is_left).alias(counts[1])
        )
        .where(F.col(counts[0]) != F.col(counts[1]))
    )
