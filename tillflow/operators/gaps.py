"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Adjacent ranges are compared within blocks of 2**22 values, then 2**43, then across all values.
_BLOCK_BITS = (22, 43, None)


def find_gaps(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the missing values per key as half-open ranges ``[gap_from, gap_until)``.

    A single window per key would sort the whole sequence in one task. Instead, gaps are found
    within each block of values, and only the block's minimum and maximum are passed to the next
    level for comparison with adjacent blocks. No window partition exceeds 2**21 rows.
    """
    ranges = _find_consecutive_runs(df, keys, F.col(value_col).cast("bigint"))
    gaps = None
    for bits in _BLOCK_BITS:
        block = [*keys, F.shiftright("low", bits)] if bits else list(keys)
        next_low = F.lead("low").over(Window.partitionBy(*block).orderBy("low"))
        block_gaps = (
            ranges.withColumn("gap_until", next_low)
            .where(F.col("gap_until") - 1 > F.col("high"))
            .select(*keys, (F.col("high") + 1).alias("gap_from"), "gap_until")
        )
        gaps = block_gaps if gaps is None else gaps.union(block_gaps)
        ranges = ranges.groupBy(*block).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return gaps


def _find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Collapse consecutive values into runs from ``low`` to ``high``, inclusive.

    Each block of 64 values is packed into a single bitmask before the shuffle.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    masks = (
        df.where(value.isNotNull())
        .groupBy(*keys, value.bitwiseAND(-64).alias("base"))
        .agg(F.bit_or(bit).alias("mask"))
    )
    mask = F.col("mask")
    starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    ends = mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1)))
    return masks.withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.bit_count(starts)))
    ).select(
        *keys,
        (F.col("base") + _nth_set_bit(starts, F.col("run"))).alias("low"),
        (F.col("base") + _nth_set_bit(ends, F.col("run"))).alias("high"),
    )


def _nth_set_bit(mask: Column, n: Column) -> Column:
    """Return the zero-based position of the n-th lowest set bit by counting the bits below it."""
    return F.length(
        F.call_function("substring_index", F.reverse(F.bin(mask)), F.lit("1"), n)
    )
