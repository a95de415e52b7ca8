"""Approximate frequent words (heavy hitters) in a single pass with bounded memory."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_words(
    df: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Return each ``word`` whose share of ``total_words`` is at least ``support``.

    Words are non-empty tokens delimited by spaces and line feeds. ``count_estimate`` never
    overcounts, and undercounts by at most ``error`` times the total, so words with a share as low
    as ``support - error`` may also be returned.

    Each task builds a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries"
    (2012). A task shuffles at most ``1 / error`` rows, whereas an exact count would shuffle its
    entire vocabulary.
    """
    if not 0 < error <= support:
        raise ValueError("error must be positive and no greater than support")
    max_counters = math.ceil(1 / error)

    def summarize_partition(batches):
        schema = pa.schema([("word", pa.string()), ("uses", pa.int64())])
        summary, total = schema.empty_table(), 0
        for batch in batches:
            tokens = pc.split_pattern(
                pc.replace_substring(batch.column(0), "\n", " "), " "
            )
            counts = pa.table(
                pc.list_flatten(tokens).value_counts().flatten(), schema=schema
            )
            counts = counts.filter(pc.field("word") != "")
            total += pc.sum(counts["uses"], min_count=0).as_py()
            merged = pa.concat_tables([summary, counts]).group_by(
                "word", use_threads=False
            )
            merged = merged.aggregate([("uses", "sum")])
            freqs = merged["uses_sum"].to_numpy()
            if len(freqs) > max_counters:
                freqs = (
                    freqs - np.partition(freqs, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table([merged["word"], freqs], schema=schema).filter(
                pc.field("uses") > 0
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [total]], schema=schema)

    # The row with a null word holds the exact total. Separate it from the word counts after the
    # aggregation so both share one scan of the input; plain filters would be pushed down below it.
    summaries = df.select(column).mapInArrow(
        summarize_partition, "word string, uses bigint"
    )
    estimates = summaries.groupBy("word").agg(F.sum("uses").alias("count_estimate"))
    is_word = F.col("word").isNotNull()
    count = F.col("count_estimate")
    total = estimates.agg(F.sum(F.when(~is_word, count))).scalar()
    is_frequent = F.when(is_word, count) >= (support - error) * F.col("total_words")
    return estimates.withColumn("total_words", total).where(is_frequent)
