"""Reassemble multiline records from the lines of delimited files in parallel.

Whether a line feed ends a record depends on the preceding quotes. Each chunk of lines therefore
computes its final quote state for both possible starting states: inside and outside a quoted
field. Only those states are propagated sequentially through the file. Each chunk is then split
independently, and records that cross chunk boundaries are merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.fields import ends_inside_quotes, split_raw_records
from tillflow.operators.joins import broadcast_if_small
from tillflow.operators.layout import materialize, evaluate_once

LINES_PER_CHUNK = 4096
_CHUNK_KEYS = ["file", "block", "chunk"]


def extract_data_records(lines: DataFrame, separator: str) -> DataFrame:
    """Return ``file`` and ``record`` for each record in a text scan, skipping each file's header.

    A record's trailing carriage return is stripped, and empty records are dropped.
    """
    chunks = materialize(_chunk_lines(lines, separator))
    quote_states = broadcast_if_small(materialize(_resolve_quote_states(chunks)))
    starts_in_quotes = F.col("inside")
    records = F.col("records")
    prefixed_text = F.when(starts_in_quotes, F.concat(F.lit('"'), "text")).otherwise(
        F.col("text")
    )
    split_chunks = chunks.join(quote_states, _CHUNK_KEYS).withColumn(
        "records", evaluate_once(split_raw_records(prefixed_text, separator))
    )
    interior_records = F.slice(records, 2, F.greatest(F.size(records) - 2, F.lit(0)))
    complete_records = split_chunks.select(
        "file", F.explode(interior_records).alias("record")
    ).union(_merge_boundary_records(split_chunks))
    record = F.regexp_replace("record", r"\r\z", "").alias("record")
    return complete_records.select("file", record).where("record != ''")


def _chunk_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Group consecutive lines into ``text`` chunks and flag whether each ends inside quotes.

    ``opens`` assumes the chunk starts outside quotes; ``stays`` assumes it starts inside.
    """
    numbered_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
    )
    chunk_id = F.expr(f"line div {LINES_PER_CHUNK}").alias("chunk")
    return (
        numbered_lines.groupBy("file", "block", chunk_id)
        .agg(text.alias("text"))
        .withColumn("opens", ends_inside_quotes(F.col("text"), separator))
        .withColumn(
            "stays", ends_inside_quotes(F.concat(F.lit('"'), "text"), separator)
        )
    )


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Flag chunks that start ``inside`` quotes. A chunk sets, toggles or preserves that state."""
    preceding_window = Window.partitionBy("file").orderBy("block", "chunk")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    toggle_parity = F.col("flipped")
    last_set_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != toggle_parity),
        ignorenulls=True,
    ).over(preceding_window)
    chunks_with_parity = chunks.withColumn(
        "flipped",
        F.count_if(opens_quote & ~stays_quoted).over(preceding_window) % 2 == 1,
    )
    return chunks_with_parity.select(
        *_CHUNK_KEYS,
        (F.coalesce(last_set_state, F.lit(False)) != toggle_parity).alias("inside"),
    )


def _merge_boundary_records(split_chunks: DataFrame) -> DataFrame:
    """Reassemble records from each chunk's first and last fragments, skipping file headers."""
    boundary_fragments = F.filter(
        "records", lambda _, index: (index == 0) | (index == F.size("records") - 1)
    )
    fragments = split_chunks.select(
        *_CHUNK_KEYS, "inside", F.posexplode(boundary_fragments).alias("at", "piece")
    )
    file_window = Window.partitionBy("file").orderBy("block", "chunk", "at")
    starts_record = F.expr("at > 0 OR NOT inside")
    # Strip the quote prepended to continuation fragments so their chunk could be split on its own.
    fragment = (
        F.when(starts_record, F.col("piece"))
        .otherwise(F.substr("piece", F.lit(2)))
        .alias("piece")
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "chunk", "at", fragment))
    )["piece"]
    return (
        fragments.withColumn("number", F.count_if(starts_record).over(file_window))
        .where("number > 1")
        .groupBy("file", "number")
        .agg(F.array_join(sorted_fragments, "\n").alias("record"))
        .drop("number")
    )
