"""Helpers for keying documents, filtering them by key and removing text spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import broadcast_if_small
from tillflow.operators.layout import materialize, repartition_small_scan

# Non-null composite key, equal only for rows with the same id and text. Sorts by id, nulls last.
ROW_KEY = ["key_id", "key_hash"]
_NULL_ID_SENTINEL = 2**63 - 1


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the row key and ``text``, replacing null text with an empty string."""
    docs = repartition_small_scan(docs.select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), *_row_key(docs), text)


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``keys``, preserving all columns."""
    return _filter_by_keys(docs, keys, "left_anti")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is in ``keys``, preserving all columns."""
    return _filter_by_keys(docs, keys, "left_semi")


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a ``spans`` array per document.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    return (
        spans.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("end")).alias("ends"),
        )
        .select(*keys, merged.alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(texts: DataFrame, spans: DataFrame, *extra_cols: Column) -> DataFrame:
    """Remove merged byte ``spans`` from keyed texts.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes of each row,
    followed by ``extra_cols``, which may reference other columns of ``spans``.
    """
    data, removed = F.col("data"), F.col("removed")
    kept_segments = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return (
        texts.select("doc_id", *ROW_KEY, F.col("text").cast("binary").alias("data"))
        .join(spans, ROW_KEY, "left")
        .withColumn("removed", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length(data).cast("long").alias("n_bytes"),
            removed,
            F.array_join(kept_segments, "").cast("binary").alias("kept"),
            *extra_cols,
        )
    )


def _row_key(docs: DataFrame) -> list[Column]:
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "key_id"
        ),
        F.xxhash64(docs["text"], docs["doc_id"].isNull()).alias("key_hash"),
    ]


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(materialize(keys.select(*ROW_KEY).distinct()))
    return docs.join(
        keys,
        [key_col == keys[name] for key_col, name in zip(_row_key(docs), ROW_KEY)],
        how,
    )
