"""Detect benchmark contamination in documents using a positional index of the corpus."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm.documents import (
    ROW_KEY,
    total_span_length,
    merge_spans,
    anti_join_keys,
)
from tillflow.llm.phrase_index import DOC_ADDRESS_COLUMNS, PhraseIndex, extract_terms
from tillflow.operators.layout import materialize


def extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct ``item_id`` and ``phrase`` pairs for all n-grams of ``window`` words.

    A non-empty item shorter than the window yields a single phrase.
    """
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    phrases = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.array_join(F.slice("words", start, window), " "),
    )
    return (
        benchmark.select("item_id", extract_terms("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(phrases).alias("phrase"))
        .distinct()
    )


def compute_contamination_from_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark n-grams.

    Returns ``doc_id``, the row key, ``n_words``, the matched word spans (``hit``), their total
    length (``n_hit``), the distinct matching ``item_ids``, and ``contaminated``, which is true if
    the fraction of matched words is nonzero and at least ``share``. Duplicate documents are scored
    individually, and duplicate items count once. An item with a null id still matches but is
    omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    threshold = Fraction(str(share))
    windows = extract_benchmark_windows(benchmark, window)
    matches = index.search(windows, slop)
    matched_items = (
        matches.select(*DOC_ADDRESS_COLUMNS, "phrase")
        .distinct()
        .join(windows, "phrase")
        .groupBy(*DOC_ADDRESS_COLUMNS)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hit_spans = F.coalesce("spans", F.array())
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return (
        index.texts()
        .join(merge_spans(matches, DOC_ADDRESS_COLUMNS), DOC_ADDRESS_COLUMNS, "left")
        .join(matched_items, DOC_ADDRESS_COLUMNS, "left")
        .select(
            "doc_id",
            *ROW_KEY,
            "n_words",
            hit_spans.alias("hit"),
            total_span_length(hit_spans).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn("contaminated", (n_hit > 0) & meets_threshold)
    )


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run `compute_contamination_from_index` on a temporary index. Null text is treated as empty."""
    with filesystem.scratch_folder(docs.sparkSession, "phrase-index") as index_dir:
        return materialize(
            compute_contamination_from_index(
                PhraseIndex.build(docs, index_dir), benchmark, **options
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `contamination`, preserving all input columns."""
    return anti_join_keys(
        docs, contamination(docs, benchmark, **options).where("contaminated")
    )
