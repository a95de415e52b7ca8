"""A unigram model with add-one (Laplace) smoothing, as a baseline for language models.

Token counts cover the whole corpus and stay in a table. A bounded number of the most frequent words
is sent to every task. Only the remaining words are joined, which avoids skew from hot join keys.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm.arrays import lengths_to_offsets, row_sums
from tillflow.llm.batches import Columns, map_batches, to_list_array, split_batches
from tillflow.llm.documents import ROW_KEY, select_keyed_texts
from tillflow.llm.words import split_words
from tillflow.operators.layout import materialize

_END_TOKEN = b""
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, key_id long, key_hash long, "
    "n_tokens long, n_known long, log_counts double, rare array<binary>"
)
_MAX_COMMON_WORD_LENGTH = 32
_READ_BATCH_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` per ``token``: ASCII-lowercased words and an empty end token per text."""
    counts = map_batches(
        select_keyed_texts(docs).select("text"),
        _count_batch_tokens,
        "token binary, count long",
    )
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def unigram_scores(
    docs: DataFrame, training_docs: DataFrame, max_common_words: int = 2**18
) -> DataFrame:
    """Score each row of ``docs`` using the token counts of ``training_docs``.

    Returns ``doc_id``, the row key, ``n_tokens``, ``n_known``, ``train_tokens`` (N) and
    ``base_score``: the sum of log10((count + 1) / (N + V + 1)) over the row's tokens, where V is the
    vocabulary size. A null text is treated as empty and has only the end token. Duplicate rows count
    separately. Without training rows every score is 0. ``max_common_words`` does not affect results.
    """
    spark = docs.sparkSession
    with filesystem.scratch_folder(spark, "unigrams") as scratch_dir:
        counts = materialize(count_tokens(training_docs), scratch_dir)
        total_tokens, vocab_size, common = _summarize_counts(counts, max_common_words)
        partial_scores = map_batches(
            select_keyed_texts(docs),
            partial(_score_common_tokens, common),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id()),
            scratch_dir,
        )
        rare_scores = (
            partial_scores.select("row", F.explode("rare").alias("token"))
            .join(counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
        log_totals = F.col("n_tokens") * float(np.log10(total_tokens + vocab_size + 1))
        return materialize(
            partial_scores.join(rare_scores, "row", "left").select(
                "doc_id",
                *ROW_KEY,
                "n_tokens",
                (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                F.lit(total_tokens).cast("long").alias("train_tokens"),
                (log_counts - log_totals).alias("base_score"),
            )
        )


def _summarize_counts(
    counts: DataFrame, max_common_words: int
) -> tuple[int, int, pa.Table]:
    """Return the token total, vocabulary size and up to ``max_common_words`` most common tokens."""
    frequency_bucket = F.floor(4 * F.log2("count"))
    histogram = (
        counts.groupBy(frequency_bucket).agg(F.count("*"), F.sum("count")).collect()
    )
    total_tokens = 0
    vocab_size = 0
    common_buckets = []
    for bucket, n_distinct, n_tokens in sorted(histogram, reverse=True):
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        if vocab_size <= max_common_words:
            common_buckets.append(bucket)
    common = counts.where(
        frequency_bucket.isin(common_buckets)
        & (F.length("token") <= _MAX_COMMON_WORD_LENGTH)
    )
    return total_tokens, vocab_size, common.toArrow().combine_chunks()


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _READ_BATCH_BYTES):
        yield pc.value_counts(split_words(batch["text"]).values).flatten()
        yield [_END_TOKEN], [len(batch)]


def _score_common_tokens(
    common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _READ_BATCH_BYTES):
        words = split_words(batch["text"])
        distinct_tokens, codes = words.encode()
        codes = np.insert(codes, words.bounds[1:], len(distinct_tokens))
        distinct_tokens = pa.concat_arrays(
            [distinct_tokens.cast(pa.binary()), pa.array([_END_TOKEN])]
        )
        offsets = lengths_to_offsets(words.counts + 1)
        common_indices = pc.index_in(distinct_tokens, common["token"])
        counts = common["count"].take(common_indices).fill_null(0).to_numpy()
        is_rare = (counts == 0)[codes]
        n_rare = row_sums(is_rare, offsets)
        yield (
            *batch.select(["doc_id", *ROW_KEY]).columns,
            words.counts + 1,
            words.counts + 1 - n_rare,
            row_sums(np.log10(counts + 1)[codes], offsets),
            to_list_array(
                distinct_tokens.take(codes[is_rare]), lengths_to_offsets(n_rare)
            ),
        )
