"""Deduplicate runs of consecutive sentences across the corpus.

Only fingerprints are shuffled to find duplicates. An aggregation reduces each fingerprint to its
first occurrence, so even a passage shared by a third of the corpus causes no task skew. The
fingerprints of a large corpus are larger than its text, so they are hash-bucketed and compared in
several passes. Equal fingerprints fall in the same pass, and each pass's shuffle files are freed
before the next begins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillflow import filesystem
from tillflow.llm.arrays import ranges, find_run_offsets
from tillflow.llm.batches import Columns, map_batches, split_batches, unpack
from tillflow.llm.documents import (
    ROW_KEY,
    remove_spans,
    select_keyed_texts,
    merge_spans,
)
from tillflow.llm.words import Words, bytes_isin, split_words
from tillflow.operators.joins import null_safe_left_join, count_by
from tillflow.operators.layout import estimated_bytes, materialize

_RUNS_SCHEMA = "key_id long, key_hash long, start int, end int, high long, low long"
_FINGERPRINT_COLUMNS = ["high", "low"]
_READ_BATCH_BYTES = 2**20
_BYTES_WORTH_A_PASS = 2**27
_MAX_PASSES = 4


@dataclass(frozen=True)
class RunLength:
    """Length limits for the runs that start or end at each sentence.

    A run spans ``sentences`` sentences, or fewer if it already has ``ample_words`` words. It is
    extended until it has ``least_words``, so a few stock phrases in a row are not a duplicate.

    That minimum applies to the repeated passage as a whole: ``sentences`` sentences with fewer
    words are also a duplicate if matching words before and after them, including partial
    sentences, bring the passage up to ``least_words``.
    """

    sentences: int = 3
    least_words: int = 25
    ample_words: int = 30


def remove_repeated_sentences(
    docs: DataFrame, run: RunLength = RunLength()
) -> DataFrame:
    """Remove the sentences covered by any occurrence of a sentence run after its first.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` with an optional
    closing quote or bracket. It is removed with its trailing whitespace. Run comparison ignores
    whitespace and ASCII case. Occurrences are ordered by ``doc_id`` (nulls last), then by offset.
    Rows with the same ID and text count as one document and get the same result; different texts
    with the same ID are ordered by their hash.

    Returns each row's ``doc_id``, ``n_bytes``, merged ``removed`` spans as UTF-8 byte offsets, and
    the remaining ``text``. Null text is treated as empty; text too short for a run is unchanged.
    """
    texts = select_keyed_texts(docs)
    with filesystem.scratch_folder(
        docs.sparkSession, "repeated-sentences"
    ) as scratch_dir:
        runs = materialize(
            map_batches(texts, partial(_hash_runs, run), _RUNS_SCHEMA), scratch_dir
        )
        num_passes = min(_MAX_PASSES, 1 + estimated_bytes(runs) // _BYTES_WORTH_A_PASS)
        buckets = (
            runs.where(F.pmod("high", num_passes) == bucket_id)
            for bucket_id in range(num_passes)
        )
        duplicate_spans = [
            _find_duplicate_spans(bucket, scratch_dir) for bucket in buckets
        ]
        spans = materialize(
            merge_spans(reduce(DataFrame.union, duplicate_spans), ROW_KEY)
        )
    return (
        remove_spans(texts, spans)
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )


def _find_duplicate_spans(runs: DataFrame, folder: str) -> DataFrame:
    """Return the spans covered by runs that are not the first occurrence of their fingerprint."""
    position = F.struct(*ROW_KEY, "start")
    with filesystem.scratch_folder(runs.sparkSession, "shared-runs") as scratch_dir:
        duplicate_hashes = (
            count_by(runs, ["high"], "uses").where("uses > 1").select("high")
        )
        runs = materialize(
            runs.join(materialize(duplicate_hashes, scratch_dir), "high", "left_semi"),
            scratch_dir,
        )
        first_occurrences = runs.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min(position).alias("first")
        )
        duplicates = null_safe_left_join(
            runs, first_occurrences, _FINGERPRINT_COLUMNS
        ).where(position != F.col("first"))
        return materialize(merge_spans(duplicates, ROW_KEY), folder).select(
            *ROW_KEY, F.inline("spans")
        )


def _hash_runs(run: RunLength, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", _READ_BATCH_BYTES):
        text_bytes, text_bounds = unpack(batch["text"])
        words = split_words(batch["text"])
        sentence_bounds = _sentence_bounds(text_bytes, words)
        starts, ends = _passage_bounds(sentence_bounds, run)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        within_text = ends <= words.bounds[rows + 1]
        rows = rows[within_text]
        starts = starts[within_text]
        ends = ends[within_text]

        word_bytes, word_bounds = unpack(words.values)
        word_bytes = word_bytes.tobytes()
        byte_ranges = zip(word_bounds[starts].tolist(), word_bounds[ends].tolist())
        digests = b"".join(
            [xxh3_128_digest(word_bytes[start:end]) for start, end in byte_ranges]
        )
        # The entire passage must match, but only its complete sentences are removed.
        starts = sentence_bounds[np.searchsorted(sentence_bounds, starts)]
        ends = sentence_bounds[np.searchsorted(sentence_bounds, ends, "right") - 1]
        byte_ends = np.minimum(
            np.append(words.starts, len(text_bytes))[ends], text_bounds[rows + 1]
        )
        yield (
            *batch.select(ROW_KEY).take(rows).columns,
            words.starts[starts] - text_bounds[rows],
            byte_ends - text_bounds[rows],
            *np.frombuffer(digests, np.int64).reshape(-1, 2).T,
        )


def _sentence_bounds(text_bytes: np.ndarray, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_offsets = words.ends - 1
    last_offsets -= bytes_isin(text_bytes[last_offsets].tobytes(), b"\"')]") & (
        last_offsets > words.starts
    )
    is_sentence_start = np.zeros(len(last_offsets) + 1, bool)
    is_sentence_start[1:] = bytes_isin(text_bytes[last_offsets].tobytes(), b".!?")
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(text_bytes == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    return np.flatnonzero(is_sentence_start)


def _passage_bounds(
    bounds: np.ndarray, run: RunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each distinct passage to compare."""
    candidate_bounds = (
        _forward_run_bounds(bounds, run),
        _backward_run_bounds(bounds, run),
        _short_run_window_bounds(bounds, run),
    )
    base = bounds[-1] + run.least_words + 1
    encoded_bounds = np.sort(
        np.concatenate([starts * base + ends for starts, ends in candidate_bounds])
    )
    return np.divmod(encoded_bounds[find_run_offsets(encoded_bounds)[:-1]], base)


def _forward_run_bounds(
    bounds: np.ndarray, run: RunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open word range of the run from each sentence, ignoring text boundaries."""
    starts = bounds[:-1]
    end_indices = np.arange(len(starts)) + run.sentences
    end_indices = np.minimum(
        end_indices, np.searchsorted(bounds, starts + run.ample_words)
    )
    end_indices = np.maximum(
        end_indices, np.searchsorted(bounds, starts + run.least_words)
    )
    is_complete = end_indices < len(bounds)
    return starts[is_complete], bounds[end_indices[is_complete]]


def _backward_run_bounds(
    bounds: np.ndarray, run: RunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_forward_run_bounds`, but for runs ending at each sentence, to cover passage ends."""
    mirrored_ends, mirrored_starts = _forward_run_bounds(bounds[-1] - bounds[::-1], run)
    return bounds[-1] - mirrored_starts, bounds[-1] - mirrored_ends


def _short_run_window_bounds(
    bounds: np.ndarray, run: RunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return every window of ``least_words`` words containing ``sentences`` complete sentences.

    At most one window starts at each word.
    """
    run_ends = bounds[run.sentences :]
    run_starts = bounds[: len(run_ends)]
    after_previous_start = np.append(0, bounds + 1)[: len(run_ends)]
    min_starts = np.maximum(run_ends - run.least_words, after_previous_start)
    window_starts = ranges(min_starts, np.maximum(run_starts - min_starts + 1, 0))
    return window_starts, window_starts + run.least_words
