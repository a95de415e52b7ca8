"""Removing every long byte string that occurs more than once, with suffix arrays.

Each string of the given length has an anchor that depends on its content alone: the stretch that
begins at its least 8-byte gram (a minimizer). Neighbouring strings mostly share their anchor and
form one piece of text. Equal strings have equal anchors, so the pieces can be sharded by anchor and
each shard searched on its own by `SuffixLevels`. Before any text is moved, pieces with a unique
anchor are set aside and identical pieces are counted as one. The pieces of a crowded anchor are
cut again, with longer anchors, until no shard can be hot.

The search counts in symbols of ``width`` bytes: the bytes of a text, or its words' fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillflow import filesystem
from tillflow.llm.arrays import ranges, find_run_offsets
from tillflow.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    pack,
    compute_shard_count,
    split_batches,
    spread,
    unpack,
)
from tillflow.llm.documents import (
    ROW_KEY,
    remove_spans,
    select_keyed_texts,
    merge_spans,
)
from tillflow.llm.suffix_levels import SuffixLevels
from tillflow.llm.words import dictionary_encode_words
from tillflow.operators.joins import null_safe_left_join
from tillflow.operators.layout import materialize

# A segment holds a document's symbols from offset ``base``. Chunk offsets are relative to it.
_SEGMENT_KEY = [*ROW_KEY, "base"]
_SEGMENT_SCHEMA = "key_id long, key_hash long, base int, text binary"
# Periodic text is run-length encoded: one row covers ``repeats`` consecutive chunks, up to ``end``.
_CHUNK_SCHEMA = (
    "key_id long, key_hash long, base int, start int, size int, repeats int, end int, "
    "anchor long, content long"
)
_SPAN_SCHEMA = "key_id long, key_hash long, start int, end int"
_GRAM_BYTES = 8
_WORD_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CHUNKING_BATCH_SYMBOLS = 2**17
_ENCODING_BATCH_BYTES = 2**21
_SORT_BATCH_BYTES = 2**24
_ANCHOR_WINDOW_DIVISOR = 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 2**21,
    most_rivals: int = 512,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document; matches
    never cross documents. Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and
    ``kept`` bytes. A span may end inside a multi-byte character. Null text is treated as empty, and
    duplicate rows count as repeats. ``shard_bytes`` and ``most_rivals`` (the maximum number of
    distinct chunks per anchor in a shard) control task size and never affect the result.

    A duplicated passage is missed if its words are short or its whitespace differs. Setting
    ``passage_words`` adds a ``passages`` column that also reports these: the maximal spans, in word
    offsets, covered by repeated sequences of that many words, separated by any ASCII whitespace.
    """
    if length < _GRAM_BYTES:
        raise ValueError(f"length must be at least {_GRAM_BYTES}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts = select_keyed_texts(docs)
    segments = texts.select(
        *ROW_KEY, F.lit(0).alias("base"), F.col("text").cast("binary")
    )
    spans = _find_repeated_spans(segments, length, 1, shard_bytes, most_rivals)
    if passage_words is None:
        return remove_spans(texts, spans)
    word_segments = map_batches(segments, _fingerprint_words, _SEGMENT_SCHEMA)
    passages = _find_repeated_spans(
        word_segments, passage_words, _WORD_BYTES, shard_bytes, most_rivals
    )
    spans = spans.join(passages.withColumnRenamed("spans", "passages"), ROW_KEY, "full")
    return remove_spans(
        texts, spans, F.coalesce("passages", F.array()).alias("passages")
    )


def _find_repeated_spans(
    segments: DataFrame, length: int, width: int, shard_bytes: int, most_rivals: int
) -> DataFrame:
    """Return each document's maximal ``spans`` covered by repeats of ``length`` symbols."""
    anchor_window = length - max(_GRAM_BYTES // width, length // 3) + 1
    span_dfs = []
    is_hot = F.col("rivals") > most_rivals
    with filesystem.scratch_folder(
        segments.sparkSession, "repeated-bytes"
    ) as scratch_dir:
        while anchor_window:
            chunks = _find_chunks_with_shared_anchors(
                segments, length, width, anchor_window, scratch_dir
            )
            variants = materialize(_count_chunk_variants(chunks), scratch_dir)
            candidates = _select_candidate_segments(
                variants, segments, width, scratch_dir
            )
            sizes = dict(
                candidates.groupBy(is_hot).agg(F.sum("size") * width).collect()
            )
            n_shards = compute_shard_count(segments, sizes.get(False, 0), shard_bytes)
            shared_spans = _find_shared_spans(
                candidates.where(~is_hot), length, width, n_shards
            )
            span_dfs += [
                materialize(shared_spans, scratch_dir),
                _find_duplicate_chunk_spans(chunks, variants),
            ]
            segments = candidates.where(is_hot).select(*_SEGMENT_KEY, "text")
            anchor_window = (
                max(1, anchor_window // _ANCHOR_WINDOW_DIVISOR)
                if sizes.get(True)
                else 0
            )
        return materialize(merge_spans(reduce(DataFrame.union, span_dfs), ROW_KEY))


def _find_chunks_with_shared_anchors(
    segments: DataFrame, length: int, width: int, reach: int, output_dir: str
) -> DataFrame:
    chunker = partial(_chunk_segments, length, width, reach)
    with filesystem.scratch_folder(segments.sparkSession, "pieces") as scratch_dir:
        chunks = materialize(map_batches(segments, chunker, _CHUNK_SCHEMA), scratch_dir)
        anchor_counts = chunks.groupBy("anchor").agg(F.sum("repeats").alias("uses"))
        shared_anchors = materialize(
            anchor_counts.where("uses > 1").select("anchor"), scratch_dir
        )
        return materialize(
            chunks.join(shared_anchors, "anchor", "left_semi"), output_dir
        )


def _count_chunk_variants(pieces: DataFrame) -> DataFrame:
    """Return each distinct chunk with its number of ``copies`` and the location of one of them."""
    location_cols = (
        F.first(name).alias(name) for name in (*_SEGMENT_KEY, "start", "size")
    )
    return pieces.groupBy("anchor", "content").agg(
        F.sum("repeats").alias("copies"), *location_cols
    )


def _find_duplicate_chunk_spans(pieces: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the spans of chunks that have an exact duplicate."""
    duplicates = pieces.join(
        variants.where("copies > 1"), ["anchor", "content"], "left_semi"
    )
    return duplicates.selectExpr(*ROW_KEY, "base + start AS start", "base + end AS end")


def _select_candidate_segments(
    variants: DataFrame, segments: DataFrame, width: int, output_dir: str
) -> DataFrame:
    """Extract variants as new segments where an anchor has several and at least one occurs only once."""
    anchors = (
        variants.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.min("copies").alias("fewest"))
        .where("rivals > 1 AND fewest = 1")
    )
    chunks_by_segment = (
        null_safe_left_join(variants, anchors, ["anchor"])
        .where("rivals IS NOT NULL")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.collect_list(F.struct("anchor", "rivals", "start", "size")).alias(
                "wanted"
            )
        )
    )
    chunks_with_text = F.transform(
        "wanted",
        lambda chunk: chunk.withField("base", F.col("base") + chunk.start).withField(
            "text", F.substring("text", chunk.start * width + 1, chunk["size"] * width)
        ),
    )
    candidates = segments.join(chunks_by_segment, _SEGMENT_KEY).select(
        *ROW_KEY, F.inline(chunks_with_text)
    )
    return materialize(candidates.distinct(), output_dir)


def _find_shared_spans(
    candidates: DataFrame, length: int, width: int, n_shards: int
) -> DataFrame:
    """Shard the candidate chunks by anchor and return the spans they share with other chunks."""
    sharded = candidates.select(
        F.pmod("anchor", n_shards).alias("shard"), *_SEGMENT_KEY, "text"
    )
    search = partial(_search_shard, length, width)
    return map_groups(
        spread(sharded, n_shards, "shard"), ["shard"], search, _SPAN_SCHEMA
    )


def _search_shard(length: int, width: int, pieces: pa.Table) -> Columns:
    data, offsets = unpack(pieces["text"], f"<u{width}")
    starts = ranges(offsets[:-1], np.diff(offsets) - length + 1)
    index = SuffixLevels(data, length)
    for batch in np.array_split(
        starts, -(-len(starts) * length * width // _SORT_BATCH_BYTES)
    ):
        index.add(batch)
    boundaries = np.flatnonzero(np.diff(index.repeated, prepend=False, append=False))
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    shift = pieces["base"].to_numpy()[rows] - offsets[rows]
    return (
        *pieces.select(ROW_KEY).take(rows).columns,
        run_starts + shift,
        run_ends - 1 + length + shift,
    )


def _fingerprint_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace each segment's text with the fingerprints of its words."""
    for batch in split_batches(batches, "text", _ENCODING_BATCH_BYTES):
        vocabulary, word_indices, row_offsets = dictionary_encode_words(
            batch["text"], lower=False
        )
        word_bytes, word_offsets = unpack(vocabulary)
        fingerprints = _compute_fingerprints(
            word_bytes, word_offsets[:-1], word_offsets[1:], seed=0
        )
        yield *batch.select(_SEGMENT_KEY).columns, pack(
            fingerprints[word_indices], row_offsets
        )


def _chunk_segments(
    length: int, width: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split segments into chunks. A substring's anchor starts within its first ``reach`` symbols."""
    for batch in split_batches(batches, "text", _CHUNKING_BATCH_SYMBOLS * width):
        symbols, offsets = unpack(batch["text"], f"<u{width}")
        for slice_start in range(0, len(symbols) - length + 1, _CHUNKING_BATCH_SYMBOLS):
            data = symbols[
                slice_start : slice_start + _CHUNKING_BATCH_SYMBOLS + length - 1
            ]
            anchors = _find_anchors(data, len(data) - length + 1, reach)
            text_boundaries = (
                np.concatenate([offsets, offsets - length + 1]) - slice_start
            )
            anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            boundaries = np.unique(
                np.concatenate([anchor_changes, text_boundaries.clip(0, len(anchors))])
            )
            rows = np.searchsorted(offsets, boundaries[:-1] + slice_start, "right") - 1
            in_bounds = boundaries[:-1] + slice_start + length <= offsets[rows + 1]
            rows = rows[in_bounds]
            starts = boundaries[:-1][in_bounds]
            ends = boundaries[1:][in_bounds] + length - 1
            content_hashes = _compute_fingerprints(data, starts, ends, seed=1)
            run_offsets = np.union1d(
                find_run_offsets(content_hashes), find_run_offsets(rows)
            )
            run_starts = run_offsets[:-1]
            rows = rows[run_offsets[:-1]]
            shift = slice_start - offsets[rows]
            anchor_starts = anchors[starts[run_starts]]
            yield (
                *batch.select(_SEGMENT_KEY).take(rows).columns,
                starts[run_starts] + shift,
                (ends - starts)[run_starts],
                np.diff(run_offsets),
                ends[run_offsets[1:] - 1] + shift,
                _compute_fingerprints(
                    data, anchor_starts, anchor_starts + length - reach + 1, seed=0
                ),
                content_hashes[run_starts],
            )


def _find_anchors(data: np.ndarray, count: int, reach: int) -> np.ndarray:
    """Return the position of the leftmost minimizer in each of ``count`` windows of ``reach`` grams."""
    grams = np.ndarray(count + reach - 1, "<u8", data, strides=(data.itemsize,))
    minimizers = (grams * _GOLDEN_RATIO) >> 32 << 32 | np.arange(
        len(grams), dtype=np.uint64
    )
    window = 1
    while window < reach:
        step = min(window, reach - window)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window = window + step
    return minimizers.astype(np.uint32)


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    raw, starts, ends = data.tobytes(), starts * data.itemsize, ends * data.itemsize
    hashes = [
        xxh3_64_intdigest(raw[a:b], seed)
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
