"""A positional inverted index, with exact phrase and proximity search.

Each partition is indexed locally in segments of a few megabytes, without a shuffle. A postings row
holds the positions of one term in one segment, so even the most frequent term causes no oversized
rows or task skew. A phrase is searched only in the segments that contain its rarest term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm.arrays import lengths_to_offsets, slice_by_weight, ranges, row_sums
from tillflow.llm.batches import (
    Columns,
    flatten,
    map_batches,
    map_cogroups,
    to_list_array,
    pack,
    split_batches,
    unpack,
)
from tillflow.llm.documents import ROW_KEY, select_keyed_texts
from tillflow.llm.words import NOT_ALPHANUMERIC, dictionary_encode_words
from tillflow.operators.joins import null_safe_left_join, broadcast_if_small
from tillflow.operators.layout import materialize

# An indexed row is identified by its segment and its position within that segment.
DOC_ADDRESS_COLUMNS = ["segment", "slot"]

_POSTINGS_SCHEMA = (
    "segment long, term binary, count int, gaps binary, "
    "texts array<struct<doc_id: long, key_id: long, key_hash: long, n_words: long>>"
)
_MATCH_SCHEMA = "segment long, slot int, doc_id long, phrase string, start int, end int"
# The empty term is a sentinel: its row stores the start offsets and metadata of a segment's texts.
_TEXT_STARTS_TERM = b""
_MAX_CANDIDATES_PER_BATCH = 2**19


def extract_terms(text: Column | str) -> Column:
    """Lowercase A-Z and tokenize into index terms: runs of a-z, digits and non-ASCII characters."""
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings for every term in a corpus, built once and reused across searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 * 2**20
    ) -> "PhraseIndex":
        """Index the ``text`` column into a new directory. Null text is treated as empty."""
        index_segments = partial(_index_segments, segment_bytes)
        map_batches(
            select_keyed_texts(docs), index_segments, _POSTINGS_SCHEMA
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def texts(self) -> DataFrame:
        """Return the segment, slot, ``doc_id``, row key and ``n_words`` of every indexed row."""
        exploded = self._text_starts().select(
            "segment", F.posexplode("texts").alias("slot", "text")
        )
        return exploded.select(*DOC_ADDRESS_COLUMNS, "text.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each distinct ``phrase``, as word offsets ``start`` and ``end``.

        The terms must appear in order within one text, with at most ``slop`` intervening words in
        total. Only the shortest match is returned for each start position. A phrase that is null
        or has no terms matches nothing.
        """
        with filesystem.scratch_folder(phrases.sparkSession, "phrases") as scratch_dir:
            distinct_phrases = phrases.select("phrase").distinct()
            phrase_terms = distinct_phrases.select(
                "phrase", F.posexplode(extract_terms("phrase")).alias("at", "term")
            )
            phrase_terms = materialize(
                phrase_terms.withColumn("term", F.col("term").cast("binary")),
                scratch_dir,
            )
            query_terms = broadcast_if_small(
                materialize(phrase_terms.select("term").distinct(), scratch_dir)
            )
            posting_lists = self.postings.join(query_terms, "term", "left_semi")
            term_counts = materialize(
                posting_lists.select("term", "segment", "count"), scratch_dir
            )
            probes = _order_terms_by_rarity(phrase_terms, term_counts).join(
                term_counts.drop("count"), "term"
            )
            posting_lists = posting_lists.unionByName(self._text_starts())
            match_segment = partial(_match_segment, slop)
            return materialize(
                map_cogroups(
                    probes, posting_lists, ["segment"], match_segment, _MATCH_SCHEMA
                )
            )

    def _text_starts(self) -> DataFrame:
        return self.postings.where(F.col("term") == _TEXT_STARTS_TERM)


def _order_terms_by_rarity(
    phrase_terms: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Return each phrase with its ``terms``, their ``order`` by rarity, and the rarest ``term``."""
    frequencies = term_counts.groupBy("term").agg(F.sum("count").alias("frequency"))
    by_rarity = F.sort_array(F.collect_list(F.struct("frequency", "at", "term")))
    return (
        null_safe_left_join(phrase_terms, frequencies, ["term"])
        .groupBy("phrase")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "term")))["term"].alias("terms"),
            by_rarity["at"].alias("order"),
            by_rarity[0]["term"].alias("term"),
        )
    )


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        split_batches(batches, "text", segment_bytes), first_segment_id
    ):
        yield from _index_segment(segment_id, batch)


def _index_segment(segment_id: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    terms, term_ids, bounds = dictionary_encode_words(batch["text"], NOT_ALPHANUMERIC)
    texts = batch.select(["doc_id", *ROW_KEY]).append_column(
        "n_words", pa.array(np.diff(bounds))
    )
    single_row_bounds = np.array([0, len(batch)])
    gaps = _delta_encode(bounds[:-1], single_row_bounds)
    metadata = to_list_array(texts.to_struct_array(), single_row_bounds)
    yield [segment_id], [_TEXT_STARTS_TERM], [len(batch)], gaps, metadata

    counts = np.bincount(term_ids)
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    gaps = _delta_encode(positions, lengths_to_offsets(counts))
    null_metadata = pa.nulls(len(terms), metadata.type)
    yield np.full(len(terms), segment_id), terms, counts, gaps, null_metadata


def _delta_encode(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode lists of ascending positions so that they compress well."""
    gaps = np.diff(positions, prepend=0)
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    return pack(gaps.astype("<i4"), bounds)


class _SegmentSearch:
    """Matches phrases against one segment's posting lists. Phrase IDs are probe row indices."""

    def __init__(self, probes: pa.Table, lists: pa.Table, slop: int) -> None:
        gaps, self._list_bounds = unpack(lists["gaps"], "<i4")
        prefix_sums = lengths_to_offsets(gaps)
        shifts = (np.arange(len(lists)) << 32) - prefix_sums[self._list_bounds[:-1]]
        # Pack all posting lists into one sorted (list index, position) array with an end sentinel.
        entries = prefix_sums[1:] + np.repeat(shifts, np.diff(self._list_bounds))
        self._entries = np.append(entries, len(lists) << 32)
        terms, bounds = flatten(probes["terms"])
        self._lists = (
            pc.index_in(terms, lists["term"]).fill_null(-1).to_numpy().astype(np.int64)
        )
        self._order = flatten(probes["order"])[0].to_numpy()
        self._first = bounds[:-1]
        self._length = np.diff(bounds)
        self._complete = np.flatnonzero(row_sums(self._lists < 0, bounds) == 0)
        self._slop = slop

    def positions(self, lists: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        starts = self._list_bounds[lists]
        ends = self._list_bounds[lists + 1]
        return self._entries[ranges(starts, ends - starts)] & 0xFFFFFFFF

    def matches(self) -> np.ndarray:
        """Return all matches as three array rows: phrase ID, first position and last position."""
        first_term_indices = self._first[self._complete]
        offsets = self._order[first_term_indices]
        rarest_lists = self._lists[first_term_indices + offsets]
        counts = np.diff(self._list_bounds)[rarest_lists]
        match_batches = [np.zeros((3, 0), np.int64)]
        for batch_slice in slice_by_weight(
            counts * (self._slop + 1), _MAX_CANDIDATES_PER_BATCH
        ):
            phrase_ids = np.repeat(self._complete[batch_slice], counts[batch_slice])
            starts = self.positions(rarest_lists[batch_slice]) - np.repeat(
                offsets[batch_slice], counts[batch_slice]
            )
            match_batches.append(self._completed(*self._intersect(phrase_ids, starts)))
        return np.hstack(match_batches)

    def _intersect(
        self, phrase_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep candidates with each term, rarest first, within slop of its expected position."""
        for rank in range(1, self._length[phrase_ids].max()):
            max_rank = self._length[phrase_ids] - 1
            offsets = self._order[self._first[phrase_ids] + np.minimum(rank, max_rank)]
            expected = starts + offsets
            within_slop = (
                self._next(phrase_ids, offsets, expected - self._slop)
                <= expected + self._slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        return phrase_ids, starts

    def _completed(self, phrase_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Match each phrase's terms in order from every start position that the slop allows."""
        if not self._slop:
            return np.array([phrase_ids, starts, starts + self._length[phrase_ids] - 1])
        candidate_starts = (starts[:, None] - np.arange(self._slop + 1)).ravel()
        phrase_ids, starts = np.unique(
            [np.repeat(phrase_ids, self._slop + 1), candidate_starts], axis=1
        )
        matches = np.array([phrase_ids, starts, starts])[
            :, self._next(phrase_ids, 0, starts) == starts
        ]
        for offset in range(1, self._length[phrase_ids].max(initial=0)):
            has_more_terms = self._length[matches[0]] > offset
            matches[2, has_more_terms] = self._next(
                matches[0, has_more_terms], offset, matches[2, has_more_terms] + 1
            )
            matches = matches[
                :, matches[2] - matches[1] < self._length[matches[0]] + self._slop
            ]
        return matches

    def _next(
        self,
        phrase_ids: np.ndarray,
        offsets: np.ndarray | int,
        min_positions: np.ndarray,
    ) -> np.ndarray:
        """Find each term's first position >= ``min_positions``, or one past all texts if none."""
        base = self._lists[self._first[phrase_ids] + offsets] << 32
        return (
            self._entries[np.searchsorted(self._entries, base + min_positions)] - base
        )


def _match_segment(slop: int, probes: pa.Table, lists: pa.Table) -> Columns:
    search = _SegmentSearch(probes, lists, slop)
    phrase_ids, first_positions, last_positions = search.matches()
    metadata_row = pc.index(lists["term"], _TEXT_STARTS_TERM).as_py()
    text_starts = search.positions(np.array([metadata_row]))
    slots = np.searchsorted(text_starts, last_positions, "right") - 1
    within_text = first_positions >= text_starts[slots]
    slots = slots[within_text]
    return (
        pa.repeat(probes["segment"][0], len(slots)),
        slots,
        lists["texts"][metadata_row].values.field("doc_id").take(slots),
        probes["phrase"].take(phrase_ids[within_text]),
        first_positions[within_text] - text_starts[slots],
        last_positions[within_text] + 1 - text_starts[slots],
    )
