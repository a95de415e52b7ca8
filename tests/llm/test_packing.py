"""Tests for tokenization, genetic bin packing and sequence assembly."""

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import assert_rows, collect_rows
from tillflow.llm import queries, worker_memory
from tillflow.llm.bin_evolution import Island
from tillflow.llm.packing import (
    EvolutionConfig,
    tokenize_and_chunk,
    pack_chunks,
    assemble_sequences,
)
from tillflow.llm.subwords import Encoder, default_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x00\x01\x1c\x85\xa0'sJΣİ1.!😀",
    "e\u0301",
    "\u030c",
    "<|endoftext|>",
    "word",
]


def expected_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    chunks_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        chunks_by_sequence[sequence_id].append((offset, length))
    totals = []
    for offsets, lengths in (zip(*chunks) for chunks in chunks_by_sequence.values()):
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        totals.append(total)
    return totals


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, derandomize=True, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected

    check_encoding()


def test_worker_cache_is_scoped_to_one_step(monkeypatch):
    def get_cache(step):
        worker_memory.begin_step(step)
        return worker_memory.get_or_create_for_step("words", object)

    monkeypatch.setattr(worker_memory, "_caches_by_step", {})
    first, second, other, recreated = map(
        get_cache, ["encode", "encode", "join", "encode"]
    )
    assert first is second and first is not other and first is not recreated


def test_genetic_algorithm_beats_best_fit_on_triplet_instance():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 60)
    second = rng.integers(250, 260, 60)
    sizes = np.concatenate([first, second, 1000 - first - second])
    island = Island(sizes, 1000, [0])
    initial_population = island.founders(6)
    best = island.evolve(initial_population, 6, 400)[0]
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert best.max() < initial_population[0].max()
    assert best.min() == 0 and 0 < np.bincount(best, sizes).min()
    assert np.bincount(best, sizes).max() <= 1000


def test_sequences_contain_every_chunk_of_edge_case_documents(spark):
    docs = [*corpus.make_edge_case_documents(), (50, "a " * 127), (51, "a " * 128)]
    chunks_df = tokenize_and_chunk(
        corpus.documents(spark, docs), default_tokenizer(), capacity=128
    )
    packed_df = pack_chunks(
        chunks_df, 128, EvolutionConfig(shard_pieces=12, children=5)
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_chunks(docs, 128))
    assert max(sequence_lengths(packed_df)) == 128
    sequences = dict(collect_rows(assemble_sequences(packed_df)["sequence_id", "ids"]))
    for sequence_id, offset, ids in collect_rows(
        packed_df["sequence_id", "offset", "ids"]
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = spark.createDataFrame(corpus.table([(5,)] * 4, length=pa.int64()))
    packed_df = pack_chunks(chunks_df, 10, EvolutionConfig(epochs=1))
    assert packed_df.columns == chunks_df.columns and sequence_lengths(packed_df) == [
        10,
        10,
    ]
    with pytest.raises(ValueError, match="4 pieces"):
        pack_chunks(chunks_df, 4)


def test_report_sequence_count_is_near_optimal(spark, small_corpus, empty_corpus):
    docs = corpus.stored_rows(small_corpus, "documents", "doc_id", "text")
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks(docs, 4096)
    ]
    result_df = queries.packed_sequences(spark, small_corpus)
    assert_rows(result_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(result_df)
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2
    assert queries.packed_sequences(spark, empty_corpus).isEmpty()
