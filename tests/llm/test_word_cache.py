"""Tests for the subword ID cache and chunked dictionary encoding of words."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tillflow.llm.batches import unpack
from tillflow.llm.word_cache import WordCache
from tillflow.llm.words import dictionary_encode_words


@pytest.mark.parametrize("slots", [1, 7, 2**16])
def test_returns_correct_ids_for_colliding_and_oversized_words(slots):
    edge_cases = [
        b"",
        b"\0",
        b"\1",
        b"a",
        b"a\0",
        b"a\1",
        b"x" * 8,
        b"x" * 9,
        b"y" * 23,
        b"y" * 24,
    ]
    words = pa.array([*edge_cases, *corpus.generate_prose(0, 90).encode().split()])
    cache = WordCache(255, slots)
    for seed in range(20):
        sample = words.take(
            np.random.default_rng(seed).integers(0, len(words), 5 * seed)
        )
        for actual, expected in zip(cache.look_up(sample, unpack), unpack(sample)):
            assert actual.tolist() == expected.tolist()


def test_cache_hit_skips_encoding():
    def encode(words):
        encoded.extend(words.to_pylist())
        return unpack(words)

    cache, encoded = WordCache(255), []
    for words in ([b"one", b"two"], [b"two", b"three", b"one"]):
        cache.look_up(pa.array(words), encode)
    assert encoded == [b"one", b"two", b"three"]


@pytest.mark.parametrize("lengths", [[], [0, 0], [3, 0, 60_000, 0, 30_000, 20_000, 1]])
def test_dictionary_encoding_is_consistent_across_chunks(lengths):
    texts = [
        corpus.generate_prose(seed, length).encode()
        for seed, length in enumerate(lengths)
    ]
    dictionary, codes, offsets = dictionary_encode_words(pa.array(texts, pa.binary()))
    words = b" ".join(texts).split()
    assert dictionary.take(codes).to_pylist() == words and len(dictionary) == len(
        set(words)
    )
    assert np.diff(offsets).tolist() == lengths
