"""Vectorized word splitting for batches of texts, without a Python object per word.

Separators are ASCII, so the UTF-8 bytes can be split without decoding.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import lengths_to_offsets, slice_by_weight
from tillflow.llm.batches import ArrowColumn, pack, unpack

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()
_SPLIT_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in their original order."""

    values: pa.Array
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray
    bounds: np.ndarray  # per-text offsets into values

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def split_words(
    texts: ArrowColumn, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts into maximal runs of non-separator bytes, ASCII-lowercased by default."""
    data, text_offsets = unpack(texts)
    raw = data.tobytes()
    is_separator = bytes_isin(raw, separators)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] != is_separator[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] > is_separator)
    ends = np.flatnonzero(is_boundary[1:] > is_separator) + 1
    word_bytes = np.frombuffer(
        raw.translate(_LOWERCASE_TABLE if lower else None, separators), np.uint8
    )
    values = pack(word_bytes, lengths_to_offsets(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, text_offsets))


def dictionary_encode_words(
    texts: ArrowColumn, separators: bytes = WHITE_SPACE, lower: bool = True
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's dictionary index and the per-text offsets.

    Splitting needs many times the memory of its input, so texts are split in small batches.
    """
    values = [pa.array([], pa.binary())]
    counts = np.zeros(len(texts), np.int64)
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy(), _SPLIT_BATCH_BYTES
    ):
        words = split_words(texts[row_slice], separators, lower)
        values.append(words.values.cast(pa.binary()))
        counts[row_slice] = words.counts
    encoded = pa.chunked_array(values).dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)


def bytes_isin(raw: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``raw`` that are in ``byte_set``."""
    return np.frombuffer(
        raw.translate(bytes(code in byte_set for code in range(256))), bool
    )
