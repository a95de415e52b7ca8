"""Row blocks of the sparse document-shingle incidence matrix, and block multiplication."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tillflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_weight,
    ranges,
    row_sums,
    find_run_offsets,
)
from tillflow.llm.batches import ArrowColumn
from tillflow.llm.words import dictionary_encode_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Columns that contribute to more than this fraction of the output cells use dense multiplication.
_DENSE_FRACTION = 1 / 256
_DENSE_BATCH_COLUMNS = 2048
_SPARSE_BATCH_CELLS = 2**20
_SHINGLING_BATCH_WORDS = 2**16


@dataclass(frozen=True)
class Block:
    """Matrix rows in CSR layout: the sorted, distinct 64-bit shingle hashes of each document."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: ArrowColumn, shingle_size: int) -> "Block":
        """Build a block from shingles of ``shingle_size`` words.

        A shorter text produces one shingle of all its words, or none if it has no words.
        """
        vocabulary, codes, offsets = dictionary_encode_words(texts)
        hashes = map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
        hashes = np.fromiter(hashes, np.uint64)
        word_counts = np.diff(offsets)
        columns = np.empty(len(codes), np.uint64)
        sizes = np.zeros_like(word_counts)
        write_pos = 0
        for rows in slice_by_weight(word_counts + shingle_size, _SHINGLING_BATCH_WORDS):
            word_hashes = hashes[codes[offsets[rows.start] : offsets[rows.stop]]]
            batch = cls._of_words(word_hashes, word_counts[rows], shingle_size)
            columns[write_pos : write_pos + len(batch.columns)] = batch.columns
            sizes[rows], write_pos = batch.sizes, write_pos + len(batch.columns)
        return cls(columns[:write_pos], lengths_to_offsets(sizes))

    @classmethod
    def _of_words(
        cls, word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
    ) -> "Block":
        # Zero-pad each text so that a short text still produces one full shingle.
        starts = lengths_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], word_counts)] = word_hashes
        shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for offset in range(shingle_size):
            shingle_hashes ^= shingle_hashes >> 29
            shingle_hashes += padded[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _GOLDEN_RATIO
        counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        columns = shingle_hashes[ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            columns[start:end].sort()
        is_first = np.zeros(len(columns) + 1, bool)
        is_first[find_run_offsets(columns)] = is_first[offsets] = True
        return cls(
            columns[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each row."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class _Transposed:
    """An inverted index from selected columns of a block to the rows that contain them."""

    height: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def __getitem__(self, columns: np.ndarray | slice) -> "_Transposed":
        return _Transposed(
            self.height, self.rows, self.starts[columns], self.counts[columns]
        )

    def entries(self) -> np.ndarray:
        return self.rows[ranges(self.starts, self.counts)]

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.height, len(self.counts)), np.float32)
        matrix[
            self.entries(), offsets_to_row_indices(lengths_to_offsets(self.counts))
        ] = 1
        return matrix


def count_shared_shingles(left: Block, right: Block) -> np.ndarray:
    """Count the shingles that each row of ``left`` shares with each row of ``right``."""
    (left_columns, left_index), (right_columns, right_index) = _transpose(
        left
    ), _transpose(right)
    _, left_pos, right_pos = np.intersect1d(
        left_columns, right_columns, True, return_indices=True
    )
    left_index = left_index[left_pos]
    right_index = right_index[right_pos]
    product = np.zeros((left_index.height, right_index.height), np.int64)
    cell_counts = left_index.counts * right_index.counts
    is_dense = cell_counts > _DENSE_FRACTION * product.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense)
    for start in range(0, len(dense_columns), _DENSE_BATCH_COLUMNS):
        batch = dense_columns[start : start + _DENSE_BATCH_COLUMNS]
        product += (left_index[batch].dense() @ right_index[batch].dense().T).astype(
            np.int64
        )
    for batch_slice in slice_by_weight(
        cell_counts[sparse_columns], _SPARSE_BATCH_CELLS
    ):
        batch = sparse_columns[batch_slice]
        matches = right_index[np.repeat(batch, left_index.counts[batch])]
        flat_indices = (
            np.repeat(left_index[batch].entries(), matches.counts) * right_index.height
            + matches.entries()
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def _transpose(block: Block) -> tuple[np.ndarray, _Transposed]:
    order = np.argsort(block.columns)
    columns = block.columns[order]
    offsets = find_run_offsets(columns)
    rows = offsets_to_row_indices(block.bounds)[order]
    return columns[offsets[:-1]], _Transposed(
        len(block.sizes), rows, offsets[:-1], np.diff(offsets)
    )
