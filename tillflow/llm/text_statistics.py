"""Language-agnostic, document-level text statistics for quality scoring."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm import worker_memory
from tillflow.llm.arrays import (
    offsets_to_row_indices,
    slice_by_weight,
    find_run_offsets,
)
from tillflow.llm.batches import prepare_session, unpack
from tillflow.llm.words import bytes_isin, split_words

# Each character class is reported as a fraction of the text's non-whitespace bytes.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".?",
    "comma_share": ",;:",
    "exclamation_share": "!",
    "symbol_share": "#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    *_CHARACTER_CLASSES,
)
_READ_BATCH_BYTES = 2**20


def text_statistics(docs: DataFrame) -> Column:
    """Return a struct of `STATISTICS` for ``text``. All are 0 if it is null or has no words."""
    prepare_session(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        worker_memory.begin_step("statistics")
        row_slices = slice_by_weight(
            pc.binary_length(texts).to_numpy() + 1, _READ_BATCH_BYTES
        )
        return pa.concat_arrays(
            [_compute_statistics(texts[row_slice]) for row_slice in row_slices]
        )

    return statistics(F.coalesce(docs["text"], F.lit("")))


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, text_offsets = unpack(texts)
    raw, words = data.tobytes(), split_words(texts)
    distinct_words, codes = words.encode()
    vocab_size = max(len(distinct_words), 1)
    row_indices = offsets_to_row_indices(words.bounds)

    def count_chars(chars: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(bytes_isin(raw, chars.encode())), text_offsets
            )
        )

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    word_keys = row_indices * vocab_size + codes
    is_same_text = row_indices[1:] == row_indices[:-1]
    bigram_keys = np.sort((word_keys[:-1] * vocab_size + codes[1:])[is_same_text])
    word_keys.sort()
    run_offsets = find_run_offsets(word_keys)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, word_keys[run_offsets[:-1]] // vocab_size, np.diff(run_offsets)
    )
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(unpack(words.values)[1][words.bounds])
    columns = (
        words.counts.astype(np.float64),
        n_bytes / n_words,
        words.counts / (count_chars("\n") + 1),
        count_per_text(word_keys[run_offsets[:-1]] // vocab_size) / n_words,
        top_word_counts / n_words,
        count_per_text(row_indices[1:][is_same_text & (codes[1:] == codes[:-1])])
        / n_words,
        count_per_text(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2
        )
        / n_words,
        *(
            count_chars(chars) / np.maximum(n_bytes, 1)
            for chars in _CHARACTER_CLASSES.values()
        ),
    )
    return pa.StructArray.from_arrays(columns, STATISTICS)
