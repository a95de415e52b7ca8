"""Subword tokenization from a ``tokenizers`` file, with a word-level cache.

Most words in a corpus are repeats, so each worker caches the token ids of the words it has seen.
This is exact for tokenizers that drop whitespace, lowercase and split letters from punctuation.
Any other tokenizer fails a probe check and falls back to encoding whole texts.
"""

import os
import string
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillflow.llm.arrays import lengths_to_offsets, ranges
from tillflow.llm.batches import ArrowColumn, pack, unpack
from tillflow.llm.word_cache import WordCache
from tillflow.llm.words import bytes_isin, dictionary_encode_words
from tillflow.llm.worker_memory import get_or_create_for_step, release_unused_memory

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 128
_SEPARATOR = "\x01"
_PUNCTUATION = b".,;:!?"
_PROBE_TEXT = f"One two,\n\nThree\t{_SEPARATOR}  4 five. six; seven: eight! nine? "


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes batches of texts as token ids, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._cache = WordCache(self.size)
        # Parsing the JSON allocates far more memory than the tokenizer retains.
        release_unused_memory()
        expected_ids, self._divider = self._ids([_PROBE_TEXT, _SEPARATOR])
        is_splittable = len(self._divider) == ID_TYPE.itemsize
        self._by_word = (
            is_splittable
            and self._encode_words(pa.array([_PROBE_TEXT]))[0].tobytes() == expected_ids
        )

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._by_word:
            return self._encode_words(texts)
        data, offsets = unpack(texts)
        decoded_texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(offsets)
        ]
        return _concat_rows(self._ids(decoded_texts))

    def _encode_words(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, codes, text_offsets = dictionary_encode_words(
            texts, lower=False
        )
        parts = _split_stems_and_punctuation(distinct_words).dictionary_encode()
        encoded_parts = self._cache.look_up(parts.dictionary, self._encode_unknown)
        ids, offsets = _take_rows(*encoded_parts, parts.indices.to_numpy())
        ids, offsets = _take_rows(ids, offsets[::2], codes)
        return ids, offsets[text_offsets]

    def _encode_unknown(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        batches = map(list, batched(texts, _WORDS_PER_CALL))
        return _concat_rows(
            [ids for batch in batches for ids in self._ids_of_words(batch)]
        )

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one text for speed, or separately if its ids cannot be split by word."""
        (joined_ids,) = self._ids([f" {_SEPARATOR} ".join(words)])
        parts = joined_ids.split(self._divider)
        if len(parts) == len(words) and not any(
            len(part) % ID_TYPE.itemsize for part in parts
        ):
            return parts
        return self._ids(words)

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per worker and step."""
    return get_or_create_for_step(tokenizer_json, lambda: Encoder(tokenizer_json))


def _split_stems_and_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into stem and punctuation, so ``Word`` and ``word,`` both look up ``word``."""
    data, offsets = unpack(words)
    data = data.copy()
    starts = offsets[:-1]
    last_indices = offsets[1:] - 1
    is_letter = np.append(
        bytes_isin(data.tobytes(), string.ascii_letters.encode()), False
    )
    data[starts[is_letter[starts] & is_letter[starts + 1]]] |= ord("a") - ord("A")
    has_punctuation = (
        bytes_isin(data[last_indices].tobytes(), _PUNCTUATION)
        & is_letter[last_indices - 1]
    )
    part_starts = np.column_stack([starts, last_indices + 1 - has_punctuation]).ravel()
    return pack(data, np.append(part_starts, len(data)))


def _take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)[row_indices]
    return values[ranges(offsets[row_indices], lengths)], lengths_to_offsets(lengths)


def _concat_rows(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(rows), ID_TYPE), lengths_to_offsets(lengths)
