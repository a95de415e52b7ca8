"""A fixed-size cache of subword ids by word, with no per-entry Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import lengths_to_offsets, ranges
from tillflow.llm.batches import unpack

type Ids = tuple[np.ndarray, np.ndarray]

_KEY_BYTES = 24
_MAX_IDS_PER_WORD = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Words are compared in full, so a hit is exact. A word with too many bytes or ids for a slot is
    re-encoded on every lookup.
    """

    def __init__(self, vocabulary_size: int, n_slots: int = 2**20) -> None:
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (n_slots, _MAX_IDS_PER_WORD), np.min_scalar_type(vocabulary_size)
        )
        self._counts = np.zeros(n_slots, np.uint8)

    def look_up(self, words: pa.Array, encode: Callable[[pa.Array], Ids]) -> Ids:
        """Return concatenated token ids and per-word offsets, calling ``encode`` on cache misses."""
        keys, key_fits = _keys(words)
        slots = self._slots(keys)
        is_hit = key_fits & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        new_ids, new_offsets = encode(words.take(misses))

        counts = self._counts[slots].astype(np.int64)
        counts[misses] = np.diff(new_offsets)
        offsets = lengths_to_offsets(counts)
        cached_ids = self._ids.ravel()
        ids = np.empty(offsets[-1], new_ids.dtype)
        ids[ranges(offsets[hits], counts[hits])] = cached_ids[self._cells(slots[hits])]
        ids[ranges(offsets[misses], counts[misses])] = new_ids

        to_cache = misses[key_fits[misses] & (counts[misses] <= _MAX_IDS_PER_WORD)]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        self._keys[slots[to_cache]], self._counts[slots[to_cache]] = (
            keys[to_cache],
            counts[to_cache],
        )
        cached_ids[self._cells(slots[to_cache])] = ids[
            ranges(offsets[to_cache], counts[to_cache])
        ]
        return ids, offsets

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ hashes >> 29 ^ part) * _GOLDEN_RATIO
        return ((hashes >> 32) * np.uint64(len(self._keys)) >> 32).astype(np.int64)

    def _cells(self, slots: np.ndarray) -> np.ndarray:
        return ranges(slots * _MAX_IDS_PER_WORD, self._counts[slots].astype(np.int64))


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return cache keys (word bytes, a 0x01 terminator, zero padding) and a mask of words that fit."""
    data, offsets = unpack(words)
    key_fits = np.diff(offsets) < _KEY_BYTES
    lengths = np.diff(offsets) * key_fits
    starts = np.arange(len(words)) * _KEY_BYTES
    keys = np.zeros(len(words) * _KEY_BYTES, np.uint8)
    keys[ranges(starts, lengths)] = data[ranges(offsets[:-1], lengths)]
    keys[starts + lengths] = 1
    return keys.view(np.uint64).reshape(-1, _KEY_BYTES // 8), key_fits
