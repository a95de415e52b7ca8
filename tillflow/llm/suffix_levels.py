"""An incremental index of suffix arrays, using the logarithmic method (Bentley and Saxe, 1980)."""

from typing import NamedTuple

import numpy as np

_HEAD_BYTES = 16
_COMPARE_BATCH_BYTES = 2**21


class _SuffixArray(NamedTuple):
    starts: np.ndarray  # start positions, in sorted suffix order
    heads: np.ndarray  # leading bytes of each suffix, which resolve most comparisons


class SuffixLevels:
    """Finds the suffixes of an array that share their first ``depth`` elements with another suffix.

    Level ``n`` holds the distinct suffixes of ``2**n`` batches. A new batch is sorted and scanned
    against every level. Levels of equal size then merge, like the carries of a binary counter, so
    a suffix takes part in a logarithmic number of merges.
    """

    def __init__(self, data: np.ndarray, depth: int) -> None:
        count = len(data) - depth + 1
        suffix_bytes = depth * data.itemsize
        strides = (data.itemsize,)
        self._suffixes = np.ndarray(count, f"S{suffix_bytes}", data, strides=strides)
        self._heads = np.ndarray(
            count, f"S{min(suffix_bytes, _HEAD_BYTES)}", data, strides=strides
        )
        self._compared_at_once = max(1, _COMPARE_BATCH_BYTES // suffix_bytes)
        self.levels: dict[int, _SuffixArray] = {}
        self.repeated = np.zeros(count, bool)

    def add(self, starts: np.ndarray) -> None:
        """Index a batch of suffixes and mark both sides of each match as ``repeated``."""
        batch = self._sort(starts)
        for level in self.levels.values():
            positions, is_match = self._merge_scan(level, batch)
            self.repeated[batch.starts[is_match]] = self.repeated[
                level.starts[positions[is_match]]
            ] = True
            batch = _SuffixArray(batch.starts[~is_match], batch.heads[~is_match])
        level_index = 0
        while level := self.levels.pop(level_index, None):
            positions, _ = self._merge_scan(level, batch)
            batch = _SuffixArray(
                *(np.insert(old, positions, new) for old, new in zip(level, batch))
            )
            level_index += 1
        self.levels[level_index] = batch

    def _sort(self, starts: np.ndarray) -> _SuffixArray:
        starts = starts[np.argsort(self._suffixes[starts], kind="stable")]
        heads = self._heads[starts]
        candidates = np.flatnonzero(heads[1:] == heads[:-1])
        duplicates = candidates[
            self._suffixes[starts[candidates]] == self._suffixes[starts[candidates + 1]]
        ]
        self.repeated[starts[duplicates]] = self.repeated[starts[duplicates + 1]] = True
        return _SuffixArray(np.delete(starts, duplicates), np.delete(heads, duplicates))

    def _merge_scan(
        self, level: _SuffixArray, batch: _SuffixArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each new suffix's insertion point in a level, and whether it is already there."""
        low = np.searchsorted(level.heads, batch.heads)
        high = low.copy()
        is_match = np.zeros(len(low), bool)
        in_bounds = np.flatnonzero(low < len(level.heads))
        candidates = in_bounds[level.heads[low[in_bounds]] == batch.heads[in_bounds]]
        high[candidates] = np.searchsorted(
            level.heads, batch.heads[candidates], "right"
        )
        for offset in range(0, len(candidates), self._compared_at_once):
            pending = candidates[offset : offset + self._compared_at_once]
            while len(pending):
                middle = (low[pending] + high[pending]) // 2
                batch_suffixes = self._suffixes[batch.starts[pending]]
                level_suffixes = self._suffixes[level.starts[middle]]
                is_equal = batch_suffixes == level_suffixes
                is_greater = batch_suffixes > level_suffixes
                is_match[pending] = is_equal
                low[pending] = np.where(
                    is_equal | is_greater, middle + is_greater, low[pending]
                )
                high[pending] = np.where(is_greater, high[pending], middle)
                pending = pending[low[pending] < high[pending]]
        return low, is_match
