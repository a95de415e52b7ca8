"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island.

A packing maps each item to a bin id; ids are contiguous and start at 0. Genes are whole bins, so
crossover preserves a parent's well-filled bins.
"""

from bisect import bisect_left, insort

import numpy as np

_MAX_INJECTED_BINS = 8
_BINS_TO_UNPACK = 4
_MAX_FILL_CANDIDATES = 12


class Island:
    """Evolves a population of packings for a fixed set of items."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum())
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit decreasing packing, plus randomized ones.

        Elitism ensures that the best packing is never worse than best-fit decreasing.
        """
        unassigned = np.full(len(self._sizes), -1, np.int32)
        randomized = [
            self._best_fit(self._fill_bins(unassigned))
            for _ in range(population_size - 1)
        ]
        return [self._best_fit(unassigned), *randomized]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill, favoring fewer bins, then uneven fills."""
        fill_ratios = self._loads(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it best first. A better child replaces the worst packing."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population), key=_cost
        )[:population_size]
        for _ in range(n_children):
            if ranked[0][0] < self._fewest_bins:
                break
            recipient, donor = self._random.integers(len(ranked), size=(2, 2)).min(
                axis=1
            )
            child = self._mutate(self._cross(ranked[recipient][1], ranked[donor][1]))
            child = self._best_fit(self._fill_bins(child))
            cost = self.cost(child)
            if cost not in map(_cost, ranked):
                insort(ranked, (cost, child), key=_cost)
                del ranked[population_size:]
        return [packing for _, packing in ranked]

    def _cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and unpack the recipient bins that share items with them.

        Donor bins are chosen among those holding items that the recipient packs poorly.
        """
        recipient_loads = self._loads(recipient)
        donor_loads = self._loads(donor)
        well_filled = donor_loads >= np.median(donor_loads)
        gains = (donor_loads[donor] - recipient_loads[recipient] + 1) * well_filled[
            donor
        ]
        count = self._random.integers(1, _MAX_INJECTED_BINS + 1)
        injected = np.isin(donor, donor[self._draw(gains, count)])
        child = np.where(np.isin(recipient, recipient[injected]), -1, recipient)
        child[injected] = len(recipient_loads) + donor[injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unpack a few underfilled bins, plus a few random bins whose items may fill them."""
        loads = self._loads(packing)
        underfilled_bins = self._draw(
            (self._capacity - loads) * (loads > 0), _BINS_TO_UNPACK
        )
        unpacked_bins = np.append(
            underfilled_bins, self._draw(loads > 0, _BINS_TO_UNPACK)
        )
        return np.where(np.isin(packing, unpacked_bins), -1, packing)

    def _fill_bins(self, packing: np.ndarray) -> np.ndarray:
        """Open a bin for each unassigned item that fills it, or nearly, with one or two others."""
        packing, bin_id = packing.copy(), packing.max() + 1
        items = self._displaced(packing)[::-1]
        sizes = self._sizes[items].tolist()
        items = items.tolist()
        max_waste = int(self._random.integers(self._capacity // 1024 + 1))
        samples = iter(self._random.random((len(items), _MAX_FILL_CANDIDATES)).tolist())
        while items:
            free_space = self._capacity - sizes.pop()
            largest = items.pop()
            if filler_indices := _find_filling_items(
                sizes, free_space, max_waste, next(samples)
            ):
                for index in filler_indices:
                    packing[items.pop(index)] = bin_id
                    del sizes[index]
                packing[largest], bin_id = bin_id, bin_id + 1
        return packing

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Put each unassigned item, largest first, in the fullest bin that can hold it."""
        packing, loads = packing.copy(), self._loads(packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[open_bin_ids]).tolist(), open_bin_ids.tolist())
        )
        items = self._displaced(packing)
        n_bins = len(loads)
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing < 0)
        return items[np.argsort(-self._sizes[items], kind="stable")]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Sample up to ``count`` distinct indices, biased toward larger weights."""
        count = min(count, len(weights))
        return np.argpartition(weights * self._random.random(len(weights)), -count)[
            -count:
        ]


def _cost(entry: tuple[float, np.ndarray]) -> float:
    return entry[0]


def _find_filling_items(
    sizes: list[int], free_space: int, max_waste: int, samples: list[float]
) -> list[int]:
    """Find one or two of the sorted ``sizes`` that fill ``free_space`` to within ``max_waste``.

    Returns their indices in descending order, or an empty list if none are found.
    """
    n_fitting = bisect_left(sizes, free_space + 1)
    if n_fitting and sizes[n_fitting - 1] >= free_space - max_waste:
        return [n_fitting - 1]
    half_index = bisect_left(sizes, free_space // 2)
    for sample in samples if half_index < n_fitting else ():
        larger = half_index + int(sample * (n_fitting - half_index))
        smaller = bisect_left(sizes, free_space - sizes[larger] + 1, 0, larger) - 1
        if smaller >= 0 and sizes[larger] + sizes[smaller] >= free_space - max_waste:
            return [larger, smaller]
    return []
