"""A single island of an island-model grouping genetic algorithm for bin packing.

Each gene is a whole bin, as in Falkenauer, "A hybrid grouping genetic algorithm for bin packing"
(1996). A packing is an array mapping each item to its bin id; bin ids are contiguous from 0.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 6
MUTATED_BINS = 2
# Maximum relative noise applied to item lengths when sorting, to diversify the packings.
ORDER_NOISE = 0.2


@dataclass(frozen=True)
class Island:
    """Evolves a population of bin packings. Item `lengths` must be in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return up to `size` packings, best first, after at most `size + n_children` iterations.

        The best packing is always retained (elitism), and an empty population is seeded with
        best-fit decreasing. If a packing reaches the lower bound on bins, the search stops early
        and returns only that packing.
        """
        packings = packings or [self.best_fit_decreasing()]
        population = {self.cost(p): p for p in sorted(packings, key=np.ndarray.tobytes)}
        min_bins = self.fewest_bins()
        for _ in range(size + n_children):
            costs = sorted(population)
            if costs[0][0] <= min_bins:
                break
            if len(costs) < size and self.random.random() < 0.75:
                child = self._repair(np.full(len(self.lengths), UNPLACED))
            else:
                # Select each parent by binary tournament.
                parent_ranks = self.random.integers(len(costs), size=(2, 2)).min(axis=1)
                child = self.breed(*(population[costs[rank]] for rank in parent_ranks))
            population[self.cost(child)] = child
            if len(population) > size:
                del population[max(population)]
        costs = sorted(population)
        return [
            population[cost] for cost in costs[: 1 if costs[0][0] <= min_bins else size]
        ]

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count from total volume and items over half capacity."""
        volume_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(volume_bound, int((2 * self.lengths > self.capacity).sum()))

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then by uneven loads, which make the lightest bin easier to empty."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit_decreasing(self) -> np.ndarray:
        """Return the best-fit decreasing packing, the initial solution for every island."""
        all_items = np.arange(len(self.lengths))
        return self._best_fit(np.full(len(all_items), UNPLACED), all_items)

    def breed(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled `donor` bins into `receiver` and repair the child.

        Receiver bins that contain a duplicate of an injected item are removed. Mutation also
        removes the least-loaded bin and a few others with free space. Displaced items are then
        reinserted.
        """
        donor_loads = np.where(np.bincount(donor) > 1, self._loads(donor), 0)
        well_filled = np.flatnonzero(
            donor_loads
            >= np.median(donor_loads[donor_loads >= min(donor_loads.max(), 1)])
        )
        n_injected = self.random.integers(1, MAX_INJECTED_BINS + 1)
        injected = np.isin(donor, self.random.choice(well_filled, n_injected))

        loads = self._loads(receiver)
        candidate_bins = np.append(
            np.flatnonzero(loads < self.capacity), loads.argmin()
        )
        mutated_bins = [
            loads.argmin(),
            *self.random.choice(candidate_bins, MUTATED_BINS),
        ]
        displaced = np.isin(receiver, np.append(receiver[injected], mutated_bins))
        child = np.where(
            injected, donor + len(loads), np.where(displaced, UNPLACED, receiver)
        )
        placed = child != UNPLACED
        child[placed] = (np.cumsum(np.bincount(child[placed]) > 0) - 1)[child[placed]]
        return self._repair(self._trade_up(child))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        placed = packing != UNPLACED
        return np.bincount(packing[placed], self.lengths[placed]).astype(np.int64)

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with the shorter placed item giving the tightest fit, if any."""
        free_space = self.capacity - self._loads(packing)
        swappable = np.flatnonzero((packing != UNPLACED) & (free_space[packing] > 0))
        for item in np.flatnonzero(packing == UNPLACED):
            gain = self.lengths[item] - self.lengths[swappable]
            residual = free_space[packing[swappable]] - gain
            if len(feasible := np.flatnonzero((gain > 0) & (residual >= 0))):
                best = feasible[residual[feasible].argmin()]
                evicted, swappable[best] = swappable[best], item
                packing[item], packing[evicted] = packing[evicted], UNPLACED
                free_space[packing[item]] = residual[best]
        return packing

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == UNPLACED)
        noise = self.random.uniform(1 - ORDER_NOISE, 1 + ORDER_NOISE, len(items))
        return self._best_fit(packing, items[np.argsort(-self.lengths[items] * noise)])

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin it fits, opening a new bin if needed."""
        free_space = self.capacity - self._loads(packing)
        open_ids = np.flatnonzero(free_space)
        open_bins = sorted(zip(free_space[open_ids].tolist(), open_ids.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[items].tolist():
            if (index := bisect_left(open_bins, (length, 0))) < len(open_bins):
                space, bin_id = open_bins.pop(index)
            else:
                space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if space > length:
                insort(open_bins, (space - length, bin_id))
            assignments.append(bin_id)
        packing[items] = assignments
        return packing.astype(np.int32)
