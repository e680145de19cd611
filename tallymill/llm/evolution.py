"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A genome maps each item to a bin id, and bin ids are contiguous. The genes are the bins: a child
inherits whole bins from both parents, and any remaining items are placed by best fit.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MAX_INJECTED, MAX_DISSOLVED = 8, 4


@dataclass(frozen=True)
class Island:
    """Evolves packings into bins of ``capacity``. Item ``lengths`` must be in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing, then with increasingly noisy orderings."""
        empty_genome = np.full(len(self.lengths), UNPLACED, np.int32)
        noisy_lengths = (
            self.lengths * self.random.lognormal(0, noise, len(self.lengths))
            for noise in np.linspace(0, 0.6, count) ** 2
        )
        return [
            self.best_fit(empty_genome, np.argsort(-keys, kind="stable"))
            for keys in noisy_lengths
        ]

    def evolve(
        self, genomes: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the ``population_size`` fittest, best first.

        The best genome always survives. Stops early once the bin count reaches its lower bound.
        """
        num_large_items = np.count_nonzero(2 * self.lengths > self.capacity)
        min_bins = max(math.ceil(self.lengths.sum() / self.capacity), num_large_items)
        population = {self.cost(genome): genome for genome in reversed(genomes)}
        for _ in range(generations):
            ranked = sorted(population)[:population_size]
            if ranked[0][0] == min_bins:
                break
            population = {cost: population[cost] for cost in ranked}
            donor_rank, *tournament = self.random.integers(len(ranked), size=3)
            child = self.crossover(
                population[ranked[min(tournament)]], population[ranked[donor_rank]]
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, genome: np.ndarray) -> tuple[int, float]:
        """Return a sort key that favours fewer bins, then uneven loads (larger sum of squares)."""
        loads = np.bincount(genome, self.lengths)
        return len(loads), -loads @ loads

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled donor bins into the receiver.

        Samples items from underfilled receiver bins and injects the fullest donor bins containing
        them. Receiver bins that overlap the injected ones are removed, along with a few underfilled
        bins as a mutation. The displaced items are reinserted by best fit.
        """
        waste = self.capacity - np.bincount(receiver, self.lengths)
        cum_weights = np.cumsum(waste[receiver] + 1e-6)
        sampled_items = cum_weights.searchsorted(
            self.random.random(4 * MAX_INJECTED) * cum_weights[-1]
        )
        candidate_bins = np.unique(donor[sampled_items])
        donor_loads = np.bincount(donor, self.lengths)
        ranked_bins = candidate_bins[
            np.argsort(-donor_loads[candidate_bins], kind="stable")
        ]
        is_selected = np.zeros(len(donor_loads), bool)
        is_selected[ranked_bins[: self.random.integers(1, MAX_INJECTED + 1)]] = True
        is_injected = is_selected[donor]

        is_removed = np.zeros(len(waste), bool)
        is_removed[receiver[is_injected]] = True
        is_removed[
            receiver[sampled_items[: self.random.integers(MAX_DISSOLVED + 1)]]
        ] = True
        child = np.where(is_removed[receiver], UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + len(waste)
        return self.best_fit(child, np.flatnonzero(child == UNPLACED))

    def best_fit(self, genome: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, in the given order, to the fullest bin with room for it."""
        free_space = self.capacity - np.bincount(genome + 1, self.lengths)[1:].astype(
            int
        )
        usable = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        num_bins = len(free_space)
        bin_ids = []
        for length in self.lengths[items].tolist():
            best_idx = bisect_left(open_bins, (length, 0))
            if best_idx == len(open_bins):
                open_bins.append((self.capacity, num_bins))
                num_bins += 1
            remaining, bin_id = open_bins.pop(best_idx)
            bin_ids.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        genome = genome.copy()
        genome[items] = bin_ids
        return (np.cumsum(np.bincount(genome) > 0, dtype=np.int32) - 1)[genome]
