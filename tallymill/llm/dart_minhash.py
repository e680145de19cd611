"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

For each element, hashing defines a unit-density Poisson process of points ("darts") in the (weight,
rank) plane. A dart hits a weighted set if it falls below its element's weight in that set. Each dart
is assigned to one signature coordinate, which stores the minimum rank among its hits. Two sets
therefore match in a coordinate with probability sum(min weight) / sum(max weight), their weighted
Jaccard similarity. Only darts up to a rank limit are generated: about k log k for k coordinates,
plus a few per element, whereas classic MinHash needs k hashes for every element.
"""

import math

import numpy as np

from tallymill.llm.words import GOLDEN_GAMMA, WeightedSets, expand_runs, mix64

# Inverse CDF lookup table that maps a uniform 16-bit value to a Poisson(1) sample.
DARTS_IN_CELL = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate. The rank also identifies the dart.

    Each element's weight axis is split into regions of doubling width, and each region is split
    along the rank axis into unit-area cells, so the cost is logarithmic in the weight. Sets with an
    unfilled coordinate are retried with twice the rank limit.
    """
    element_idx, region = expand_runs(
        np.ceil(np.log2(sets.weights + 1.0)).astype(np.int64)
    )
    set_idx = np.repeat(np.arange(len(sets.totals)), np.diff(sets.bounds))[element_idx]
    key = mix64(sets.elements[element_idx] + region.view(np.uint64))
    width = np.exp2(region)
    coverage = (sets.weights[element_idx] + 1) / width - 1

    min_ranks = np.full((len(sets.totals), num_hashes), np.inf)
    rank_limit = num_hashes * (math.log(num_hashes) + 2) / sets.totals
    while len(set_idx):
        scaled_limit = rank_limit[set_idx] * width
        region_idx, cell = expand_runs(np.ceil(scaled_limit).astype(np.int64))
        cell_key = mix64(key[region_idx] + cell.view(np.uint64))
        cell_idx, dart_idx = expand_runs(DARTS_IN_CELL[cell_key.astype(np.uint16)])
        region_idx = region_idx[cell_idx]
        dart_hash = mix64(cell_key[cell_idx] + dart_idx.view(np.uint64))
        scaled_rank = cell[cell_idx] + (dart_hash >> 12).view(np.int64) * 2.0**-52
        weight_bits, coordinate = mix64(dart_hash).view(np.uint32).reshape(-1, 2).T
        is_hit = (weight_bits * 2.0**-32 < coverage[region_idx]) & (
            scaled_rank <= scaled_limit[region_idx]
        )
        flat_idx = set_idx[region_idx] * num_hashes + coordinate % num_hashes
        np.minimum.at(
            min_ranks.ravel(),
            flat_idx,
            np.where(is_hit, scaled_rank / width[region_idx], np.inf),
        )

        retry = np.isinf(min_ranks).any(axis=1)[set_idx]
        set_idx = set_idx[retry]
        key = key[retry]
        width = width[retry]
        coverage = coverage[retry]
        rank_limit = 2 * rank_limit
    return min_ranks


def compute_band_keys(sets: WeightedSets, bands: int, rows_per_band: int) -> np.ndarray:
    """Return a 64-bit LSH key for each set and each band of ``rows_per_band`` coordinates."""
    ranks = (
        compute_signatures(sets, bands * rows_per_band)
        .view(np.uint64)
        .reshape(-1, bands, rows_per_band)
    )
    return mix64(
        mix64(ranks).sum(axis=2) + np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)
