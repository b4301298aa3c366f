"""DartMinHash signatures for estimating weighted Jaccard similarity (Christiani, 2020).

Each element has a (weight, rank) quadrant containing random points, or darts, at an average density of one per unit
area. Darts are derived from hashes, so they are consistent across sets. A dart hits a set if it lies below the set's
weight for that element. Each dart is assigned to one bucket, and the signature stores the minimum rank of the hits in
each bucket. Two signatures match in a bucket with probability equal to the similarity of their sets.

Darts are only generated up to a rank limit that fills every bucket. A set of ``n`` elements therefore costs about
``n + k log k`` hashes for ``k`` buckets, compared with ``n * k`` for standard MinHash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from quayload.llm.hashing import GOLDEN_RATIO_64, expand_counts, mix64

# Inverse CDF lookup from 16 hash bits to the number of darts in a cell, which is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """A batch of ``size`` sets, stored as parallel arrays of set indices, 64-bit elements and positive weights."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def compute_signatures(
    sets: WeightedSets, num_buckets: int, seed: int = 0
) -> np.ndarray:
    """Return one row per set with the minimum dart rank in each bucket. Empty sets get infinity in every bucket."""
    min_ranks = np.full((sets.size, num_buckets), np.inf)
    total_weights = np.bincount(sets.owners, sets.weights, sets.size)
    elements = mix64(sets.elements ^ np.uint64(seed))
    expected_hits = num_buckets * (math.log(num_buckets) + 2)
    pending = np.arange(len(elements))
    while len(pending):
        set_ids = sets.owners[pending]
        for indices, ranks, hashes in _generate_darts(
            elements[pending],
            sets.weights[pending],
            expected_hits / total_weights[set_ids],
        ):
            buckets = (hashes >> np.uint64(32)).astype(np.int64) * num_buckets >> 32
            np.minimum.at(
                min_ranks.ravel(), set_ids[indices] * num_buckets + buckets, ranks
            )
        pending = pending[np.isinf(min_ranks).any(axis=1)[set_ids]]
        expected_hits *= 2
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of element indices, ranks and hashes for the darts below each element's weight and rank limit.

    Both axes are split at 1, 3, 7 and so on. Each resulting region is divided into unit-area cells whose width is the
    region's width divided by its height. Few cells then straddle the limits, regardless of the scale of the weights.
    """
    for weight_band, weight_idx in _iter_axis_bands(weights):
        for rank_band, rank_idx in _iter_axis_bands(rank_limits[weight_idx]):
            indices = weight_idx[rank_idx]
            weight_start = 2**weight_band - 1
            rank_start = 2**rank_band - 1
            cell_width = 2.0 ** (weight_band - rank_band)
            x_limit = (weights[indices] - weight_start) / cell_width
            y_limit = (rank_limits[indices] - rank_start) * cell_width
            num_cols = np.minimum(np.ceil(x_limit), 2**rank_band).astype(np.int64)
            element_idx, cell_no = expand_counts(
                num_cols * np.minimum(np.ceil(y_limit), 2**weight_band).astype(np.int64)
            )
            y, x = (
                np.divmod(cell_no, num_cols[element_idx])
                if weight_band
                else (np.zeros_like(cell_no), cell_no)
            )
            cell_keys = (
                (y << rank_band | x) << 12 | weight_band << 6 | rank_band
            ).astype(np.uint64)
            cell_hashes = mix64(
                elements[indices][element_idx] + cell_keys * GOLDEN_RATIO_64
            )

            cell_idx, dart_no = expand_counts(
                _DART_COUNT_LOOKUP.take(
                    (cell_hashes >> np.uint64(48)).astype(np.int64)
                ).astype(np.int64)
            )
            dart_hashes = mix64(cell_hashes[cell_idx] + dart_no.astype(np.uint64))
            dart_y = y[cell_idx] + (dart_hashes >> np.uint64(24)) * 2.0**-40
            element_idx = element_idx[cell_idx]
            hits = (
                x[cell_idx] + (dart_hashes & np.uint64(0xFFFFFF)) * 2.0**-24
                < x_limit[element_idx]
            ) & (dart_y < y_limit[element_idx])
            hits = np.flatnonzero(hits)
            yield indices[element_idx[hits]], rank_start + dart_y[
                hits
            ] / cell_width, dart_hashes[hits] * GOLDEN_RATIO_64


def _iter_axis_bands(limits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each band number along an axis with the indices of the limits that exceed the band's lower bound."""
    indices = np.arange(len(limits))
    for band in count():
        indices = indices[limits[indices] > 2**band - 1]
        if not len(indices):
            return
        yield band, indices
