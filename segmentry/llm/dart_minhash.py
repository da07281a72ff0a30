"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020), for a batch of texts.

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane, so all sets share
the same darts. A dart hits a set if it lies within the set's weight for that element. Each dart is assigned to one
signature coordinate, which stores the lowest-rank hit. The probability that two sets match in a coordinate equals
their weighted Jaccard similarity.

Only low-rank darts are generated: O(k log k) for k coordinates, plus constant work per element.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.functions.arrays import explode_indices
from segmentry.functions.hashing import GOLDEN_GAMMA, mix
from segmentry.llm.words import Words, hash_ngrams

_ELEMENT_BITS = np.uint64(48)
_UNITS_PER_PRODUCT = 4096
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)])


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets in sparse coordinate (COO) format, sorted by set and element.

    Set ``owners[i]`` contains ``elements[i]`` with the positive weight ``weights[i]``.
    """

    n_sets: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.n_sets)

    def similarities(self, other: "WeightedSets") -> np.ndarray:
        """Return the weighted Jaccard similarity of each set with the set at the same index in ``other``."""
        keys, other_keys = (
            sets.owners.astype(np.uint64) << _ELEMENT_BITS | sets.elements
            for sets in (self, other)
        )
        indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        min_weights = np.where(
            other_keys[indices] == keys,
            np.minimum(self.weights, other.weights[indices]),
            0,
        )
        overlap = np.bincount(self.owners, min_weights, self.n_sets)
        return overlap / (self.sizes() + other.sizes() - overlap)

    def _units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand integer weights into one (set index, hash) pair per unit of weight.

        The weighted intersection of two sets is the number of unit hashes they share.
        """
        entry_idx, unit_idx = explode_indices(self.weights)
        return (
            self.owners[entry_idx],
            self.elements[entry_idx] + unit_idx.astype(np.uint64) * GOLDEN_GAMMA,
        )

    def similarity_matrix(self, other: "WeightedSets") -> np.ndarray:
        """Return the pairwise weighted Jaccard similarities with the sets in ``other``. Requires integer weights."""
        sides = [(sets.n_sets, *sets._units()) for sets in (self, other)]
        common_units = np.intersect1d(sides[0][2], sides[1][2])
        overlap = np.zeros((self.n_sets, other.n_sets))
        for offset in range(0, len(common_units), _UNITS_PER_PRODUCT):
            batch = common_units[offset : offset + _UNITS_PER_PRODUCT]
            incidences = []
            for n_sets, set_ids, units in sides:
                in_range = np.flatnonzero((units >= batch[0]) & (units <= batch[-1]))
                columns = np.searchsorted(batch, units[in_range])
                incidences.append(np.zeros((n_sets, len(batch)), np.float32))
                np.add.at(
                    incidences[-1],
                    (set_ids[in_range], columns),
                    batch[columns] == units[in_range],
                )
            overlap += incidences[0] @ incidences[1].T
        return overlap / (self.sizes()[:, None] + other.sizes() - overlap)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build frequency-weighted sets of lowercased word shingles for up to 65,536 texts.

    A text with fewer than ``shingle_size`` words, including an empty one, produces a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    counts = words.counts()
    hashes = np.insert(
        words.hashes(),
        np.repeat(words.bounds[1:], np.maximum(shingle_size - counts, 0)),
        0,
    )
    counts = np.maximum(counts, shingle_size)
    set_ids = np.repeat(np.arange(len(texts)), counts - shingle_size + 1)
    shingles = hash_ngrams(hashes, shingle_size)[
        np.arange(len(set_ids)) + set_ids * (shingle_size - 1)
    ]
    element_mask = (np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)
    keys, weights = np.unique(
        set_ids.astype(np.uint64) << _ELEMENT_BITS | shingles & element_mask,
        return_counts=True,
    )
    return WeightedSets(
        len(texts),
        (keys >> _ELEMENT_BITS).astype(np.int64),
        keys & element_mask,
        weights,
    )


def _to_unit_interval(bits: np.ndarray) -> np.ndarray:
    """Map the lowest 32 bits to a float in [0, 1)."""
    return bits.astype(np.uint32) * 2.0**-32


def _compute_region_hits(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of each dart in a region that is within the weight and rank limits.

    Level n of an axis spans 2^n - 1 to 2^(n + 1) - 1. A region is divided into unit-area cells, each containing a
    Poisson-distributed number of darts.
    """
    min_weight = 2**weight_level - 1
    min_rank = 2**rank_level - 1
    width = 2.0 ** (weight_level - rank_level)
    n_columns = np.minimum(
        np.ceil((weights - min_weight) / width), 2**rank_level
    ).astype(np.int64)
    n_rows = np.minimum(
        np.ceil((rank_limits - min_rank) * width), 2**weight_level
    ).astype(np.int64)
    element_idx, cell_offset = explode_indices(n_columns * n_rows)
    column, row = np.divmod(cell_offset, n_rows[element_idx])
    cells = mix(
        elements[element_idx]
        ^ mix(
            ((column << weight_level | row) << 12 | weight_level << 6 | rank_level) + 1
        )
    )

    cell_idx, dart_idx = explode_indices(
        np.searchsorted(_POISSON_CDF, _to_unit_interval(cells), "right")
    )
    darts = mix(cells[cell_idx] + (dart_idx + 1).astype(np.uint64) * GOLDEN_GAMMA)
    element_idx = element_idx[cell_idx]
    ranks = min_rank + (row[cell_idx] + _to_unit_interval(darts)) / width
    within_weight = (
        min_weight
        + (column[cell_idx] + _to_unit_interval(darts >> np.uint64(32))) * width
        < weights[element_idx]
    )
    hit_idx = np.flatnonzero(within_weight & (ranks < rank_limits[element_idx]))
    return element_idx[hit_idx], darts[hit_idx], ranks[hit_idx]


def _iter_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set index, hash and rank of all darts that hit a set below its rank limit, one region at a time."""
    rank_limits = rank_limits[sets.owners]
    for weight_level in range(math.ceil(math.log2(1 + sets.weights.max()))):
        active_idx = np.flatnonzero(sets.weights > 2**weight_level - 1)
        rank_level = 0
        while len(
            active_idx := active_idx[rank_limits[active_idx] > 2**rank_level - 1]
        ):
            element_idx, darts, ranks = _compute_region_hits(
                sets.elements[active_idx],
                sets.weights[active_idx],
                rank_limits[active_idx],
                weight_level,
                rank_level,
            )
            yield sets.owners[active_idx[element_idx]], darts, ranks
            rank_level += 1


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return the minimum dart rank per coordinate for each non-empty set. The rank also identifies the dart."""
    min_ranks = np.full((sets.n_sets, length), np.inf)
    rank_limits = length * (math.log(length) + 2) / sets.sizes()
    while rank_limits.any():
        for set_ids, darts, ranks in _iter_dart_hits(sets, rank_limits):
            coordinates = (_to_unit_interval(mix(darts)) * length).astype(np.int64)
            np.minimum.at(min_ranks.ravel(), set_ids * length + coordinates, ranks)
        rank_limits = np.where(np.isinf(min_ranks).any(axis=1), 2 * rank_limits, 0)
    return min_ranks


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature together with its band index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinate in range(bands.shape[2]):
        keys = mix(keys * GOLDEN_GAMMA + bands[:, :, coordinate])
    return keys.view(np.int64)
