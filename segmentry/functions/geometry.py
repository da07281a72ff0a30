"""Nearest-neighbour and radius searches over the points within a single task.

Matrix products give fast but approximate squared distances, so they are only used to select candidates. Any distance
that is returned, or that decides a borderline case, is recomputed from coordinate differences.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from segmentry.functions.arrays import (
    explode_indices,
    iter_group_indices,
    find_run_starts,
)

# Distances are rounded to this many decimals before comparison, so that floating-point error does not break ties.
DECIMALS = 9
TOLERANCE = 10.0**-DECIMALS

_LEAF_SIZE = 128
_CHUNK_SIZE = 1024
_PAIR_BATCH_SIZE = 4096
# An exact search tightens its query radii each time it accumulates this many new candidates.
_CANDIDATE_BATCH_SIZE = 2**19
_DOT_PRODUCT_ERROR = 1e-14


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between corresponding rows."""
    difference = a - b
    return np.sqrt(np.einsum("...i,...i->...", difference, difference))


def exact_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``distances`` by summing strictly left to right, as in SQL, for bit-identical results on any machine.

    The last bit determines how a distance halfway between two rounded values is rounded.
    """
    return np.sqrt(reduce(np.add, ((a - b) ** 2).T))


def compute_pair_metric(
    metric: Callable, points: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute ``metric(points[a], points[b])`` in batches to limit memory use."""
    result = np.empty(len(a))
    for batch in (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(a), _PAIR_BATCH_SIZE)
    ):
        result[batch] = metric(
            points.take(a[batch], axis=0), points.take(b[batch], axis=0)
        )
    return result


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute approximate squared distances from every row of ``a`` to every row of ``b``."""
    return augment_queries(a) @ augment_targets(b).T


def augment_queries(points: np.ndarray) -> np.ndarray:
    """Augment points so that their dot products with ``augment_targets`` rows are squared distances."""
    return np.column_stack(
        [
            points,
            np.einsum("ij,ij->i", points, points),
            np.ones(len(points), points.dtype),
        ]
    )


def augment_targets(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            -2 * points,
            np.ones(len(points), points.dtype),
            np.einsum("ij,ij->i", points, points),
        ]
    )


def min_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Compute the minimum distance between bounding boxes. Pass a point as a box with ``low == high``."""
    return distances(np.maximum(np.maximum(other_low - high, low - other_high), 0), 0)


def max_box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Compute the maximum distance between bounding boxes."""
    return distances(np.maximum(other_high - low, high - other_low), 0)


class SplitTree:
    """A k-d tree that splits on the highest-variance axis until each leaf has at most ``size`` points.

    Splits are at the mean, which tends to fall between the values of discrete features. With a ``seed`` they are
    randomly jittered, so that points separated in one tree can share a leaf in another.
    """

    def __init__(self, points: np.ndarray, size: int, seed: int | None = None):
        rng = None if seed is None else np.random.default_rng(seed)
        partitions = [np.arange(len(points))]
        nodes = []
        self.n_leaves = 0
        while len(nodes) < len(partitions):
            members, partitions[len(nodes)] = partitions[len(nodes)], None
            split = self._split(points[members], rng) if len(members) > size else None
            if split is None:
                nodes.append((-1, 0.0, self.n_leaves))
                self.n_leaves += 1
            else:
                axis, threshold = split
                nodes.append((axis, threshold, len(partitions)))
                is_above = points[members, axis] > threshold
                partitions += [members[~is_above], members[is_above]]
        self._axis, self._cut, self._target = map(np.array, zip(*nodes))

    @staticmethod
    def _split(
        points: np.ndarray, rng: np.random.Generator | None
    ) -> tuple[int, float] | None:
        variance = (points - points[0]).var(axis=0)
        axis = int(variance.argmax())
        if variance[axis] == 0:
            return None
        values = np.sort(points[:, axis])
        threshold = values.mean() + (
            rng.uniform(-0.7, 0.7) * np.sqrt(variance[axis]) if rng else 0
        )
        margin = len(values) // 8
        threshold = np.clip(threshold, values[margin], values[-1 - margin])
        return axis, min(threshold, np.nextafter(values[-1], -np.inf))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        active = np.arange(len(points))
        while len(active := active[self._axis[node[active]] >= 0]):
            current = node[active]
            node[active] = self._target[current] + (
                points[active, self._axis[current]] > self._cut[current]
            )
        return self._target[node]

    def enclose(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Compute the bounding box of every node from the bounding boxes of the leaves."""
        boxes = np.empty((len(self._axis), 2, low.shape[1]))
        for node, target in reversed(list(enumerate(self._target))):
            if self._axis[node] < 0:
                boxes[node] = low[target], high[target]
            else:
                boxes[node] = boxes[target : target + 2, 0].min(axis=0), boxes[
                    target : target + 2, 1
                ].max(axis=0)
        return boxes

    def reached(
        self, boxes: np.ndarray, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose squared distance to its box is within ``sq_radii``.

        The caller may lower ``sq_radii`` in place during iteration.
        """
        stack = [(0, np.arange(len(points)), np.ascontiguousarray(points.T))]
        while stack:
            node, indices, coords = stack.pop()
            deltas = np.maximum(coords, boxes[node, 0, :, None])
            np.minimum(deltas, boxes[node, 1, :, None], out=deltas)
            deltas -= coords
            in_range = np.flatnonzero(
                np.einsum("ij,ij->j", deltas, deltas) <= sq_radii[indices]
            )
            if len(in_range) and self._axis[node] < 0:
                yield self._target[node], indices[in_range]
            elif len(in_range):
                remaining = indices[in_range], coords.take(in_range, axis=1)
                stack += [
                    (self._target[node], *remaining),
                    (self._target[node] + 1, *remaining),
                ]


def group_nearby_points(points: np.ndarray) -> list[np.ndarray]:
    """Partition the points into small groups of nearby points and return each group's indices."""
    return [
        members
        for _, members in iter_group_indices(
            SplitTree(points, _LEAF_SIZE).locate(points)
        )
    ]


class _QueryBatch(NamedTuple):
    """A batch of nearby queries: coordinates, augmented rows, minimum distance to each leaf and dot product error."""

    spots: np.ndarray
    rows: np.ndarray
    leaf_gaps: np.ndarray
    product_error: float


def _estimate_knn_radius(
    k: int, sq_dists: np.ndarray, batch: _QueryBatch
) -> np.ndarray:
    """Return a radius covering the ``k`` nearest points and their ties, per row of approximate squared distances."""
    return (
        np.sqrt(np.partition(sq_dists, k - 1)[:, k - 1] + batch.product_error)
        + TOLERANCE
    )


def _prune_candidates(
    candidates: list[tuple], k: int, sq_radii: np.ndarray, error: float
) -> tuple:
    """Tighten ``sq_radii`` in place to cover ``k`` candidates and their ties, and return the candidates in range.

    Candidates are given as arrays of query indices, point indices and approximate squared distances.
    """
    query_idx, point_idx, sq_dists = map(np.concatenate, zip(*candidates))
    # The high bits of a positive float sort like its value, so one integer sort orders by query and distance.
    sorted_keys = np.sort(query_idx << 32 | np.abs(sq_dists).view(np.int64) >> 31)
    counts = np.bincount(query_idx, minlength=len(sq_radii))
    saturated = np.flatnonzero(counts >= k)
    kth_sq_dist = (
        (
            (sorted_keys[(np.cumsum(counts) - counts)[saturated] + k - 1] & 0xFFFFFFFF)
            + 1
        )
        << 31
    ).view(float)
    sq_radii[saturated] = np.minimum(
        sq_radii[saturated], (np.sqrt(kth_sq_dist + error) + TOLERANCE) ** 2 + error
    )
    in_range = np.flatnonzero(sq_dists <= sq_radii[query_idx])
    return query_idx[in_range], point_idx[in_range], sq_dists[in_range]


class PointIndex:
    """A spatial index that groups points into small bounding boxes, so searches can prune or count whole leaves."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._tree = SplitTree(points, _LEAF_SIZE)
        self._leaves = [
            members for _, members in iter_group_indices(self._tree.locate(points))
        ]
        self._sizes = np.array([len(leaf) for leaf in self._leaves])
        by_leaf = points[np.concatenate(self._leaves)]
        starts = np.cumsum(self._sizes) - self._sizes
        self._low = np.minimum.reduceat(by_leaf, starts)
        self._high = np.maximum.reduceat(by_leaf, starts)
        self._means = np.add.reduceat(by_leaf, starts) / self._sizes[:, None]
        self._targets = augment_targets(points)
        self._extent = self._targets[:, -1].max()

    @cached_property
    def _node_boxes(self) -> np.ndarray:
        return self._tree.enclose(self._low, self._high)

    def _members(self, leaves: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self._leaves[leaf] for leaf in leaves] or [np.empty(0, dtype=np.int64)]
        )

    def _probe(self, queries: np.ndarray) -> _QueryBatch:
        augmented = augment_queries(queries)
        leaf_dists = min_box_distance(
            queries.min(axis=0), queries.max(axis=0), self._low, self._high
        )
        return _QueryBatch(
            queries,
            augmented,
            leaf_dists,
            _DOT_PRODUCT_ERROR * (augmented[:, -2].max() + self._extent),
        )

    def _first_look(self, batch: _QueryBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves closest to the batch and, per query, an initial radius covering ``k`` of their points."""
        by_distance = np.argsort(
            batch.leaf_gaps + distances(self._means, batch.spots.mean(axis=0))
        )
        closest_leaves = by_distance[
            : np.searchsorted(np.cumsum(self._sizes[by_distance]), k + 2 * _LEAF_SIZE)
            + 1
        ]
        if self._sizes[closest_leaves].sum() < k:
            return closest_leaves, np.full(len(batch.rows), np.inf)
        return closest_leaves, _estimate_knn_radius(
            k, batch.rows @ self._targets[self._members(closest_leaves)].T, batch
        )

    def _shortlist(
        self, batch: _QueryBatch, k: int, max_distance: np.ndarray, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, point) index pairs of the nearest-neighbour candidates for each query."""
        closest_leaves, radius = self._first_look(batch, k)
        radius = np.minimum(radius, max_distance + TOLERANCE)
        nearby_leaves = np.flatnonzero(batch.leaf_gaps * (1 + slack) <= radius.max())
        coords = batch.spots[:, None]
        in_range = (
            min_box_distance(
                coords, coords, self._low[nearby_leaves], self._high[nearby_leaves]
            )
            * (1 + slack)
            <= radius[:, None]
        )
        candidates = np.sort(
            self._members(
                np.union1d(nearby_leaves[in_range.any(axis=0)], closest_leaves)
            )
        )

        sq_dists = batch.rows @ self._targets[candidates].T
        hits = sq_dists <= (radius**2 + batch.product_error)[:, None]
        to_refine = np.flatnonzero(hits.sum(axis=1, dtype=np.int32) > 2 * k)
        if len(to_refine):
            refined_radius = _estimate_knn_radius(k, sq_dists[to_refine], batch)
            hits[to_refine] = (
                sq_dists[to_refine]
                <= (refined_radius**2 + batch.product_error)[:, None]
            )
        query_idx, candidate_idx = np.divmod(np.flatnonzero(hits), len(candidates))
        return query_idx, candidates[candidate_idx]

    def _exact_shortlists(
        self, queries: np.ndarray, indices: np.ndarray, k: int, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``_shortlist``, for the queries at ``indices``. Each query scans only leaves within its own radius."""
        coords = queries[indices]
        augmented = augment_queries(coords)
        error = _DOT_PRODUCT_ERROR * (augmented[:, -2].max() + self._extent)
        sq_radii = radius[indices] ** 2 + error
        candidates = [(indices[:0], indices[:0], np.empty(0))]
        n_new = 0
        for leaf, in_range in self._tree.reached(self._node_boxes, coords, sq_radii):
            members = self._leaves[leaf]
            sq_dists = self._targets[members] @ augmented.take(in_range, axis=0).T
            hits = np.flatnonzero(sq_dists <= sq_radii[in_range])
            member_idx = hits // len(in_range)
            candidates.append(
                (
                    in_range[hits - member_idx * len(in_range)],
                    members[member_idx],
                    sq_dists.take(hits),
                )
            )
            if (n_new := n_new + len(hits)) > _CANDIDATE_BATCH_SIZE:
                candidates = [_prune_candidates(candidates, k, sq_radii, error)]
                n_new = 0
                if len(candidates[0][0]) > _CANDIDATE_BATCH_SIZE and len(indices) > 1:
                    # Too many tied candidates remain after pruning, so retry with half the queries at a time.
                    del candidates, sq_dists, hits, member_idx
                    for half in np.array_split(indices, 2):
                        yield from self._exact_shortlists(queries, half, k, radius)
                    return
        query_idx, point_idx, _ = _prune_candidates(candidates, k, sq_radii, error)
        yield np.divmod(
            np.sort(indices[query_idx] * len(self.points) + point_idx), len(self.points)
        )

    def _shortlists(
        self, queries: np.ndarray, k: int, max_distance: np.ndarray, slack: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        groups = group_nearby_points(queries)
        if slack:
            for group in groups:
                query_idx, point_idx = self._shortlist(
                    self._probe(queries[group]), k, max_distance[group], slack
                )
                yield group[query_idx], point_idx
            return
        radius = max_distance + TOLERANCE
        for group in groups:
            radius[group] = np.minimum(
                radius[group], self._first_look(self._probe(queries[group]), k)[1]
            )
        indices = np.concatenate(groups)
        batch_size = _CANDIDATE_BATCH_SIZE // max(2 * k, _LEAF_SIZE // 2) + 1
        for start in range(0, len(indices), batch_size):
            yield from self._exact_shortlists(
                queries, indices[start : start + batch_size], k, radius
            )

    def sure_radius(self, k: int) -> np.ndarray:
        """Return, for each indexed point, a radius guaranteed to contain ``k`` indexed points, or infinity."""
        radius = np.empty(len(self.points))
        for leaf in self._leaves:
            radius[leaf] = self._first_look(self._probe(self.points[leaf]), k)[1]
        return radius

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        max_distance: np.ndarray | float = np.inf,
        slack: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within ``max_distance``, as (query, point, distance) arrays.

        Results are ordered by query index, rounded distance and point index. With ``slack`` the search is
        approximate: leaves are scanned only if they are closer than the search radius by a factor of ``1 + slack``.
        """
        max_distance = np.broadcast_to(max_distance, len(queries))
        results = []
        all_points = np.vstack([self.points, queries])
        for query_idx, point_idx in self._shortlists(queries, k, max_distance, slack):
            distance = compute_pair_metric(
                exact_distances, all_points, len(self.points) + query_idx, point_idx
            )
            rounded = distance.round(DECIMALS)
            # Complex numbers sort by real part first, so this sorts by distance within the already sorted queries.
            order = np.argsort(query_idx + 1j * rounded, kind="stable")
            _, rank = explode_indices(
                np.diff(find_run_starts(query_idx), append=len(query_idx))
            )
            order = order[(rank < k) & (rounded[order] <= max_distance[query_idx])]
            results.append((query_idx[order], point_idx[order], distance[order]))
        query_idx, point_idx, distance = map(np.concatenate, zip(*results))
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], point_idx[order], distance[order]

    def weight_within(
        self, queries: np.ndarray, radius: float, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the points within ``radius`` (inclusive) of each query."""
        totals = np.zeros(len(queries), dtype=np.int64)
        leaf_weights = np.array([weights[leaf].sum() for leaf in self._leaves])
        for group in group_nearby_points(queries):
            coords, augmented, leaf_dists, error = self._probe(queries[group])
            is_contained = (
                max_box_distance(
                    coords.min(axis=0), coords.max(axis=0), self._low, self._high
                )
                <= radius
            )
            totals[group] += leaf_weights[is_contained].sum()
            candidates = self._members(
                np.flatnonzero((leaf_dists <= radius + TOLERANCE) & ~is_contained)
            )
            for start in range(0, len(candidates), _CHUNK_SIZE):
                chunk = candidates[start : start + _CHUNK_SIZE]
                sq_dists = augmented @ self._targets[chunk].T
                hits = sq_dists <= (radius + TOLERANCE) ** 2 + error
                definite_hits = sq_dists <= radius**2 - error
                if np.count_nonzero(definite_hits) < np.count_nonzero(hits):
                    i, j = np.nonzero(hits & ~definite_hits)
                    hits[i, j] = (
                        exact_distances(coords[i], self.points[chunk[j]]).round(
                            DECIMALS
                        )
                        <= radius
                    )
                weighted_idx = np.flatnonzero(weights[chunk] > 1)
                totals[group] += hits.sum(axis=1, dtype=np.uint16) + hits[
                    :, weighted_idx
                ] @ (weights[chunk[weighted_idx]] - 1)
        return totals
