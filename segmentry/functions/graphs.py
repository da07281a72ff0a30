"""Graph contraction on a single task's subgraph. Nodes are array indices; edge ``i`` connects ``a[i]`` and ``b[i]``."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np

from segmentry.functions.arrays import find_run_starts
from segmentry.functions.geometry import compute_pair_metric

# Maximum fraction of clusters merged per Ward sweep, lowest cost first. Merging all reciprocal nearest
# neighbours at once would skip over lower-cost edges created by those same merges.
_SWEEP_FRACTION = 0.08
# This many merges before the final one are applied strictly in cost order.
_TOP_LEVEL_CLUSTERS = 16
_HIGH_DEGREE_THRESHOLD = 128


class Links(NamedTuple):
    a: np.ndarray
    b: np.ndarray
    length: np.ndarray

    def take(self, rows: np.ndarray) -> "Links":
        return Links(self.a[rows], self.b[rows], self.length[rows])


class Merge(NamedTuple):
    """A merge of cluster ``gone`` into cluster ``kept``, with their pre-merge sizes."""

    kept: int
    gone: int
    kept_size: int
    gone_size: int
    height: float


def find_component_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    difference = one - other
    return np.einsum("ij,ij->i", difference, difference)


def _compute_ward_edges(
    centroids: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Links:
    """Deduplicate edges, drop self-loops and compute the Ward merge height of each remaining edge."""
    edge_keys = np.sort((np.minimum(a, b) * len(sizes) + np.maximum(a, b))[a != b])
    a, b = np.divmod(edge_keys[np.diff(edge_keys, prepend=-1) > 0], len(sizes))
    sq_dists = compute_pair_metric(_squared_distances, centroids, a, b)
    return Links(
        a, b, np.sqrt(2.0 * sizes[a] * sizes[b] / (sizes[a] + sizes[b]) * sq_dists)
    )


def _min_per_node(
    n: int, a: np.ndarray, b: np.ndarray, edge_values: np.ndarray
) -> np.ndarray:
    minima = np.full(n, np.inf)
    np.minimum.at(minima, a, edge_values)
    np.minimum.at(minima, b, edge_values)
    return minima


def _find_reciprocal_pairs(
    edges: Links, is_local: np.ndarray, n_reserved: int
) -> np.ndarray:
    """Return the indices of disjoint edges between local reciprocal nearest neighbours, lowest cost first.

    An edge is eligible only if ``n_reserved`` clusters have no lower-cost edge. Those clusters are still unmerged at
    its height, so it cannot be one of the dendrogram's final merges, whose order determines the segments.
    """
    a, b, height = edges
    min_height = _min_per_node(len(is_local), a, b, height)
    local_heights = min_height[is_local & np.isfinite(min_height)]
    if len(local_heights) > n_reserved:
        max_height = np.partition(local_heights, -n_reserved)[-n_reserved]
    else:
        max_height = height.min() if is_local.all() else -1.0
    eligible = np.flatnonzero((height == min_height[a]) & (height == min_height[b]))
    eligible = eligible[
        is_local[a[eligible]] & is_local[b[eligible]] & (height[eligible] <= max_height)
    ]
    first_edge = _min_per_node(
        len(is_local), a[eligible], b[eligible], eligible.astype(float)
    )
    eligible = eligible[
        (first_edge[a[eligible]] == eligible) & (first_edge[b[eligible]] == eligible)
    ]
    return eligible[np.argsort(height[eligible], kind="stable")]


def merge_ward(
    centroids: np.ndarray,
    sizes: np.ndarray,
    is_local: np.ndarray,
    edges: Links,
    min_clusters: int,
) -> tuple[list[Merge], Links]:
    """Merge local reciprocal nearest neighbours by Ward linkage until none qualify or ``min_clusters`` remain.

    Non-local clusters belong to other tasks: they never merge here, but block any cluster whose nearest neighbour
    they are. Updates ``centroids`` and ``sizes`` in place, and returns the ordered merges and the remaining edges.
    """
    n = len(sizes)
    n_remaining = int(is_local.sum())
    merges = []
    edges = _compute_ward_edges(centroids, sizes, edges.a, edges.b)
    while n_remaining > min_clusters:
        a, b, height = edges
        max_merges = min(
            max(int(_SWEEP_FRACTION * n_remaining), 1), n_remaining - min_clusters
        )
        selected = _find_reciprocal_pairs(
            edges, is_local, min_clusters + _TOP_LEVEL_CLUSTERS
        )[:max_merges]
        if not len(selected):
            break
        target, source = a[selected], b[selected]
        merges += map(
            Merge,
            *(
                column.tolist()
                for column in (
                    target,
                    source,
                    sizes[target],
                    sizes[source],
                    height[selected],
                )
            ),
        )
        n_remaining -= len(selected)

        sizes[target] += sizes[source]
        centroids[target] += (centroids[source] - centroids[target]) * (
            sizes[source] / sizes[target]
        )[:, None]
        parent = np.arange(n)
        changed = np.zeros(n, dtype=bool)
        parent[source] = target
        changed[target] = changed[source] = True
        stale = changed[a] | changed[b]
        updated_edges = _compute_ward_edges(
            centroids, sizes, parent[a[stale]], parent[b[stale]]
        )
        edges = Links(
            *(
                np.concatenate([old[~stale], new])
                for old, new in zip(edges, updated_edges)
            )
        )
    return merges, edges


class _AverageLinkageGraph(dict):
    """Adjacency map for average linkage: a merged cluster takes the size-weighted mean of its children's edges.

    Maps each cluster to ``{neighbour: edge length}``. Entries are built lazily from arrays when a merge first touches
    the cluster, so untouched clusters add almost no overhead.
    """

    def __init__(self, n: int, edges: Links):
        edge_keys = np.r_[edges.a * n + edges.b, edges.b * n + edges.a]
        order = np.argsort(edge_keys)
        order = order[find_run_starts(edge_keys[order])]
        a, b, length = self._given = Links(
            *np.divmod(edge_keys[order], n), np.tile(edges.length, 2)[order]
        )
        self._starts = np.searchsorted(a, np.arange(n + 1)).tolist()
        min_length = np.full(n, np.inf)
        nearest = np.full(n, n)
        np.minimum.at(min_length, a, length)
        is_shortest = length == min_length[a]
        np.minimum.at(nearest, a[is_shortest], b[is_shortest])
        self._shortest_given = list(zip(min_length.tolist(), nearest.tolist()))
        # High-degree clusters also keep their edges in a heap, from which stale entries are removed lazily.
        self._heaps = {}

    def __missing__(self, cluster: int) -> dict[int, float]:
        edge_slice = slice(self._starts[cluster], self._starts[cluster + 1])
        edges = self[cluster] = dict(
            zip(
                self._given.b[edge_slice].tolist(),
                self._given.length[edge_slice].tolist(),
            )
        )
        return edges

    def shortest(self, cluster: int) -> tuple[float, int]:
        """Return (length, neighbour) for a cluster's shortest edge. The length is infinite if it has no edges."""
        edges = self.get(cluster)
        if edges is None:
            return self._shortest_given[cluster]
        if not edges:
            return np.inf, cluster
        if cluster not in self._heaps:
            if len(edges) < _HIGH_DEGREE_THRESHOLD:
                return min(zip(edges.values(), edges))
            self._heaps[cluster] = sorted(zip(edges.values(), edges))
        heap = self._heaps[cluster]
        while edges.get(heap[0][1]) != heap[0][0]:
            heapq.heappop(heap)
        return heap[0]

    def apply(self, merge: Merge) -> None:
        target = merge.kept
        source = merge.gone
        heaps = self._heaps
        target_edges, source_edges, self[source] = self[target], self[source], {}
        del target_edges[source], source_edges[target]
        heaps.pop(source, None)
        source_weight = merge.gone_size / (merge.kept_size + merge.gone_size)
        target_heap = heaps.get(target)
        for neighbour, length in source_edges.items():
            if (existing_length := target_edges.get(neighbour)) is not None:
                length = existing_length + (length - existing_length) * source_weight
            neighbour_edges = self[neighbour]
            del neighbour_edges[source]
            target_edges[neighbour] = neighbour_edges[target] = length
            if target_heap is not None:
                heapq.heappush(target_heap, (length, neighbour))
            if neighbour in heaps:
                heapq.heappush(heaps[neighbour], (length, target))

    def to_links(self) -> Links:
        is_materialised = np.zeros(len(self._starts), dtype=bool)
        is_materialised[list(self)] = True
        edges = Links(
            *map(
                np.concatenate,
                zip(
                    self._given.take(~is_materialised[self._given.a]),
                    _to_edge_list(self),
                ),
            )
        )
        return edges.take(edges.a < edges.b)


def _to_edge_list(adjacency: Mapping[int, Mapping[int, float]]) -> Links:
    return Links(
        np.repeat(
            np.fromiter(adjacency, np.int64),
            np.fromiter(map(len, adjacency.values()), np.int64),
        ),
        np.fromiter(chain.from_iterable(adjacency.values()), np.int64),
        np.fromiter(
            chain.from_iterable(edges.values() for edges in adjacency.values()), float
        ),
    )


def merge_average(
    centroids: np.ndarray,
    sizes: np.ndarray,
    is_local: np.ndarray,
    edges: Links,
    min_clusters: int,
) -> tuple[list[Merge], Links]:
    """Like ``merge_ward``, but for average linkage, where large clusters absorb one small neighbour at a time.

    Merges in other tasks change the cross-partition edges, but an average is never less than its shortest input
    edge. A cluster can therefore merge up to the length of its members' shortest cross-partition edge.
    Centroids are not updated: each stays at one of the cluster's members, which is enough to assign it to a cell.
    """
    max_height = np.where(is_local, np.inf, -1.0)
    for nodes, neighbours in ((edges.a, edges.b), (edges.b, edges.a)):
        np.minimum.at(
            max_height,
            nodes[~is_local[neighbours]],
            edges.length[~is_local[neighbours]],
        )
    max_height = max_height.tolist()

    graph = _AverageLinkageGraph(len(is_local), edges)
    # A cluster's shortest edge never gets shorter, so a stale entry is at worst popped early and requeued.
    queue = sorted((graph.shortest(a)[0], a) for a in np.flatnonzero(is_local).tolist())
    merges = []
    max_merges = int(is_local.sum()) - min_clusters
    cluster_sizes = sizes.tolist()
    while queue and len(merges) < max_merges:
        queued_length, a = heapq.heappop(queue)
        length, b = graph.shortest(a)
        if length == np.inf:
            continue
        if length > queued_length:
            heapq.heappush(queue, (length, a))
        elif length > min(max_height[a], max_height[b]):
            # Defer this edge to a later pass, along with every cluster whose nearest neighbour is this one.
            max_height[a] = -1.0
        else:
            target, source = (a, b) if len(graph[a]) >= len(graph[b]) else (b, a)
            merges.append(
                Merge(
                    target, source, cluster_sizes[target], cluster_sizes[source], length
                )
            )
            graph.apply(merges[-1])
            cluster_sizes[target] += cluster_sizes[source]
            max_height[target] = min(max_height[a], max_height[b])
            if target == a:
                heapq.heappush(queue, (length, a))
    sizes[:] = cluster_sizes
    return merges, graph.to_links()


def replay_merges(edges: Links, merges: Iterable[Merge]) -> Links:
    """Apply average-linkage merges computed elsewhere to the ``a`` endpoints and return the updated edges."""
    adjacency = defaultdict(dict)
    for a, b, length in zip(*(column.tolist() for column in edges)):
        adjacency[a][b] = length
    for target, source, target_size, source_size, _ in merges:
        if source in adjacency:
            target_edges, source_edges, source_weight = (
                adjacency[target],
                adjacency.pop(source),
                source_size / (target_size + source_size),
            )
            smaller_edge_map, adjacency[target] = sorted(
                (target_edges, source_edges), key=len
            )
            averaged_edges = {
                b: target_edges[b] + (source_edges[b] - target_edges[b]) * source_weight
                for b in target_edges.keys() & source_edges.keys()
            }
            adjacency[target].update(smaller_edge_map | averaged_edges)
    return _to_edge_list(adjacency)
