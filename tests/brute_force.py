"""Brute-force reference implementations for small inputs, and synthetic point clouds for testing the operators."""

import itertools

import numpy as np
import pyarrow as pa

from segmentry.operators.points import Points


def make_point_cloud(seed: int = 0, n: int = 300, dimensions: int = 4) -> np.ndarray:
    """Generate Gaussian blobs of varying density, a lattice with tied distances, duplicate points and outliers."""
    rng = np.random.default_rng(seed)
    parts = [
        rng.normal(rng.uniform(0, 2, dimensions), std, (n // 7, dimensions))
        for std in (0.02, 0.06, 0.15)
    ]
    parts.append(rng.integers(0, 3, (n // 6, dimensions)) * 0.15 - 1)
    parts.append(np.tile(parts[1][0], (n // 3, 1)))
    parts.append(rng.uniform(-3, 5, (n - sum(map(len, parts)), dimensions)))
    return rng.permutation(np.vstack(parts))


def as_points(spark, *point_sets: np.ndarray) -> Points:
    """Convert matrices to ``Points``, one set per matrix, with ids that sort in row order."""
    rows = [
        (set_id, f"{index:06d}", vec)
        for set_id, points in enumerate(point_sets)
        for index, vec in enumerate(points.tolist())
    ]
    schema = pa.schema(
        {"set_id": pa.int32(), "id": pa.string(), "vec": pa.list_(pa.float64())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    sizes = {
        set_id: len(points) for set_id, points in enumerate(point_sets) if len(points)
    }
    return Points(
        spark.createDataFrame(table).repartition(3), sizes, point_sets[0].shape[1]
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points])


def find_nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    distances = pairwise_distances(points).round(9)
    np.fill_diagonal(distances, -1)
    return np.argsort(distances, axis=1, kind="stable")[:, 1 : k + 1]


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def build_neighbour_adjacency(
    points: np.ndarray, k: int, connect_components: bool = True
) -> np.ndarray:
    """Build the symmetric k-NN adjacency matrix, optionally connecting every two components by their closest pair."""
    adjacency = np.zeros((len(points), len(points)), dtype=bool)
    np.put_along_axis(adjacency, find_nearest_neighbours(points, k), True, axis=1)
    labels = find_connected_components(adjacency | adjacency.T)
    distances = pairwise_distances(points).round(9)
    for label_a, label_b in itertools.combinations(
        np.unique(labels) if connect_components else [], 2
    ):
        cross_pairs = np.outer(labels == label_a, labels == label_b)
        adjacency.flat[
            np.where(cross_pairs | cross_pairs.T, distances, np.inf).argmin()
        ] = True
    return adjacency | adjacency.T


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the DBSCAN cluster labels (-1 for noise) and the core point mask."""
    in_radius = pairwise_distances(points).round(9) <= radius
    is_core = in_radius.sum(axis=1) >= min_points
    core_labels = np.unique(
        find_connected_components(in_radius[np.ix_(is_core, is_core)]),
        return_inverse=True,
    )[1]
    return (
        np.array([min(core_labels[row], default=-1) for row in in_radius[:, is_core]]),
        is_core,
    )


def assert_labels_between_radii(
    points: np.ndarray,
    labels: np.ndarray,
    min_radius: float,
    max_radius: float,
    min_points: int,
) -> None:
    """Assert that the clustering is no finer than DBSCAN at ``min_radius`` and no coarser than at ``max_radius``."""
    (fine_labels, fine_core), (coarse_labels, coarse_core) = dbscan(
        points, min_radius, min_points
    ), dbscan(points, max_radius, min_points)
    assert set(labels) - {-1} == set(range(labels.max() + 1))
    assert (labels[fine_labels >= 0] >= 0).all() and (
        labels[coarse_labels < 0] < 0
    ).all()
    assert all(
        len(set(labels[fine_core & (fine_labels == cluster)])) == 1
        for cluster in range(fine_labels.max() + 1)
    )
    assert all(
        len(set(coarse_labels[coarse_core & (labels == cluster)])) == 1
        for cluster in range(labels.max() + 1)
    )


def greedy_ward_heights(points: np.ndarray, adjacency: np.ndarray) -> list[float]:
    """Return the Ward merge heights from greedily merging the lowest-cost pair of adjacent clusters."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    heights = []
    costs = np.where(adjacency, pairwise_distances(points), np.inf)
    min_costs = costs.min(axis=1)
    for _ in range(len(points) - 1):
        a = min_costs.argmin()
        b = costs[a].argmin()
        heights.append(costs[a, b])
        centroids[a] = np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]])
        sizes[a] += sizes[b]
        neighbours = np.setdiff1d(
            np.flatnonzero(np.isfinite(costs[[a, b]]).any(axis=0)), [a, b]
        )
        costs[[a, b]] = costs[neighbours, b] = np.inf
        factor = 2 * sizes[a] * sizes[neighbours] / (sizes[a] + sizes[neighbours])
        costs[a, neighbours] = costs[neighbours, a] = np.sqrt(
            factor * ((centroids[neighbours] - centroids[a]) ** 2).sum(axis=1)
        )
        min_costs[[a, b, *neighbours]] = costs[[a, b, *neighbours]].min(axis=1)
    return heights


def assert_valid_tree(
    tree: list, points: np.ndarray, adjacency: np.ndarray, linkage: str
) -> None:
    """Assert that each merge joins adjacent clusters at the correct height, by their shortest edge for average linkage."""
    n = len(points)
    distances = pairwise_distances(points)
    edges = {
        a: {int(b): distances[a, b] for b in np.flatnonzero(adjacency[a])}
        for a in range(n)
    }
    members = {a: [a] for a in range(n)}
    assert sorted(merge.step for merge in tree) == list(range(n - 1))
    for step, left, right, height, size in sorted(tree):
        assert left < right and right in edges[left]
        left_members = members.pop(left)
        right_members = members.pop(right)
        members[n + step] = left_members + right_members
        assert size == len(left_members + right_members)
        if linkage == "ward":
            centroid_distance = np.linalg.norm(
                points[left_members].mean(axis=0) - points[right_members].mean(axis=0)
            )
            assert (
                abs(
                    height
                    - np.sqrt(2 * len(left_members) * len(right_members) / size)
                    * centroid_distance
                )
                < 1e-9
            )
        else:
            assert abs(height - edges[left][right]) < 1e-12
            assert height <= min(*edges[left].values(), *edges[right].values()) + 1e-12
        children = (
            (edges.pop(left), len(left_members)),
            (edges.pop(right), len(right_members)),
        )
        edges[n + step] = {}
        for neighbour in (children[0][0].keys() | children[1][0].keys()) - {
            left,
            right,
        }:
            weighted_lengths = [
                (lengths[neighbour], weight)
                for lengths, weight in children
                if neighbour in lengths
            ]
            edges[neighbour].pop(left, None)
            edges[neighbour].pop(right, None)
            mean = sum(length * weight for length, weight in weighted_lengths) / sum(
                weight for _, weight in weighted_lengths
            )
            edges[neighbour][n + step] = edges[n + step][neighbour] = mean


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def kmeans_labels(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run k-means to convergence from a single k-means++ initialization and return the labels."""
    centroids, labels = points[[rng.integers(len(points))]], None
    while True:
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if len(centroids) < k and sq_distances.min(axis=1).sum() > 1e-20:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(
                        points,
                        p=sq_distances.min(axis=1) / sq_distances.min(axis=1).sum(),
                    ),
                ]
            )
        elif np.array_equal(labels, labels := sq_distances.argmin(axis=1)):
            return labels
        else:
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(1)
    return min(
        within_cluster_sum_of_squares(points, kmeans_labels(points, k, rng))
        for _ in range(10)
    )


def assert_kmeans_near_optimal(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert that all k clusters exist, have converged and cost within 5% of the best of ten runs. Return the centroids."""
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert within_cluster_sum_of_squares(points, labels) <= 1.05 * best_kmeans_cost(
        points, k
    )
    return centroids


def em_step(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM iteration for a Gaussian mixture and return the updated responsibilities and log densities."""
    weighted_log_probs = []
    for weights in responsibilities.T + 1e-300:
        covariance = np.cov(points.T, aweights=weights, bias=True) + 1e-6 * np.eye(
            points.shape[1]
        )
        offsets = points - np.average(points, axis=0, weights=weights)
        sq_mahalanobis = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        weighted_log_probs.append(
            np.log(weights.mean())
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    log_density = np.logaddexp.reduce(weighted_log_probs)
    return np.exp(weighted_log_probs - log_density).T, log_density


def best_mixture_log_likelihood(points: np.ndarray, k: int) -> float:
    """Return the highest mean log-likelihood of ten Gaussian mixture fits initialized from k-means labels."""
    rng = np.random.default_rng(1)
    log_likelihoods = []
    for _ in range(10):
        responsibilities = np.eye(k)[kmeans_labels(points, k, rng)]
        history = [-np.inf]
        while len(history) < 2 or abs(history[-1] - history[-2]) > 1e-3:
            responsibilities, log_density = em_step(points, responsibilities)
            history.append(log_density.mean())
        log_likelihoods.append(history[-1])
    return max(log_likelihoods)


def silhouette_scores(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray | None = None
) -> np.ndarray:
    distances = pairwise_distances(points) if distances is None else distances
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (labels == label).sum() > 1:
            intra_dist = distances[i, labels == label].sum() / (
                (labels == label).sum() - 1
            )
            inter_dist = min(
                distances[i, labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[i] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if intra_dist or inter_dist
                else 0
            )
    return scores


def adjusted_rand_index(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the adjusted Rand index from its definition by comparing every pair of points."""
    pairs = np.triu_indices(len(a), 1)
    same_in_a, same_in_b = (
        np.equal.outer(np.asarray(labels), np.asarray(labels))[pairs]
        for labels in (a, b)
    )
    expected = same_in_a.sum() * same_in_b.mean() if len(same_in_a) else 0
    denominator = (same_in_a.sum() + same_in_b.sum()) / 2 - expected
    return (
        ((same_in_a & same_in_b).sum() - expected) / denominator if denominator else 1.0
    )
