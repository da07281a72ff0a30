"""Tests for k-means, mixture models, silhouette scores and t-SNE on data with a known structure."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc

from segmentry.operators import kmeans
from segmentry.operators import points as point_sets
from segmentry.operators.kmeans import assign_segments, fit_kmeans, fit_per_set
from tests import brute_force
from tests.brute_force import as_points, make_point_cloud


def make_blobs(n: int = 900, dimensions: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Return points from three well-separated clusters of unequal size, along with their true labels."""
    rng = np.random.default_rng(0)
    true_labels = rng.choice(3, n, p=[0.6, 0.3, 0.1])
    return (
        np.eye(dimensions)[true_labels] + rng.normal(0, 0.08, (n, dimensions)),
        true_labels,
    )


def make_labelled_points_df(spark, vectors: np.ndarray, *labelings: np.ndarray):
    rows = [
        (0, f"{i:06d}", vec, labels)
        for i, (vec, labels) in enumerate(
            zip(vectors.tolist(), np.transpose(labelings).tolist())
        )
    ]
    return spark.createDataFrame(
        rows, "set_id int, id string, vec array<double>, labels array<int>"
    )


def test_kmeans_fits_multiple_point_sets_in_shared_passes(spark, monkeypatch):
    monkeypatch.setattr(point_sets, "_DIRECT_PARTITIONS", 1)
    datasets = make_blobs()[0], np.random.default_rng(0).uniform(size=(2000, 5))
    points = as_points(spark, *datasets)
    fits = fit_per_set(points, {0: 3, 1: 6})
    assignments = assign_segments(points, fits).toPandas().sort_values("id")
    for set_id, (vectors, k) in enumerate(zip(datasets, (3, 6))):
        set_assignments = assignments[assignments.set_id == set_id]
        centroids = brute_force.assert_kmeans_near_optimal(
            vectors, set_assignments.segment.to_numpy(), k
        )
        np.testing.assert_allclose(
            set_assignments.distance,
            np.linalg.norm(vectors - centroids[set_assignments.segment], axis=1),
        )
        assert fits[set_id].within_inertia == pytest.approx(
            (set_assignments.distance**2).mean()
        )
        assert fits[set_id].total_inertia == pytest.approx(vectors.var(axis=0).sum())
    assert (
        assignments[assignments.set_id == 0].segment.tolist()
        == make_blobs()[1].tolist()
    )


def test_kmeans_finds_small_outlier_cluster_in_large_noisy_dataset(spark):
    true_labels = np.r_[np.arange(150_000) % 2, [2] * 4]
    vectors = np.abs(np.random.default_rng(0).normal(0, 0.003, (len(true_labels), 11)))
    vectors[true_labels == 1, 0] += 0.9
    vectors[true_labels == 2] = 1
    (fit,) = fit_per_set(as_points(spark, vectors), 3).values()
    assert fit.sizes.tolist() == [75_000, 75_000, 4]
    assert fit.cost == pytest.approx(
        brute_force.within_cluster_sum_of_squares(vectors, true_labels)
    )


def test_kmeans_returns_one_cluster_per_distinct_point_when_k_is_large_enough(spark):
    vectors = np.full((3000, 2), 0.1)
    vectors[[5, 6, 7], 0] = 0.1 + 1e-8, 0.7, 0.9
    fits = fit_kmeans(as_points(spark, vectors), {0: [4, 9]})
    assert fits[0, 4].sizes.tolist() == fits[0, 9].sizes.tolist() == [2997, 1, 1, 1]


def test_kmeans_on_identical_points_has_zero_inertia_and_undefined_r2(spark):
    (fit,) = fit_per_set(as_points(spark, np.full((50, 3), 0.1)), 3).values()
    assert (fit.sizes.tolist(), fit.total_inertia, fit.r2) == ([50], 0, None)


def test_kmeans_does_not_depend_on_row_order(spark):
    points = as_points(spark, make_point_cloud(n=900))
    reordered = replace(points, frame=points.frame.orderBy(desc("id")).repartition(5))
    np.testing.assert_allclose(
        fit_per_set(points, 7)[0].centres, fit_per_set(reordered, 7)[0].centres
    )


def test_batched_assignment_matches_nearest_centre_with_ties_and_close_centres():
    vectors = np.random.default_rng(0).integers(0, 5, (20_000, 2)).astype(float)
    stacked_centres = np.array(
        [
            [[0, 0], [2, 0], [4, 4]],
            [[0.3, 0.1], [2.2, 3.9], [3.7, 1]],
            [[1, 1 + 1e-9], [1, 1], [4, 0.1]],
        ]
    )
    memberships = kmeans._members(
        np.column_stack([vectors, np.ones(len(vectors))]), stacked_centres
    )
    for centres, membership in zip(stacked_centres, memberships):
        assert np.array_equal(
            membership, np.arange(3)[:, None] == kmeans.nearest_centre(vectors, centres)
        )
