"""Tests for multi-pass hierarchical clustering against sequential reference implementations."""

import numpy as np
import pytest
from segmentry.operators.divisive import bisecting_kmeans
from tests.brute_force import as_points, within_cluster_sum_of_squares


def test_bisecting_kmeans_stops_at_number_of_distinct_points(spark):
    vectors = np.repeat([[0.0, 0.0], [1.0, 0.0], [9.0, 9.0]], [5, 3, 1], axis=0)
    labels_by_k = (
        bisecting_kmeans(as_points(spark, vectors), 5)
        .toPandas()
        .pivot(index="id", columns="k", values="segment")
    )
    assert labels_by_k.to_dict("list") == {2: [0] * 8 + [1], 3: [0] * 5 + [2] * 3 + [1]}
