"""Tests for nearest-neighbour search across many small cells against brute-force pairwise distances."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from segmentry.functions.geometry import PointIndex
from segmentry.operators.neighbours import NeighbourSearch
from tests.brute_force import pairwise_distances

# Sample from a few distinct values, some nearly equal, to produce a wide range of ties and near ties.
EDGE_CASE_POINTS = arrays(
    float,
    st.tuples(st.integers(1, 300), st.integers(1, 4)),
    elements=st.sampled_from([0, 1e-11, 3e-9, 0.15, 0.15 + 2e-9, 0.3, 1, 250]),
    fill=st.nothing(),
)


def collect_neighbours_by_set(
    points, n_neighbours: int, slack: float = 0.0
) -> dict[int, list]:
    rows = (
        NeighbourSearch.prepare(points, n_neighbours, slack)
        .of_all_points("neighbours", "distances")
        .collect()
    )
    rows.sort(key=lambda row: row.id)
    return {
        set_id: [row for row in rows if row.set_id == set_id] for set_id in points.sizes
    }


@given(EDGE_CASE_POINTS, st.integers(1, 40))
@settings(max_examples=60, deadline=None, database=None)
def test_point_index_matches_brute_force(vectors, n_neighbours):
    index = PointIndex(vectors)
    distances = pairwise_distances(vectors).round(9)
    _, neighbour_indices, _ = index.nearest(vectors, n_neighbours)
    assert (
        neighbour_indices.tolist()
        == np.argsort(distances, axis=1, kind="stable")[:, :n_neighbours]
        .ravel()
        .tolist()
    )
    weights = np.arange(len(vectors)) % 3 + 1
    assert (
        index.weight_within(vectors, 0.15, weights).tolist()
        == ((distances <= 0.15) @ weights).tolist()
    )
