"""Tests for how the model comparison is planned and partitioned on large inputs."""

import re

import numpy as np

from segmentry.operators import cells
from tests.brute_force import as_points


def test_cells_share_partitions_when_they_far_outnumber_cores(spark, monkeypatch):
    monkeypatch.setattr(cells, "_POINTS_PER_TASK", 10)
    n_cores = spark.sparkContext.defaultParallelism
    points = as_points(spark, np.random.default_rng(0).uniform(size=(200 * n_cores, 2)))
    partitioning = cells.Cells.split(points, points.frame, 20)
    assert n_cores < partitioning.partitions < len(partitioning.boxes.cell) / 2
