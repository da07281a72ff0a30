"""Top-down hierarchical clustering by repeated two-means (bisecting k-means, Steinbach et al. 2000)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from segmentry.functions.arrays import to_vector_array
from segmentry.functions.literals import is_in_sql
from segmentry.operators.kmeans import SEED, fit_kmeans, nearest_centre
from segmentry.operators.points import Points, with_computed_columns

# A split is never revised, so the last few reassignments are not worth further iterations.
_CONVERGENCE_TOLERANCE = 0.02


def _assign_levels(
    vectors: np.ndarray, splits: Sequence[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return each point's segment before the first split and after each split."""
    levels = np.zeros((len(vectors), len(splits) + 1), dtype=np.int32)
    for level, (segment, centres) in enumerate(splits, start=1):
        is_reassigned = (levels[:, level - 1] == segment) & (
            nearest_centre(vectors, centres) == 1
        )
        levels[:, level] = np.where(is_reassigned, level, levels[:, level - 1])
    return levels


def _with_levels(points: Points, splits: tuple) -> DataFrame:
    return with_computed_columns(
        points.frame,
        "levels array<int>",
        lambda _, vectors: [to_vector_array(_assign_levels(vectors, splits))],
    )


def bisecting_kmeans(points: Points, max_segments: int, seed: int = SEED) -> DataFrame:
    """Return nested segmentations of a single set: ``k``, ``id`` and ``segment`` for k from 2 to ``max_segments``.

    Each level splits the segment whose bisection reduces the variance most. The larger child keeps the segment id.
    """
    splits, candidate_fits, pending_sizes = (
        (),
        {},
        {0: points.total} if points.total else {},
    )
    while pending_sizes and len(splits) + 1 < max_segments:
        segments = _with_levels(points, splits).selectExpr(
            f"levels[{len(splits)}] AS set_id", "id", "vec"
        )
        pending_points = Points(
            segments.filter(is_in_sql("set_id", pending_sizes)),
            pending_sizes,
            points.dimensions,
        )
        fits = fit_kmeans(
            pending_points,
            dict.fromkeys(pending_sizes, [2]),
            seed,
            _CONVERGENCE_TOLERANCE,
        )
        candidate_fits |= {
            segment: fit for (segment, _), fit in fits.items() if len(fit.sizes) == 2
        }
        if not candidate_fits:
            break
        gains = {
            segment: fit.between_variances.sum() * fit.sizes.sum()
            for segment, fit in candidate_fits.items()
        }
        segment = max(gains, key=gains.get)
        fit = candidate_fits.pop(segment)
        splits += ((segment, fit.centres),)
        pending_sizes = {segment: int(fit.sizes[0]), len(splits): int(fit.sizes[1])}
    levels = _with_levels(points, splits).selectExpr(
        "id", "posexplode(levels) AS (level, segment)"
    )
    return levels.filter("level > 0").selectExpr("level + 1 AS k", "id", "segment")
