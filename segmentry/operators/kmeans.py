"""Batched k-means over multiple sets, values of k and random starts.

Every start is initialized with greedy k-means++ and run to convergence on the full data. Fitting each with its own
sequence of jobs would scan the points thousands of times, so all fits share the same passes.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from segmentry.functions.arrays import (
    iter_cache_slices,
    iter_group_indices,
    to_vector_array,
)
from segmentry.functions.geometry import augment_queries, augment_targets, distances
from segmentry.functions.hashing import mix
from segmentry.operators.points import Points, repeated_passes, with_computed_columns

log = logging.getLogger(__name__)

N_STARTS = 10
MAX_ITERATIONS = 300
SEED = 42
# A fit has converged when at most this fraction of its points would be reassigned to another segment.
CONVERGENCE_TOLERANCE = 0.001

# Each initial centre after the first is the best of this many sampled candidates.
_N_CANDIDATES = 3
# Centres closer than this cannot be distinguished by the fast dot-product form of the distance.
_CLOSE_CENTRE_THRESHOLD = 1e-4
# The dot-product form loses too much precision for squared distances below this fraction of the squared norm.
_SMALL_COST_THRESHOLD = 1e-6


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model. Points belong to the nearest of the ``centres``; the other fields describe the resulting segments."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def within_inertia(self) -> float:
        """The mean squared distance from each point to its segment's mean."""
        return self.cost / float(self.sizes.sum())

    @property
    def between_variances(self) -> np.ndarray:
        """The variance of the segment means along each axis, weighted by segment size."""
        offsets = self.means - self.means[0]
        offsets -= np.average(offsets, axis=0, weights=self.sizes)
        return np.average(offsets**2, axis=0, weights=self.sizes)

    @property
    def total_inertia(self) -> float:
        """The mean squared distance to the overall mean."""
        return self.within_inertia + float(self.between_variances.sum())

    @property
    def r2(self) -> float | None:
        return (
            1 - self.within_inertia / self.total_inertia if self.total_inertia else None
        )

    def largest_first(self) -> "KMeansFit":
        order = np.lexsort((*self.means.round(9).T, -self.sizes))
        order = order[self.sizes[order] > 0]
        return KMeansFit(
            self.centres[order], self.means[order], self.sizes[order], self.cost
        )


def nearest_centre(spots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return (
        np.stack([distances(spots, centre) for centre in centres])
        .argmin(axis=0)
        .astype(np.int32)
    )


def _nearest_centre_fast(spots: np.ndarray, centres: np.ndarray) -> np.ndarray:
    if np.count_nonzero(
        distances(centres[:, None], centres) < _CLOSE_CENTRE_THRESHOLD
    ) > len(centres):
        return nearest_centre(spots, centres)
    scores = centres @ spots.T - 0.5 * (centres**2).sum(axis=1, keepdims=True)
    labels = np.zeros(len(spots), np.int32)
    best_scores = scores[0]
    for label in range(1, len(centres)):
        np.maximum(labels, (scores[label] > best_scores) * np.int32(label), out=labels)
        np.maximum(best_scores, scores[label], out=best_scores)
    return labels


def compute_membership(
    spots: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's segment label and the one-hot membership matrix, with one row per segment."""
    labels = _nearest_centre_fast(spots, centres)
    return labels, (np.arange(len(centres), dtype=np.int32)[:, None] == labels).astype(
        float
    )


def _members(rows: np.ndarray, stacked_centres: np.ndarray) -> np.ndarray:
    """Return a boolean membership array indexed by (model, segment, point), for models with the same k.

    ``rows`` holds each point's coordinates, followed by 1.
    """
    n_models, k, _ = stacked_centres.shape
    coefficients = np.dstack(
        [stacked_centres, -0.5 * (stacked_centres**2).sum(axis=2)]
    ).reshape(n_models * k, -1)
    membership = np.empty((n_models, k, len(rows)), dtype=bool)
    for chunk in iter_cache_slices(len(rows), len(coefficients)):
        scores = (coefficients @ rows[chunk].T).reshape(n_models, k, -1)
        np.equal(scores, scores.max(axis=1, keepdims=True), out=membership[:, :, chunk])
    n_close = (
        distances(stacked_centres[:, :, None], stacked_centres[:, None])
        < _CLOSE_CENTRE_THRESHOLD
    ).sum(axis=(1, 2))
    for model_index, centres in enumerate(stacked_centres):
        if n_close[model_index] > k or np.count_nonzero(membership[model_index]) != len(
            rows
        ):
            membership[model_index] = np.arange(k)[:, None] == _nearest_centre_fast(
                rows[:, :-1], centres
            )
    return membership


def _compute_costs(
    spots: np.ndarray, queries: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the points' squared distances, one row per centre. ``queries`` is ``augment_queries(spots)`` transposed."""
    targets = augment_targets(centres)
    costs = targets @ queries
    centre_indices, point_indices = np.divmod(
        np.flatnonzero(costs <= _SMALL_COST_THRESHOLD * targets[:, -1:]), len(spots)
    )
    costs[centre_indices, point_indices] = (
        distances(spots[point_indices], centres[centre_indices]) ** 2
    )
    return costs


def _evaluate_candidates(
    models: Sequence[tuple], spots: np.ndarray, lots: np.ndarray
) -> Iterator[np.ndarray]:
    """For each (centres, candidates, salts), yield each candidate's cost as the next centre and the samples to follow it.

    Points are sampled in proportion to their cost by taking the largest sampling key: the cost divided by an
    exponential random variate. Each row holds a candidate's cost, then the key and coordinates of one sampled point.
    """
    queries = np.ascontiguousarray(augment_queries(spots).T)
    for centres, candidates, salts in models:
        costs = (
            _compute_costs(spots, queries, candidates)
            if len(candidates)
            else np.ones((_N_CANDIDATES, len(spots)))
        )
        if len(centres):
            np.minimum(
                costs, _compute_costs(spots, queries, centres).min(axis=0), out=costs
            )
        uniforms = (
            (mix(lots ^ salts[:, None]) >> np.uint64(12)).view(np.int64) + 0.5
        ) * 2.0**-52
        sampling_keys = (costs[:, None] / -np.log(uniforms)).reshape(
            _N_CANDIDATES**2, -1
        )
        sampled_indices = sampling_keys.argmax(axis=1)
        max_keys = sampling_keys[np.arange(len(sampled_indices)), sampled_indices]
        yield np.column_stack(
            [
                np.repeat(costs.sum(axis=1), _N_CANDIDATES),
                max_keys,
                spots[sampled_indices],
            ]
        )


def _merge_trials(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    one = one.reshape(_N_CANDIDATES**2, -1)
    other = other.reshape(_N_CANDIDATES**2, -1)
    samples = np.where(one[:, 1:2] >= other[:, 1:2], one[:, 1:], other[:, 1:])
    return np.column_stack([one[:, 0] + other[:, 0], samples]).ravel()


def _init_kmeans_plus_plus(
    points: Points, scan: Callable, n_centres: Mapping[tuple[int, int], int], seed: int
) -> dict[tuple, np.ndarray]:
    """Run greedy k-means++ (Arthur and Vassilvitskii 2007) for each (set id, start), with one pass per centre.

    The first k centres are a valid initialization for any k. Fewer than ``n_centres`` are returned if there are too few
    distinct points. Starts beyond ``N_STARTS`` are meant to add diversity, so they always take the first candidate.
    """
    centres = dict.fromkeys(n_centres, np.empty((0, points.dimensions)))
    candidates, step = dict(centres), 0
    while candidates:
        salts = {
            key: np.random.SeedSequence([seed, key[1], step]).generate_state(
                _N_CANDIDATES, np.uint64
            )
            for key in candidates
        }
        models = [
            (key[0], (centres[key], candidates[key], salts[key])) for key in candidates
        ]
        for key, trials in zip(
            salts, scan(models, _evaluate_candidates, _merge_trials)
        ):
            trials = trials.reshape(_N_CANDIDATES, _N_CANDIDATES, -1)
            best = np.argmax(trials[:, 0, 0] <= trials[:, 0, 0].min() * (1 + 1e-9))
            centres[key] = np.vstack(
                [centres[key], candidates.pop(key)[best : best + 1]]
            )
            if len(centres[key]) < n_centres[key] and trials[best, 0, 0] > 0:
                # The first centre is a single sample; choosing it greedily would put every start near the mean.
                is_greedy = step > 0 and key[1] < N_STARTS
                candidates[key] = trials[best, np.arange(_N_CANDIDATES) * is_greedy, 2:]
        step += 1
    return centres


def _run_lloyd_step(models: Sequence[tuple], spots: np.ndarray, _) -> list[np.ndarray]:
    """For each (centres, previous centres), return the number of reassigned points and the segment sizes and sums.

    Models with the same k are batched into the same matrix multiplications.
    """
    rows = np.column_stack([spots, np.ones(len(spots))])
    results = [None] * len(models)
    for k, model_indices in iter_group_indices(
        np.array([len(centres) for centres, _ in models])
    ):
        membership = _members(rows, np.array([models[i][0] for i in model_indices]))
        masks = membership.reshape(-1, len(rows))
        sums = sum(
            masks[:, chunk].astype(float) @ rows[chunk]
            for chunk in iter_cache_slices(len(rows), len(masks))
        )
        prev_centres = {
            i: models[i][1] for i in model_indices if models[i][1] is not None
        }
        prev_membership = (
            dict(
                zip(prev_centres, _members(rows, np.array(list(prev_centres.values()))))
            )
            if prev_centres
            else {}
        )
        for i, model_membership, totals in zip(
            model_indices, membership, sums.reshape(len(model_indices), k, -1)
        ):
            n_unchanged = (
                np.count_nonzero(model_membership & prev_membership[i])
                if i in prev_membership
                else 0
            )
            results[i] = np.concatenate(
                [[len(rows) - n_unchanged], totals[:, -1], totals[:, :-1].ravel()]
            )
    return results


def _compute_cluster_stats(
    models: Sequence[np.ndarray], spots: np.ndarray, _
) -> Iterator[np.ndarray]:
    """For each set of centres, yield the sum of squared distances, the segment sizes and the summed offsets."""
    for centres in models:
        labels, membership = compute_membership(spots, centres)
        offsets = spots - centres[labels]
        yield np.r_[
            np.vdot(offsets, offsets),
            membership.sum(axis=1),
            (membership @ offsets).ravel(),
        ]


def _build_fit(centres: np.ndarray, measured: np.ndarray) -> KMeansFit:
    sizes = measured[1 : 1 + len(centres)]
    offsets = measured[1 + len(centres) :].reshape(centres.shape)
    shift = offsets / np.maximum(sizes, 1)[:, None]
    return KMeansFit(
        centres,
        centres + shift,
        sizes,
        max(float(measured[0] - np.vdot(shift, offsets)), 0.0),
    )


def _fill_empty_clusters(points: Points, means: np.ndarray, k: int) -> np.ndarray:
    """Repeatedly add the point farthest from ``means`` until there are k centres or no distinct points remain."""
    if len(means) == k:
        return means
    distances_df = with_computed_columns(
        points.frame,
        "gap double",
        lambda _, x: [distances(x, means[nearest_centre(x, means)])],
    )
    farthest = distances_df.selectExpr("max(struct(gap, vec))").collect()[0][0]
    return (
        _fill_empty_clusters(points, np.vstack([means, farthest.vec]), k)
        if farthest.gap > 1e-13
        else means
    )


def run_kmeans_starts(
    points: Points,
    scan: Callable,
    ks: Mapping[int, Sequence[int]],
    seed: int = SEED,
    n_starts: int = N_STARTS,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> dict[tuple[int, int, int], np.ndarray]:
    """Return the final centres of each start, keyed by (set id, k, start). ``scan`` comes from ``repeated_passes``."""
    n_centres = {
        (set_id, start): max(ks[set_id])
        for set_id, n in points.sizes.items()
        if n
        for start in range(n_starts)
    }
    initial_centres = _init_kmeans_plus_plus(points, scan, n_centres, seed)
    fitted_centres = {
        (set_id, k, start): centres[:k]
        for (set_id, start), centres in initial_centres.items()
        for k in ks[set_id]
    }
    unconverged = {key: (centres, None) for key, centres in fitted_centres.items()}
    for _ in range(MAX_ITERATIONS):
        if not unconverged:
            break
        for key, stats in zip(
            list(unconverged),
            scan(
                [(key[0], model) for key, model in unconverged.items()], _run_lloyd_step
            ),
        ):
            centres, _ = unconverged.pop(key)
            if stats[0] > tolerance * points.sizes[key[0]]:
                sizes = stats[1 : 1 + len(centres)]
                totals = stats[1 + len(centres) :].reshape(centres.shape)
                fitted_centres[key], means = (
                    centres,
                    totals[sizes > 0] / sizes[sizes > 0, None],
                )
                unconverged[key] = (
                    (means, centres)
                    if sizes.all()
                    else (
                        _fill_empty_clusters(points.only(key[0]), means, len(sizes)),
                        None,
                    )
                )
    if unconverged:
        log.warning(
            "K-means stopped at %d iterations for (set, k, start) in %s",
            MAX_ITERATIONS,
            sorted(unconverged),
        )
    return dict(sorted(fitted_centres.items()))


def fit_kmeans(
    points: Points,
    ks: Mapping[int, Sequence[int]],
    seed: int = SEED,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> dict[tuple[int, int], KMeansFit]:
    """Return the best fit of ``N_STARTS`` starts for each set and each of its values of k, keyed by (set id, k).

    Segments are numbered by descending size. A set with fewer than k distinct points gets one segment per distinct point.
    """
    with repeated_passes(points) as scan:
        centres_by_start = run_kmeans_starts(
            points, scan, ks, seed, N_STARTS, tolerance
        )
        cluster_stats = scan(
            [(key[0], centres) for key, centres in centres_by_start.items()],
            _compute_cluster_stats,
        )
    best_fits = {}
    for key, fit in zip(
        centres_by_start, map(_build_fit, centres_by_start.values(), cluster_stats)
    ):
        if key[:2] not in best_fits or fit.cost < best_fits[key[:2]].cost * (1 - 1e-9):
            best_fits[key[:2]] = fit
    return {key: fit.largest_first() for key, fit in best_fits.items()}


def fit_per_set(
    points: Points, k: Mapping[int, int] | int, seed: int = SEED
) -> dict[int, KMeansFit]:
    """Fit one model per set and return the fits keyed by set id."""
    ks = {set_id: [k if isinstance(k, int) else k[set_id]] for set_id in points.sizes}
    return {set_id: fit for (set_id, _), fit in fit_kmeans(points, ks, seed).items()}


def assign_segments(points: Points, fits: Mapping[int, KMeansFit]) -> DataFrame:
    """Return the points with their ``segment`` and their ``distance`` to its mean."""

    def predict(set_id, spots):
        labels = nearest_centre(spots, fits[set_id].centres)
        return [labels, distances(spots, fits[set_id].means[labels])]

    return with_computed_columns(points.frame, "segment int, distance double", predict)


def assign_segments_per_k(
    frame: DataFrame, fits: Mapping[tuple[int, int], KMeansFit], ks: Sequence[int]
) -> DataFrame:
    """Add a ``labels`` array column holding each point's segment under the fit for each k."""

    def predict(set_id, spots):
        return [
            to_vector_array(
                np.column_stack(
                    [nearest_centre(spots, fits[set_id, k].centres) for k in ks]
                )
            )
        ]

    return with_computed_columns(frame, "labels array<int>", predict)
