"""Cumulative-link ordinal regression: P(grade > j) = sigmoid(score - threshold j), with one shared linear score."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values[i]`` at row ``rows[i]`` and column ``columns[i]``."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_dot(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first as is, the rest as softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def negative_log_likelihood(
    scores: np.ndarray, raw_thresholds: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood of the levels and its gradients w.r.t. the scores and raw thresholds."""
    edges = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)), which is numerically stable in the tails.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    gap_term = (1 - gap_factor) / gap_factor
    grad_lower = sigmoid(lower) + gap_term
    grad_upper = -sigmoid(-upper) - gap_term
    grad_thresholds = (
        np.bincount(levels, grad_lower, len(edges))
        + np.bincount(levels + 1, grad_upper, len(edges))
    )[1:-1]
    grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1], sigmoid(raw_thresholds[1:])]
    )
    return loss, -(grad_lower + grad_upper), grad_raw_thresholds


def fit_ordinal(
    features: CooMatrix,
    levels: np.ndarray,
    n_columns: int,
    lasso: float,
    ridge: float,
    max_steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds for levels 0, 1, ..., each of which must occur in the data.

    Minimises the elastic-net penalised loss by accelerated proximal gradient descent. Columns are centred on the fly,
    and each parameter's step size is scaled by its curvature.
    """
    means = (
        features.transposed_dot(np.ones(features.n_rows), n_columns) / features.n_rows
    )
    centred_sum_squares = (
        np.bincount(features.columns, features.values**2, n_columns)
        - features.n_rows * means**2
    )
    curvature = np.concatenate(
        [centred_sum_squares + 1, np.full(levels.max(), features.n_rows / 10)]
    )
    is_weight = np.arange(len(curvature)) < n_columns

    def compute_smooth_loss(
        params: np.ndarray, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        loss, grad_scores, grad_raw_thresholds = negative_log_likelihood(
            scores, params[n_columns:], levels
        )
        return (
            loss + ridge / 2 * np.sum(params[:n_columns] ** 2),
            grad_scores,
            grad_raw_thresholds,
        )

    params, scores = np.zeros(len(curvature)), np.zeros(features.n_rows)
    lookahead = params
    lookahead_scores = scores
    step_size = 1.0
    for step in range(max_steps):
        loss, grad_scores, grad_raw_thresholds = compute_smooth_loss(
            lookahead, lookahead_scores
        )
        grad_weights = (
            features.transposed_dot(grad_scores, n_columns)
            - means * grad_scores.sum()
            + ridge * lookahead[:n_columns]
        )
        gradient = np.concatenate([grad_weights, grad_raw_thresholds])
        while True:
            new_params = lookahead - step_size * gradient / curvature
            new_params = np.sign(new_params) * np.maximum(
                np.abs(new_params) - is_weight * step_size * lasso / curvature, 0
            )
            new_scores = features.dot(new_params) - np.sum(
                means * new_params[:n_columns]
            )
            delta = new_params - lookahead
            loss_bound = loss + np.sum(
                gradient * delta + curvature * delta**2 / (2 * step_size)
            )
            if compute_smooth_loss(new_params, new_scores)[0] <= loss_bound + 1e-9:
                break
            step_size /= 2
        momentum = step / (step + 3)
        lookahead = new_params + momentum * (new_params - params)
        lookahead_scores = new_scores + momentum * (new_scores - scores)
        params, scores, step_size = new_params, new_scores, step_size * 1.1
        if np.abs(delta).max() < 1e-6:
            break
    return params[:n_columns], _to_ordered_thresholds(params[n_columns:]) + np.sum(
        means * params[:n_columns]
    )
