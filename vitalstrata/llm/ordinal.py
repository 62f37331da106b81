"""Fit a cumulative-link ordinal regression model to a bounded sample of sparse rows by L1-penalised maximum likelihood.

The penalty keeps nearly all weights at zero, so each pass fits only an active set: features with a nonzero weight
plus those whose gradient most exceeds the penalty. The full matrix is only ever read one block at a time.
"""

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_PASSES = 4
_FEATURES_PER_PASS = 3_000
_STEPS_PER_PASS = 50
_BOUNDARY_SHARE = 0.7

# A sparse matrix block in COO format: row indices, feature indices and values.
SparseBlock = tuple[np.ndarray, np.ndarray, np.ndarray]
# Returns a fresh iterable over all blocks of a matrix on each call.
BlockedMatrix = Callable[[], Iterable[SparseBlock]]
# Returns the objective value and gradient at a point.
SmoothObjective = Callable[[np.ndarray], tuple[float, np.ndarray]]
# Maps cuts and scores to the loss and its gradients with respect to both.
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]
LbfgsHistory = deque[tuple[np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit(
    iter_blocks: BlockedMatrix,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
    min_level: int = 0,
) -> tuple[np.ndarray, ...]:
    """Fit the model and return the thresholds, the indices of features with nonzero weights, and those weights.

    Feature indices must be less than `num_features`. `levels` has one label per row, numbered from 0 without gaps.

    If `min_level` splits the levels into two classes, the objective is a weighted sum of the ordinal loss and the
    binary loss at that boundary. Both estimate the same model, but when a single score cannot separate all levels,
    the binary term prioritises the decision boundary that matters.
    """

    def compute_loss(
        cuts: np.ndarray, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        ordinal_terms = _ordinal_loss(cuts, scores, levels)
        if not 0 < min_level <= len(cuts):
            return ordinal_terms
        term_pairs = zip(
            ordinal_terms, _binary_loss(cuts, scores, levels, min_level), strict=True
        )
        return tuple(
            (1 - _BOUNDARY_SHARE) * ordinal + _BOUNDARY_SHARE * binary
            for ordinal, binary in term_pairs
        )

    cuts, features, weights = np.zeros(levels.max()), np.zeros(0, np.int64), np.zeros(0)
    scores = np.zeros(len(levels))
    for _ in range(_PASSES):
        score_grad = compute_loss(cuts, scores)[2]
        weight_grad = np.zeros(num_features, np.float32)
        for rows, columns, values in iter_blocks():
            np.add.at(
                weight_grad, columns, (score_grad[rows] * values).astype(np.float32)
            )
        candidates = np.flatnonzero(np.abs(weight_grad) > penalty)
        top_candidates = candidates[
            np.argsort(-np.abs(weight_grad[candidates]), kind="stable")[
                :_FEATURES_PER_PASS
            ]
        ]
        features = np.concatenate((features, np.setdiff1d(top_candidates, features)))
        initial_params = np.concatenate(
            (cuts, weights, np.zeros(len(features) - len(weights)))
        )
        cuts, weights, scores = _fit_features(
            _select_features(iter_blocks(), features, num_features),
            levels,
            compute_loss,
            initial_params,
            penalty,
        )
        features = features[weights != 0]
        weights = weights[weights != 0]
    return _cuts_to_thresholds(cuts), features, weights


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    """Convert `cuts` (the lowest threshold, then log increments) to thresholds. This encoding keeps them ordered."""
    return np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:].clip(-20, 20)))))


def _ordinal_loss(
    cuts: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the cuts and each row's score."""
    edges = np.concatenate(([-np.inf], _cuts_to_thresholds(cuts), [np.inf]))
    upper = edges[levels + 1] - scores
    lower = edges[levels] - scores
    width = np.diff(edges)[levels]
    width_factor = -np.expm1(-width)
    loss = (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width_factor)
    ).sum()
    upper_grad = -sigmoid(-upper) - np.exp(-width) / width_factor
    lower_grad = sigmoid(lower) + np.exp(-width) / width_factor
    threshold_grad = (
        np.bincount(levels, upper_grad)[:-1] + np.bincount(levels, lower_grad)[1:]
    )
    cut_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        ([1], np.diff(edges[1:-1]))
    )
    return loss, cut_grad, -(upper_grad + lower_grad)


def _binary_loss(
    cuts: np.ndarray, scores: np.ndarray, levels: np.ndarray, min_level: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the logistic loss and gradients for the label `levels >= min_level`, in the same form as `_ordinal_loss`."""
    thresholds = _cuts_to_thresholds(cuts)
    is_positive = levels >= min_level
    margins = scores - thresholds[min_level - 1]
    score_grad = sigmoid(margins) - is_positive
    cut_grad = (
        -score_grad.sum()
        * np.concatenate(([1], np.diff(thresholds)))
        * (np.arange(len(cuts)) < min_level)
    )
    return (
        np.logaddexp(0, np.where(is_positive, -margins, margins)).sum(),
        cut_grad,
        score_grad,
    )


def _select_features(
    blocks: Iterable[SparseBlock], features: np.ndarray, num_features: int
) -> list[SparseBlock]:
    """Filter `blocks` to the columns in `features`, reindexed by their position in that array."""
    index_map = np.full(num_features, -1, np.int32)
    index_map[features] = np.arange(len(features))
    selected_blocks = []
    for rows, columns, values in blocks:
        mask = index_map[columns] >= 0
        selected_blocks.append((rows[mask], index_map[columns[mask]], values[mask]))
    return selected_blocks


def _fit_features(
    blocks: list[SparseBlock],
    levels: np.ndarray,
    loss_fn: Loss,
    initial_params: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Optimise from `initial_params` and return the fitted cuts, weights and row scores."""
    num_cuts = levels.max()
    num_features = len(initial_params) - num_cuts

    def compute_scores(weights: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(rows, weights.take(columns) * values, len(levels))
            for rows, columns, values in blocks
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, cut_grad, score_grad = loss_fn(
            params[:num_cuts], compute_scores(params[num_cuts:])
        )
        block_grads = (
            np.bincount(columns, score_grad.take(rows) * values, num_features)
            for rows, columns, values in blocks
        )
        return loss, np.concatenate((cut_grad, sum(block_grads)))

    solution = _minimise(
        loss_and_gradient,
        initial_params,
        np.repeat([0, penalty], [num_cuts, num_features]),
    )
    return solution[:num_cuts], solution[num_cuts:], compute_scores(solution[num_cuts:])


def _minimise(
    objective: SmoothObjective, params: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise objective(x) + l1 . |x| with OWL-QN, the orthant-wise quasi-Newton method (Andrew and Gao, 2007)."""
    value, gradient = objective(params)
    value += l1 @ np.abs(params)
    history: LbfgsHistory = deque(maxlen=16)
    for _ in range(_STEPS_PER_PASS):
        pseudo_gradient = np.where(
            params != 0,
            gradient + l1 * np.sign(params),
            gradient - gradient.clip(-l1, l1),
        )
        if not pseudo_gradient.any():
            break
        direction = _lbfgs_direction(pseudo_gradient, history)
        orthant = np.sign(np.where(params != 0, params, -pseudo_gradient))
        for step_size in 0.5 ** np.arange(30):
            new_params = params + step_size * direction
            new_params[(l1 > 0) & (np.sign(new_params) != orthant)] = 0
            new_value, new_gradient = objective(new_params)
            new_value += l1 @ np.abs(new_params)
            if new_value < value + 1e-4 * min(
                pseudo_gradient @ (new_params - params), 0
            ):
                break
        else:
            break
        if (new_params - params) @ (new_gradient - gradient) > 1e-12:
            history.append(
                (
                    new_params - params,
                    (new_gradient - gradient) * (new_params != params),
                )
            )
        params = new_params
        value = new_value
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: LbfgsHistory) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion over past parameter and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction
