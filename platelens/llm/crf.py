"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated in one feature matrix. ``lengths`` gives each one's row count (at least 1).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from platelens.llm.blocks import expand_runs, lengths_to_offsets

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6


class LinearChainCRF(NamedTuple):
    """A CRF with emission ``weights`` for label 1; ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of label 1, given its whole sequence."""
        _, forward, backward = self.messages(features, lengths)
        joint = forward + backward
        return np.exp(joint[:, 1] - np.logaddexp(joint[:, 0], joint[:, 1]))

    def messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the emission, forward and backward log scores for each row and label."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        _, positions = expand_runs(lengths)
        sorted_rows = np.argsort(positions, kind="stable")
        timesteps = np.split(
            sorted_rows, lengths_to_offsets(np.bincount(positions))[1:-1]
        )[1:]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in timesteps:
            path_scores = forward[rows - 1, :, None] + self.transitions
            forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(timesteps):
            path_scores = (emissions[rows] + backward[rows])[:, None] + self.transitions
            backward[rows - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        return emissions, forward, backward


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularization."""
    sequence_ids, positions = expand_runs(lengths)
    transition_rows = np.flatnonzero(positions)
    observed_transitions = np.bincount(
        2 * labels[transition_rows - 1] + labels[transition_rows], minlength=4
    )
    observed = np.concatenate([labels @ features, observed_transitions])

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions, forward, backward = build_model(parameters).messages(
            features, lengths
        )
        log_normalizers = np.logaddexp.reduce(
            forward[lengths_to_offsets(lengths)[1:] - 1], axis=1
        )
        backward -= log_normalizers[sequence_ids, None]
        pair_scores = (
            forward[transition_rows - 1, :, None]
            + (emissions + backward)[transition_rows, None]
        )
        expected_transitions = np.exp(
            pair_scores + build_model(parameters).transitions
        ).sum(axis=0)
        expected_features = np.exp(forward[:, 1] + backward[:, 1]) @ features
        expected = np.concatenate([expected_features, expected_transitions.ravel()])
        loss = (
            log_normalizers.sum()
            - parameters @ observed
            + _L2_PENALTY * parameters @ parameters / 2
        )
        return loss, expected - observed + _L2_PENALTY * parameters

    return build_model(_minimise(compute_loss_and_gradient, np.zeros(len(observed))))


def _minimise(
    objective: Callable[[np.ndarray], tuple], parameters: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(parameters)
    history = []
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        step = -_quasi_newton_step(gradient, history[-_LBFGS_HISTORY_SIZE:])
        while (trial := objective(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        improvement, parameters, (loss, gradient) = (
            loss - trial[0],
            parameters + step,
            trial,
        )
        if improvement <= _TOLERANCE * loss:
            break
    return parameters


def _quasi_newton_step(gradient: np.ndarray, history: list[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
