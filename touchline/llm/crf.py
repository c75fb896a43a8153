"""Batched decoding and training of a linear-chain conditional random field (CRF).

``emissions`` always has one row per label and one column per token, with the sequences
concatenated. ``transitions[a, b]`` scores the transition from label a to label b, and every
sequence starts with an implicit transition from label 0.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from touchline.llm.arrays import lengths_to_offsets, segment_positions

_LBFGS_HISTORY_SIZE = 20
_CONVERGENCE_TOLERANCE = 0.01


class SequenceBatch:
    """Variable-length sequences packed in time-major order, so each time step is vectorised.

    ``tokens`` indexes the first token of every sequence, then the second, and so on, with longer
    sequences first. The sequences that remain active are therefore always a prefix of a step.
    """

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        n_active = np.cumsum(np.bincount(lengths, minlength=2)[:0:-1])[::-1]
        self.tokens = starts[segment_positions(n_active)] + np.repeat(
            np.arange(len(n_active)), n_active
        )
        step_offsets = lengths_to_offsets(n_active).tolist()
        self._first = slice(0, step_offsets[1])
        # For each step after the first: slices of the predecessor tokens and the current tokens.
        self._links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                step_offsets, step_offsets[1:], step_offsets[2:]
            )
        ]

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's best path; ties go to the lower label."""
        scores = emissions.take(self.tokens, axis=1)
        scores[:, self._first] += transitions[0][:, None]
        for prev, curr in self._links:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )

        # Recomputing the chosen label's best predecessor is cheaper than storing all backpointers.
        path = scores.argmax(axis=0)
        for prev, curr in reversed(self._links):
            path[prev] = (scores[:, prev] + transitions[:, path[curr]]).argmax(axis=0)
        return self._in_given_order(path)

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return label marginals, expected transition counts and log Z."""
        max_emissions = emissions.max(axis=0)
        forward = np.exp(emissions - max_emissions).take(self.tokens, axis=1)
        exp_transitions = np.exp(transitions)
        scales = np.empty(len(self.tokens))
        for prev, curr in [(None, self._first), *self._links]:
            forward[:, curr] *= (
                exp_transitions.T @ forward[:, prev]
                if prev
                else exp_transitions[0][:, None]
            )
            scales[curr] = forward[:, curr].sum(axis=0)
            forward[:, curr] /= scales[curr]

        marginals = forward.copy()
        counts = np.zeros_like(exp_transitions)
        for prev, curr in reversed(self._links):
            predicted = exp_transitions.T @ forward[:, prev]
            posterior_ratio = marginals[:, curr] / np.maximum(
                predicted, np.finfo(exp_transitions.dtype).tiny
            )
            counts += exp_transitions * (forward[:, prev] @ posterior_ratio.T)
            marginals[:, prev] = forward[:, prev] * (exp_transitions @ posterior_ratio)
        counts[0] += marginals[:, self._first].sum(axis=1)
        return (
            self._in_given_order(marginals),
            counts,
            np.log(scales).sum() + max_emissions.sum(),
        )

    def transition_counts(self, labels: np.ndarray, n_labels: int) -> np.ndarray:
        """Count the transitions between each pair of labels in labelled sequences."""
        path = labels[self.tokens]
        prev_labels = np.zeros_like(path)
        for prev, curr in self._links:
            prev_labels[curr] = path[prev]
        return np.bincount(
            prev_labels * n_labels + path, minlength=n_labels**2
        ).reshape(n_labels, -1)

    def _in_given_order(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[..., self.tokens] = values
        return restored


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, starting from the origin.

    ``objective`` returns the function's value and gradient.
    """
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.abs(gradient).max() < _CONVERGENCE_TOLERANCE:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the stored steps and gradient differences."""
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
