"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for tagging rare spans.

Label 0 means "outside any span". Every sequence is implicitly padded with that label at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

from wattmend.llm.arrays import find_sequence_indices, find_run_offsets
from wattmend.llm.viterbi import decode_best_paths, make_transition_step

OUTSIDE_LABEL = 0

_SEQUENCES_PER_BATCH = 64
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 0.002
_IMPOSSIBLE_SCORE = -1000
_ROUNDING_TOLERANCE = 0.01


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with ``weights`` indexed by (feature, label) and ``transitions`` by (label, next label).

    In all methods, ``features`` is a matrix of feature ids with one row per feature type and one column per position.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        epochs: int,
    ) -> ChainCrf:
        """Maximise the L2-regularised log-likelihood of ``labels`` with AdaGrad. ``shape`` is the weights' shape."""
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        parameters = model.weights, model.transitions
        accumulators = [np.full(param.shape, 0.1) for param in parameters]
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        for _ in range(epochs):
            length_order = np.lexsort([rng.random(len(lengths)), lengths])
            for batch_start in rng.permutation(
                range(0, len(lengths), _SEQUENCES_PER_BATCH)
            ):
                batch = length_order[batch_start : batch_start + _SEQUENCES_PER_BATCH]
                gradients = model.gradients(
                    features, labels, offsets[batch], lengths[batch]
                )
                for param, gradient, accumulator in zip(
                    parameters, gradients, accumulators
                ):
                    gradient += _WEIGHT_DECAY * param
                    accumulator += gradient**2
                    param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def gradients(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of a batch's negative log-likelihood with respect to the weights and transitions.

        Each gradient is the expected counts minus the observed counts.
        """
        # Pad to a (step, sequence) grid. Padding before and after a sequence is fixed to the outside label.
        steps = np.arange(-1, lengths.max() + 1)[:, None]
        one_hot = np.eye(len(self.transitions))
        is_valid = (steps >= 0) & (steps < lengths)
        positions = (starts + steps)[is_valid]
        scores = self.weights[features[:, positions]].sum(axis=0)
        observed = np.tile(one_hot[OUTSIDE_LABEL], (*is_valid.shape, 1))
        forward = observed.copy()
        backward = np.ones_like(observed)
        exp_transitions = np.exp(self.transitions)
        observed[is_valid], forward[is_valid] = one_hot[labels[positions]], np.exp(
            scores - scores.max(axis=1, keepdims=True)
        )

        weighted_backward = forward.copy()
        for step in range(1, len(steps)):
            forward[step] *= forward[step - 1] @ exp_transitions
            scale = forward[step].sum(axis=1, keepdims=True)
            forward[step] /= scale
            weighted_backward[step] /= scale
        for step in reversed(range(1, len(steps))):
            weighted_backward[step] *= backward[step]
            backward[step - 1] = weighted_backward[step] @ exp_transitions.T

        def sum_transitions(source: np.ndarray, target: np.ndarray) -> np.ndarray:
            return (source[:-1].swapaxes(1, 2) @ target[1:]).sum(axis=0)

        feature_ids = features[:, positions].ravel()
        errors = (forward * backward - observed)[is_valid]
        label_gradients = [
            np.bincount(feature_ids, np.tile(error, len(features)), len(self.weights))
            for error in errors.T
        ]
        return np.stack(label_gradients, axis=1), exp_transitions * sum_transitions(
            forward, weighted_backward
        ) - sum_transitions(observed, observed)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for a batch of sequences.

        A span is on the best path only if it outscores the outside label. A position is pruned and labelled outside
        if no segment containing it could do so, even with the best-scoring labels and transitions. This pruning is
        exact, and Viterbi runs only on the remaining segments.
        """
        relative_weights = (self.weights - self.weights[:, [OUTSIDE_LABEL]]).astype(
            np.float32
        )
        emissions = relative_weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            emissions += relative_weights.take(feature_ids, axis=0)
        transition_gains = (
            self.transitions.max(axis=0)
            - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        ).astype(np.float32)
        max_gains = reduce(
            np.maximum,
            (emissions + transition_gains).T[1:],
            np.full(len(emissions), _IMPOSSIBLE_SCORE, np.float32),
        )
        prefix_sums = np.concatenate([[0], np.cumsum(max_gains, dtype=np.float64)])
        upper_bounds = (
            np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
            - np.minimum.accumulate(prefix_sums[:-1])
            + transition_gains[OUTSIDE_LABEL]
        )
        positions = np.flatnonzero(upper_bounds > -_ROUNDING_TOLERANCE)

        segment_offsets = find_run_offsets(
            positions - np.arange(len(positions)),
            find_sequence_indices(positions, offsets),
        )
        labels = np.full(len(max_gains), OUTSIDE_LABEL, np.int16)
        boundary_scores = (
            self.transitions[OUTSIDE_LABEL],
            self.transitions[:, OUTSIDE_LABEL],
        )
        labels[positions] = decode_best_paths(
            emissions[positions],
            segment_offsets,
            make_transition_step(self.transitions),
            *boundary_scores,
        )
        return labels
