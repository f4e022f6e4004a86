"""Batched Viterbi decoding. Each time step is vectorized over all sequences that are still active."""

from collections.abc import Callable

import numpy as np

StepFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def make_transition_step(transitions: np.ndarray) -> StepFunction:
    """Build the step function for a dense transition matrix (rows: previous label, columns: next label)."""

    def step_fn(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_scores = scores[:, None, :] + transitions.T
        return candidate_scores.max(axis=2), candidate_scores.argmax(axis=2)

    return step_fn


def make_switch_penalty_step(num_labels: int, penalty: float) -> StepFunction:
    """Build a step function where changing label costs ``penalty`` and keeping it is free. Runs in O(num_labels)."""
    label_ids = np.arange(num_labels)

    def step_fn(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best_labels = scores.argmax(axis=1)
        switch_scores = scores[np.arange(len(scores)), best_labels][:, None] - penalty
        return np.maximum(scores, switch_scores), np.where(
            scores >= switch_scores, label_ids, best_labels[:, None]
        )

    return step_fn


def decode_best_paths(
    emissions: np.ndarray,
    offsets: np.ndarray,
    step_fn: StepFunction,
    start_scores: np.ndarray | float = 0.0,
    end_scores: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the label at each position on the highest-scoring path of its sequence.

    ``emissions`` has one row per position and one column per label. ``step_fn`` maps the current path scores to
    each label's best incoming score and its backpointer. ``start_scores`` and ``end_scores`` are the scores for
    starting and ending a sequence with each label.
    """
    labels = np.zeros(len(emissions), np.int16)
    if not len(emissions):
        return labels
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max())
    ).tolist()

    backpointers = np.zeros(emissions.shape, np.int16)
    scores = emissions[starts[: active_counts[0]]].astype(np.float64) + start_scores
    for step, count in enumerate(active_counts[1:], 1):
        positions = starts[:count] + step
        best_scores, backpointers[positions] = step_fn(scores[:count])
        scores[:count] = best_scores + emissions.take(positions, axis=0)

    current_labels = (scores + end_scores).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        count = active_counts[step]
        positions = starts[:count] + step
        labels[positions] = current_labels[:count]
        current_labels[:count] = backpointers[positions, current_labels[:count]]
    return labels
