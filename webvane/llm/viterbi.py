"""Batched Viterbi decoding."""

import numpy as np


def decode_best_paths(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    initial: np.ndarray | float = 0,
) -> np.ndarray:
    """Return the state at each step of each sequence's best path. Ties go to the lower state.

    `scores` has one row per step and one column per state, for concatenated sequences delimited by
    `offsets`. `transitions[a, b]` is added for a transition from a to b, and `initial` at the start.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    # Number of sequences still active at each step. They form a prefix of `longest_first`.
    num_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=1))
    )

    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[starts[: num_active[0]]] += initial
    for step in range(1, len(num_active)):
        rows = starts[: num_active[step]] + step
        candidate_scores = best_scores[rows - 1, :, None] + transitions
        backpointers[rows] = candidate_scores.argmax(axis=1)
        best_scores[rows] += candidate_scores.max(axis=1)

    states = best_scores.argmax(axis=1)
    for step in reversed(range(1, len(num_active))):
        rows = starts[: num_active[step]] + step
        states[rows - 1] = backpointers[rows, states[rows]]
    return states


def score_matrix(
    scores: np.ndarray, transitions: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return the best path score through a chunk for each (preceding state, final state) pair.

    An extra start state, at the last index, represents a sequence that has not begun.
    """
    padded_transitions = np.pad(
        np.vstack([transitions, initial]), ((0, 0), (0, 1)), constant_values=-np.inf
    )
    best_scores = np.where(np.eye(len(padded_transitions), dtype=bool), 0, -np.inf)
    for step_scores in np.pad(scores, ((0, 0), (0, 1))):
        best_scores = (best_scores[:, :, None] + padded_transitions).max(
            axis=1
        ) + step_scores
    return best_scores


def decode_boundary_states(matrices: np.ndarray) -> list[int]:
    """Return the best path's state before each chunk and after the last one.

    `matrices` holds the `score_matrix` of each chunk, in order.
    """
    best_scores = np.append(np.full(matrices.shape[1] - 1, -np.inf), 0)
    backpointers = []
    for matrix in matrices:
        candidate_scores = best_scores[:, None] + matrix
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0)

    states = [int(best_scores.argmax())]
    for previous_states in reversed(backpointers):
        states.append(int(previous_states[states[-1]]))
    return states[::-1]
