"""Linear-chain conditional random field (CRF) for sequences with numeric features."""

from dataclasses import dataclass

import numpy as np

from webvane.llm.viterbi import decode_best_paths

TRAINING_STEPS = 200
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ChainCrf:
    """CRF with `weights` of shape (features, labels) and `transitions` of (labels, next labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences delimited by `offsets`."""
        return decode_best_paths(features @ self.weights, offsets, self.transitions)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, reg_param: float = 1.0
    ) -> "ChainCrf":
        """Return the MAP estimate for equal-length labelled sequences, optimized with Adam.

        The current model is the mean of a Gaussian prior with precision `reg_param`.
        """
        prior = np.vstack([self.weights, self.transitions])
        params = prior.copy()
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, TRAINING_STEPS + 1):
            model = ChainCrf(*np.vsplit(params, [len(self.weights)]))
            grad = np.vstack(model.gradient(features, labels)) - reg_param * (
                params - prior
            )
            first_moment = 0.9 * first_moment + 0.1 * grad
            second_moment = 0.99 * second_moment + 0.01 * grad**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            params += LEARNING_RATE * (1 - step / TRAINING_STEPS) * update
        return ChainCrf(*np.vsplit(params, [len(self.weights)]))

    def gradient(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient (observed minus expected counts) by forward-backward.

        `features` has shape (steps, sequences, features) and `labels` has shape (steps, sequences).
        """
        scores = features @ self.weights
        emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalise(emissions)
        backward = np.ones_like(emissions)
        for step in range(1, len(emissions)):
            forward[step] = _normalise(
                forward[step - 1] @ exp_transitions * emissions[step]
            )
            backward[-step - 1] = _normalise(
                (backward[-step] * emissions[-step]) @ exp_transitions.T
            )
        weighted_backward = (emissions * backward)[1:]
        weighted_backward /= (forward[:-1] @ exp_transitions * weighted_backward).sum(
            axis=-1, keepdims=True
        )

        one_hot = np.eye(len(exp_transitions))[labels]
        return (
            _sum_outer_products(features, one_hot - _normalise(forward * backward)),
            _sum_outer_products(one_hot[:-1], one_hot[1:])
            - exp_transitions * _sum_outer_products(forward[:-1], weighted_backward),
        )


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, ([0, 1], [0, 1]))
