"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels.

Chains are concatenated in one feature array, delimited by ``offsets``, and processed as a batch.
With two labels, each forward or backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from aforo.llm.arrays import segment_positions


@dataclass(frozen=True)
class ChainField:
    emission: (
        np.ndarray
    )  # [feature, 3]: weights for the current, next and previous item
    bias: np.ndarray  # [1]
    transition: np.ndarray  # [label, next label]

    @classmethod
    def untrained(cls, num_features: int) -> "ChainField":
        return cls(np.zeros((num_features, 3)), np.zeros(1), np.zeros((2, 2)))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.emission, self.bias, self.transition

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return emission scores for label 1 from the features of each item and its neighbours."""
        for_current, for_next, for_previous = (features @ self.emission).T
        next_idx = np.flatnonzero(segment_positions(offsets))
        emissions = for_current + self.bias
        emissions[next_idx] += for_next[next_idx - 1]
        emissions[next_idx - 1] += for_previous[next_idx]
        return emissions

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given its whole chain."""
        return _logistic(sum(self._messages(features, offsets)))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return gradients of the negative log-likelihood of ``labels``, summed over all chains."""
        forward, emissions, backward = self._messages(features, offsets)
        next_idx = np.flatnonzero(segment_positions(offsets))
        errors = np.zeros((len(labels), 3))
        errors[:, 0] = _logistic(forward + emissions + backward) - labels
        errors[next_idx - 1, 1] = errors[next_idx, 0]
        errors[next_idx, 2] = errors[next_idx - 1, 0]

        pair_scores = np.repeat(self.transition[:, :, None], len(next_idx), axis=2)
        pair_scores[1] += (forward + emissions)[next_idx - 1]
        pair_scores[:, 1] += (emissions + backward)[next_idx]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        expected_counts = (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2)
        observed_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        ).reshape(2, 2)
        return (
            features.T @ errors,
            errors[:, :1].sum(axis=0),
            expected_counts - observed_counts,
        )

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = self.evidence(features, offsets)
        lengths = np.diff(offsets)
        forward = _pass_messages(emissions, self.transition, offsets[:-1], lengths, 1)
        backward = _pass_messages(
            emissions, self.transition.T, offsets[1:] - 1, lengths, -1
        )
        return forward, emissions, backward


def _pass_messages(
    emissions: np.ndarray,
    transition: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute incoming log-odds messages, traversing each chain from ``positions`` by ``step``."""
    messages = np.zeros(len(emissions))
    for num_visited in range(1, lengths.max(initial=0)):
        is_active = lengths > num_visited
        positions = positions[is_active]
        lengths = lengths[is_active]
        belief = (messages[positions] + emissions[positions])[:, None]
        next_scores = np.logaddexp(transition[0], belief + transition[1])
        positions = positions + step
        messages[positions] = next_scores[:, 1] - next_scores[:, 0]
    return messages


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
