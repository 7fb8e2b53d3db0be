"""A binary linear-chain conditional random field (CRF), vectorised over many chains in one flat array.

A labelling's score sums the unary scores of positions labelled 1, plus ``coupling`` per adjacent pair of equal labels.
"""

from dataclasses import dataclass

import numpy as np

from linkloom.llm.arrays import parent_indices
from linkloom.llm.training import minimise, sigmoid

# Probabilities already saturate in double precision at this unary score, and larger scores would underflow.
_MAX_LOG_ODDS = 50.0


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF in which a position's unary score is the dot product of its features and ``weights``."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainModel":
        """Maximise the likelihood of the labelled chains under a Gaussian (L2) prior of precision ``penalty``."""
        successors = np.flatnonzero(_positions_in_chain(offsets))
        n_equal = np.count_nonzero(labels[successors] == labels[successors - 1])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-1], params[-1])
            unary_scores, forward, backward = model._sweeps(features, offsets)
            prev_prob = sigmoid(forward[successors - 1])
            coupling_factor = np.exp(model.coupling)
            log_partition = (
                np.logaddexp(0, forward).sum()
                + np.log(prev_prob + (1 - prev_prob) * coupling_factor).sum()
            )
            equal_prob = prev_prob * sigmoid(backward[successors]) + (
                1 - prev_prob
            ) * sigmoid(-backward[successors])
            n_expected = (
                equal_prob
                * coupling_factor
                / (equal_prob * coupling_factor + 1 - equal_prob)
            ).sum()
            gradient = np.append(
                (sigmoid(forward + backward - unary_scores) - labels) @ features,
                n_expected - n_equal,
            )
            loss = log_partition - unary_scores @ labels - model.coupling * n_equal
            return loss + penalty / 2 * params @ params, gradient + penalty * params

        best_params = minimise(
            objective, np.zeros(features.shape[1] + 1), steps=100, tolerance=1e-5
        )
        return cls(best_params[:-1], best_params[-1])

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole chain."""
        unary_scores, forward, backward = self._sweeps(features, offsets)
        return sigmoid(forward + backward - unary_scores)

    def _sweeps(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unary_scores = np.clip(features @ self.weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        backward = _forward_pass(
            unary_scores[::-1], self.coupling, offsets[-1] - offsets[::-1]
        )[::-1]
        return (
            unary_scores,
            _forward_pass(unary_scores, self.coupling, offsets),
            backward,
        )


def _forward_pass(
    unary_scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return the log-odds of label 1 at each position, given its chain up to that position.

    The forward message is a cumulative product of 2 x 2 matrices. It is computed by a prefix scan that doubles its
    stride at each step, so the number of array operations is logarithmic in the chain length.
    """
    positions = _positions_in_chain(offsets)
    odds = np.exp(unary_scores)
    coupling_factor = np.where(positions > 0, np.exp(coupling), 1.0)
    products = np.array(
        [[coupling_factor, odds], [np.ones_like(odds), coupling_factor * odds]]
    )
    stride = 1
    while (active := np.flatnonzero(positions >= stride)).size:
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def _positions_in_chain(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - offsets[parent_indices(offsets)]
