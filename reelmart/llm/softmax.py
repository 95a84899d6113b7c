"""A linear softmax classifier over mean-pooled embeddings, trained jointly with the embedding table."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_EMBEDDING_DIM = 8
_NUM_CLASSES = 2
_NUM_STEPS = 600
_BATCH_SIZE = 512
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-5
# A feature's weight in a bag is roughly the inverse of this, so embeddings must be scaled up to have an effect.
_TYPICAL_BAG_SIZE = 2_000


class Bags(NamedTuple):
    """Sparse feature bags in CSR format.

    Entries ``offsets[n]`` to ``offsets[n + 1]`` hold bag n's embedding indices (``rows``) and weights (``shares``).
    """

    offsets: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    SQL_TYPE = "array<struct<row: int, share: float>>"

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Bags":
        """Deserialize bags from the output of ``to_arrow``."""
        return cls(
            list_array.offsets.to_numpy(),
            *(field.to_numpy() for field in list_array.values.flatten()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Serialize to an Arrow array with one ``SQL_TYPE`` value per bag."""
        fields = [self.rows.astype(np.int32), self.shares.astype(np.float32)]
        return pa.ListArray.from_arrays(
            self.offsets, pa.StructArray.from_arrays(fields, ["row", "share"])
        )

    def owners(self) -> np.ndarray:
        """Return the bag index of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def between(self, start: int, end: int) -> "Bags":
        """Return the bags from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return Bags(offsets - offsets[0], self.rows[entries], self.shares[entries])


class Network(NamedTuple):
    """Model parameters: the embedding table and the softmax layer's weights and biases."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def means(self, bags: Bags) -> np.ndarray:
        """Return each bag's mean embedding."""
        return _sum_by_group(
            bags.owners(),
            self.vectors[bags.rows] * bags.shares[:, None],
            len(bags.offsets) - 1,
        )

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return each bag's class probabilities."""
        return self.classify(self.means(bags))

    def classify(self, means: np.ndarray) -> np.ndarray:
        """Apply the softmax layer to mean embeddings, summing per row so results do not depend on batch composition."""
        logits = (means[:, :, None] * self.weights).sum(axis=1) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_network(
    bags: Bags, labels: np.ndarray, feature_scales: np.ndarray, seed: int
) -> Network:
    """Minimise cross-entropy over pre-shuffled bags with Adam.

    ``feature_scales`` sets each embedding's relative scale: larger values let it grow faster.
    """
    scales = (_TYPICAL_BAG_SIZE * feature_scales / feature_scales.max(initial=1e-9))[
        :, None
    ]
    weights = np.random.default_rng(seed).normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, _NUM_CLASSES)
    )
    # The prior favours class 0, so a network with no training examples always predicts it.
    biases = np.log(np.bincount(labels, minlength=_NUM_CLASSES) + [1, 1e-3])
    vectors = np.zeros((len(feature_scales), _EMBEDDING_DIM))
    parameters = (vectors, weights, biases)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    batch_bounds = np.linspace(
        0, len(labels), -(-len(labels) // _BATCH_SIZE) + 1
    ).astype(int)

    for step in range(_NUM_STEPS if len(labels) else 0):
        start, end = batch_bounds[step % (len(batch_bounds) - 1) :][:2]
        grads = _compute_gradient(
            Network(vectors * scales, weights, biases),
            bags.between(start, end),
            labels[start:end],
        )
        grads = (
            grads.vectors * scales + _L2_PENALTY * vectors,
            grads.weights + _L2_PENALTY * weights,
            grads.biases,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _NUM_STEPS)
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for parameter, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
    return Network(vectors * scales, weights, biases)


def _compute_gradient(network: Network, bags: Bags, labels: np.ndarray) -> Network:
    means = network.means(bags)
    logit_grads = (network.classify(means) - np.eye(_NUM_CLASSES)[labels]) / len(labels)
    entry_grads = (logit_grads @ network.weights.T)[bags.owners()] * bags.shares[
        :, None
    ]
    return Network(
        _sum_by_group(bags.rows, entry_grads, len(network.vectors)),
        means.T @ logit_grads,
        logit_grads.sum(axis=0),
    )


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in vectors.T]
    )
