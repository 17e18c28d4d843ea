"""A small character-level convolutional network that classifies a string in its context.

The layers are a character embedding, a convolution, global max pooling and a linear output. The
logit is calibrated to a probability, and the decision threshold is chosen for a target recall.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from plotseek.llm.arrays import lengths_to_offsets, find_run_offsets, expand_runs
from plotseek.llm.optimizer import minimize, sigmoid

# The text before a value, the value, and the text after it.
Snippet = tuple[str, str, str]

_WIDTH, _FILTERS, _FREE_DIMENSIONS = 5, 32, 6
_BATCH_SIZE = 64
_MAX_POSITIONS_PER_CHUNK = 2**14
# The embedding is initialized with these character classes so that training needs few examples.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ":=",
    "\"'",
    ".-",
    " \n",
)
_KEY_ALPHABET = np.array(list(string.ascii_letters + string.digits))
_VALUE_FLAG_TABLE = bytes(byte | 128 for byte in range(256))


def _encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated tokens, and each sliding window's start offset and snippet index.

    A token is an ASCII code, with the high bit set inside the value. Non-ASCII is encoded as "?".
    """
    padding = bytes(_WIDTH // 2 + 1)
    rows = []
    for snippet in snippets:
        before, value, after = (part.encode("ascii", "replace") for part in snippet)
        rows.append(
            b"".join(
                [padding, before, value.translate(_VALUE_FLAG_TABLE), after, padding]
            )
        )
    lengths = np.array([len(row) for row in rows], np.int64)
    row_indices, positions = expand_runs(lengths - _WIDTH + 1)
    return (
        np.frombuffer(b"".join(rows), np.uint8),
        lengths_to_offsets(lengths)[row_indices] + positions,
        row_indices,
    )


class CharNetwork:
    """A character-level CNN with its weights and its forward and backward passes."""

    def __init__(self, rng: np.random.Generator):
        class_features = np.array(
            [[chr(code) in chars for chars in _CHAR_CLASSES] for code in range(128)]
        )
        random_features = rng.normal(0, 0.05, (256, _FREE_DIMENSIONS))
        self.embedding = np.hstack(
            [np.kron(np.eye(2), class_features), random_features]
        )
        self.kernels = rng.normal(0, 0.3, (_WIDTH, self.embedding.shape[1], _FILTERS))
        self.output = rng.normal(0, 0.1, _FILTERS)
        self.bias = np.zeros(1)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the same order as ``gradients``."""
        return [self.embedding, self.kernels, self.output, self.bias]

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Compute uncalibrated logits for snippets of any length."""
        tokens, starts, row_indices = _encode(snippets)
        pooled = np.zeros((len(snippets), _FILTERS))
        for chunk_start in range(0, len(starts), _MAX_POSITIONS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _MAX_POSITIONS_PER_CHUNK)
            row_offsets = find_run_offsets(row_indices[chunk])[:-1]
            chunk_max = np.maximum.reduceat(
                self._convolve(tokens, starts[chunk]), row_offsets
            )
            rows = row_indices[chunk][row_offsets]
            pooled[rows] = np.maximum(pooled[rows], chunk_max)
        return (pooled * self.output).sum(axis=1) + self.bias

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean log loss gradients, backpropagating only through each filter's maximum."""
        tokens, starts, row_indices = _encode(snippets)
        activations = self._convolve(tokens, starts)
        row_offsets = find_run_offsets(row_indices)[:-1]
        max_positions = [
            segment.argmax(axis=0) for segment in np.split(activations, row_offsets[1:])
        ]
        max_indices = row_offsets[:, None] + max_positions
        filters = np.arange(_FILTERS)
        pooled = np.maximum(activations[max_indices, filters], 0)
        logit_grad = (sigmoid(pooled @ self.output + self.bias) - labels) / len(labels)
        activation_grad = logit_grad[:, None] * self.output * (pooled > 0)
        token_grad = np.zeros((_WIDTH, 256, _FILTERS))
        for offset in range(_WIDTH):
            np.add.at(
                token_grad[offset],
                (tokens[starts[max_indices] + offset], filters),
                activation_grad,
            )
        embedding_grad = (token_grad @ self.kernels.transpose(0, 2, 1)).sum(axis=0)
        kernel_grad = self.embedding.T @ token_grad
        return [
            embedding_grad,
            kernel_grad,
            logit_grad @ pooled,
            logit_grad.sum(keepdims=True),
        ]

    def _convolve(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        tables = (self.embedding @ self.kernels).astype(np.float32)
        return sum(
            table[tokens[starts + offset]] for offset, table in enumerate(tables)
        )


@dataclass(frozen=True)
class Classifier:
    """A trained network with its Platt scaling coefficients and decision threshold."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        positives: Sequence[Snippet],
        negatives: Sequence[Snippet],
        recall: float,
        seed: int,
    ) -> "Classifier":
        """Hold out the first quarter of each class for calibration and train on the rest.

        The threshold is 0.5, lowered if necessary to reach ``recall`` on the held-out positives.
        Each class needs at least two snippets.
        """
        splits = [max(1, len(snippets) // 4) for snippets in (positives, negatives)]
        network = _train(
            positives[splits[0] :], negatives[splits[1] :], np.random.default_rng(seed)
        )
        pos_logits = network.logits(positives[: splits[0]])
        neg_logits = network.logits(negatives[: splits[1]])
        slope, intercept = _fit_platt_scaling(pos_logits, neg_logits)
        recall_threshold = np.quantile(
            sigmoid(slope * pos_logits + intercept), 1 - recall, method="lower"
        )
        return cls(network, slope, intercept, min(0.5, float(recall_threshold)))

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return each snippet's positive-class probability, assuming equal class priors."""
        return sigmoid(self.slope * self.network.logits(snippets) + self.intercept)


def _train(
    positives: Sequence[Snippet], negatives: Sequence[Snippet], rng: np.random.Generator
) -> CharNetwork:
    """Train a network on class-balanced batches with data augmentation.

    Half of the values get a random example's context, so the network learns from both value and
    context. A random key is still a key after some of its characters are resampled, so a third of
    the positives are mutated to generalize to other alphabets.
    """
    network = CharNetwork(rng)
    labels = np.arange(_BATCH_SIZE) % 2
    pools = [positives if label else negatives for label in labels]

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = [pool[rng.integers(len(pool))] for pool in pools]
        context_sources = [
            batch[row] for row in rng.integers(len(batch), size=len(batch) // 2)
        ]
        for row, (before, _, after) in enumerate(context_sources):
            batch[row] = before, batch[row][1], after
        for row in np.flatnonzero(labels)[::3]:
            before, value, after = batch[row]
            keep_mask = rng.random(len(value)) < rng.random()
            mutated = np.where(
                keep_mask, list(value), rng.choice(_KEY_ALPHABET, len(value))
            )
            batch[row] = before, "".join(mutated), after
        grads_and_params = zip(network.gradients(batch, labels), network.parameters)
        return [gradient + 1e-3 * parameter for gradient, parameter in grads_and_params]

    minimize(network.parameters, compute_batch_gradients, steps=200, rate=0.01)
    return network


def _fit_platt_scaling(
    pos_logits: np.ndarray, neg_logits: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to the logits with smoothed targets and return (slope, intercept)."""
    coefficients = np.array([1.0, 0.0])
    classes = [
        (pos_logits, (len(pos_logits) + 1) / (len(pos_logits) + 2)),
        (neg_logits, 1 / (len(neg_logits) + 2)),
    ]

    def compute_gradient(logits: np.ndarray, target: float) -> np.ndarray:
        errors = sigmoid(coefficients[0] * logits + coefficients[1]) - target
        return np.array([(errors * logits).mean(), errors.mean()])

    minimize(
        [coefficients],
        lambda: [sum(compute_gradient(*args) for args in classes)],
        steps=300,
        rate=0.1,
    )
    return float(coefficients[0]), float(coefficients[1])
