"""Executor-side LDA inference, vectorized over batches of books."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A book has converged once the mean absolute change in its topic weights falls below this.
_TOLERANCE = 1e-3
# Relative precision limit: a very long book's weights converge only to this fraction of their sum.
_RESOLUTION = 1e-7
_STEPS_WITH_MOMENTUM = 500
_SMALLEST_FACTOR = 1e-15
_ENTRIES_PER_GROUP = 100_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using its asymptotic series at ``x + 4`` and the recurrence relation."""
    y, product = x + 4, x * (x + 3)
    inv_y_sq = 1 / (y * y)
    series = (
        np.log(y)
        - 0.5 / y
        - inv_y_sq * (1 / 12 - inv_y_sq * (1 / 120 - inv_y_sq / 252))
    )
    return series - (2 * x + 3) * (1 / product + 1 / (product + 2))


def dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(row), for each row of ``weights``."""
    return digamma(weights) - digamma(weights.sum(axis=-1, keepdims=True))


def clipped_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate with a lower bound so that products of the results do not underflow float32."""
    return np.exp(
        np.maximum(log_values, np.log(np.float32(_SMALLEST_FACTOR))), dtype=np.float32
    )


class TopicInference(NamedTuple):
    """The variational E-step of LDA for fixed model parameters.

    ``term_of`` maps each feature to a row of ``term_factors``, which has one column per topic.
    ``prior`` is the document-topic prior.
    """

    term_of: np.ndarray
    term_factors: np.ndarray
    prior: np.ndarray

    def evidence(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each topic's ``expected`` term counts and ``log_share``, summed over the books."""
        expected = np.zeros(self.term_factors.T.shape)
        log_share_sums = np.zeros(len(self.prior))
        for batch in batches:
            for _, term_ids, counts in self._groups(batch):
                by_term = self.term_factors.take(term_ids, axis=0)
                weights = self._settle(by_term, counts)
                log_share_sums += dirichlet_expectation(weights.astype(float)).sum(
                    axis=0
                )
                book_factors, ratios = _ratios(weights, by_term, counts)
                for topic_counts, factor in zip(expected, book_factors.T.astype(float)):
                    np.add.at(
                        topic_counts,
                        term_ids.ravel(),
                        (ratios * factor[:, None]).ravel(),
                    )
        expected = (expected * self.term_factors.T).astype(np.float32)
        topic_ids = np.arange(len(expected), dtype=np.int32)
        yield pa.record_batch(
            {"topic": topic_ids, "expected": [*expected], "log_share": log_share_sums}
        )

    def mixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each book's ``features`` and ``counts`` with its topic distribution, ``mix``."""
        for batch in batches:
            weights = np.ones((len(batch), len(self.prior)))
            for rows, term_ids, counts in self._groups(batch):
                weights[rows] = self._settle(
                    self.term_factors.take(term_ids, axis=0), counts
                )
            topic_probs = weights / weights.sum(axis=1, keepdims=True)
            mix = pa.array([*topic_probs], pa.list_(pa.float64()))
            yield batch.drop_columns(["features", "counts"]).append_column("mix", mix)

    def _groups(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Bucket books by length, yielding row indices, term IDs and zero-padded counts."""
        term_ids = self.term_of[batch["features"].flatten().to_numpy()]
        counts = batch["counts"].flatten().to_numpy().astype(np.float32)
        lengths = batch["features"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        pending_rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        while len(pending_rows):
            positions = np.arange(lengths[pending_rows[0]])
            rows = pending_rows[: max(1, _ENTRIES_PER_GROUP // len(positions))]
            rows = rows[2 * lengths[rows] >= len(positions)]
            pending_rows = pending_rows[len(rows) :]
            valid_mask = positions < lengths[rows, None]
            flat_indices = offsets[rows, None] + positions * valid_mask
            yield rows, term_ids[flat_indices], counts[flat_indices] * valid_mask

    def _settle(self, by_term: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Iterate each book's Dirichlet topic weights to convergence.

        Applies Nesterov-style momentum, restarting it when a book's update changes direction.
        """
        prior = self.prior.astype(np.float32)
        previous = lookahead = np.ones((len(counts), len(prior)), np.float32)
        tol = len(prior) * np.maximum(_TOLERANCE, _RESOLUTION * counts.sum(axis=1))
        final_weights = np.empty_like(previous)
        rows = np.arange(len(counts))
        is_active, streak, steps = (
            np.ones(len(rows), bool),
            np.full(len(rows), -1, np.float32),
            0,
        )
        while len(rows):
            book_factors, ratios = _ratios(lookahead, by_term, counts)
            weights = prior + book_factors * (ratios[:, None] @ by_term)[:, 0]
            delta = weights - lookahead
            velocity = weights - previous
            newly_converged = is_active & ~(np.abs(delta).sum(axis=1) > tol)
            final_weights[rows[newly_converged]] = weights[newly_converged]
            is_active &= ~newly_converged
            streak = (streak + 1) * ((delta * velocity).sum(axis=1) > 0)
            if (steps := steps + 1) > _STEPS_WITH_MOMENTUM:
                # Updates without momentum always converge, up to rounding error. Relax the
                # tolerance on each step, since that error can accumulate.
                streak[:] = 0
                tol += _RESOLUTION * weights.sum(axis=1)
            momentum = (streak / (streak + 0.3))[:, None]
            previous = weights
            lookahead = np.maximum(weights + momentum * velocity, prior)
            if np.count_nonzero(is_active) <= 0.7 * len(rows):
                state = rows, previous, lookahead, streak, by_term, counts, tol
                rows, previous, lookahead, streak, by_term, counts, tol = [
                    a[is_active] for a in state
                ]
                is_active = is_active[is_active]
        return final_weights


def _ratios(
    weights: np.ndarray, by_term: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each book's topic factors and its counts divided by unnormalized term likelihoods."""
    book_factors = clipped_exp(digamma(weights))
    return book_factors, counts / (by_term @ book_factors[:, :, None])[:, :, 0]
