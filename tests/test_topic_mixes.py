"""Test that batched topic inference matches naive per-book fixed-point iteration."""

import math

import numpy as np
import pyarrow as pa

from plotseek.learning import topic_mixes
from plotseek.learning.topic_mixes import TopicInference, digamma


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = np.array([0.01, 0.05, 1, 7.5, 1000])
    derivatives = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 2e-5)
        for x in points
    ]
    np.testing.assert_allclose(digamma(points), derivatives, rtol=1e-6)


def test_batched_inference_converges_to_reference_topic_mixtures(monkeypatch):
    rng = np.random.default_rng(3)
    topics = rng.dirichlet(np.full(200, 0.3), 4).T
    prior = np.full(4, 0.6)
    true_mixtures = rng.dirichlet(prior, 60)
    counts = np.array(
        [
            rng.multinomial(5 * i, topics @ mixture)
            for i, mixture in enumerate(true_mixtures)
        ]
    )
    gamma = np.ones((60, 4))
    for _ in range(2000):
        doc_topic_weights = np.exp(digamma(gamma))
        ratios = counts / (doc_topic_weights @ topics.T)
        gamma = prior + doc_topic_weights * (ratios @ topics)

    calls, original_ratios = [], topic_mixes._ratios
    monkeypatch.setattr(
        topic_mixes, "_ratios", lambda *args: calls.append(1) or original_ratios(*args)
    )
    features = [np.flatnonzero(row) for row in counts]
    batch = pa.record_batch(
        {"features": features, "counts": [row[row > 0] for row in counts]}
    )
    inference = TopicInference(np.arange(200), topics.astype(np.float32), prior)
    (mixtures,) = inference.mixes([batch])
    assert len(calls) < 3 * len(counts)
    expected = gamma / gamma.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(mixtures["mix"].to_pylist(), expected, atol=2e-3)
    (sufficient_stats,) = inference.evidence([batch])
    expected = doc_topic_weights.T @ ratios * topics.T
    np.testing.assert_allclose(
        sufficient_stats["expected"].to_pylist(), expected, rtol=5e-3, atol=1e-4
    )
