"""Latent Dirichlet allocation (LDA), fitted with variational Bayes (Hoffman et al., 2010).

Uses the same updates as MLlib's online optimizer, with the full corpus as every batch. MLlib runs
inference one book at a time; here each task processes hundreds at once, and Spark aggregates the
per-task sufficient statistics.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    min_by,
    posexplode,
    size,
    struct,
)

from plotseek.learning.topic_mixes import (
    TopicInference,
    digamma,
    dirichlet_expectation,
    clipped_exp,
)
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import BOOK_KEY
from plotseek.workspace import materialize, materialize_observed, create_local_dataframe

_TOPIC_SCHEMA = "topic int, main_terms array<string>, term_weights array<double>"
_MIX_SCHEMA = "doc_id bigint, dataset string, topic int, share double"
_NUM_TOP_TERMS = 10
_LEARNING_DECAY = 0.51


class Topics(NamedTuple):
    """The fitted model, each topic's top terms, and each book's topic distribution.

    For each topic, the model holds the document-topic ``prior`` and the Dirichlet ``weights`` over
    ``features``.
    """

    model: DataFrame | None
    terms: DataFrame
    mixes: DataFrame


def fit_topics(
    books: DataFrame,
    analyzer: Analyzer,
    count: int = 20,
    num_iterations: int = 20,
    seed: int = 42,
) -> Topics:
    """Fit a single LDA model with ``count`` topics on all book terms across all datasets.

    Terms are hashed to features to bound the model size, and each feature is labeled with its most
    frequent term. Every iteration uses the full corpus. Books with no terms get a uniform topic
    distribution.
    """
    spark = books.sparkSession
    terms = analyzer.book_terms(col("text")).alias("terms")
    tokenized = materialize(books.select(*BOOK_KEY, terms))
    term_counts = (
        tokenized.select(explode("terms").alias("term")).groupBy("term").count()
    )
    top_term = min_by("term", struct(-col("count"), "term"))
    vocab = sorted(
        analyzer.with_feature(term_counts).groupBy("feature").agg(top_term).collect()
    )
    if not vocab:
        empty_topics = create_local_dataframe(spark, [], _TOPIC_SCHEMA)
        return Topics(
            None, empty_topics, create_local_dataframe(spark, [], _MIX_SCHEMA)
        )

    # Index only observed features so that unused hash buckets get no prior mass.
    features = np.array([feature for feature, _ in vocab], np.int32)
    feature_to_term_id = np.searchsorted(features, np.arange(features[-1] + 1))
    num_cores = spark.sparkContext.defaultParallelism
    hashed = analyzer.count_features(tokenized, col("terms")).drop("terms")
    partitioned = hashed.repartition(num_cores, "doc_id").sortWithinPartitions("doc_id")
    corpus, metrics = materialize_observed(
        partitioned, books=count_if(size("features") > 0)
    )
    # Each task emits statistics as large as the whole model, so run only one task per core.
    corpus = corpus.coalesce(num_cores)

    weights = np.random.default_rng(seed).gamma(100, 1 / 100, (count, len(features)))
    prior = np.full(count, 1 / count)
    for iteration in range(1, num_iterations + 1):
        expected, log_share_sums = _compute_sufficient_stats(
            corpus, _build_inference(feature_to_term_id, weights, prior)
        )
        learning_rate = (1 + iteration) ** -_LEARNING_DECAY
        weights = (1 - learning_rate) * weights + learning_rate * (expected + 1 / count)
        prior = _update_prior(prior, log_share_sums / metrics["books"], learning_rate)

    inferred = corpus.mapInArrow(
        _build_inference(feature_to_term_id, weights, prior).mixes,
        "doc_id long, dataset string, mix array<double>",
    )
    book_topics = inferred.select(*BOOK_KEY, posexplode("mix").alias("topic", "share"))
    topics = create_local_dataframe(
        spark, _get_top_terms(weights.T, [term for _, term in vocab]), _TOPIC_SCHEMA
    )
    topic_ids = np.arange(count, dtype=np.int32)
    model = {
        "topic": topic_ids,
        "prior": prior,
        "features": [features] * count,
        "weights": [*weights],
    }
    return Topics(spark.createDataFrame(pa.table(model)), topics, book_topics)


def _build_inference(
    feature_to_term_id: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> TopicInference:
    # Rescaling per term is safe because only the ratios between a term's factors matter.
    log_factors = dirichlet_expectation(weights)
    return TopicInference(
        feature_to_term_id,
        clipped_exp(log_factors - log_factors.max(axis=0)).T.copy(),
        prior,
    )


def _compute_sufficient_stats(
    corpus: DataFrame, inference: TopicInference
) -> tuple[np.ndarray, np.ndarray]:
    """Return each topic's expected term counts and log proportion, summed over all books."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return pc.list_flatten(table["expected"]).to_numpy().reshape(len(table), -1)

    def merge_stats(partial_stats: pa.Table) -> pa.Table:
        expected = to_matrix(partial_stats).sum(axis=0, dtype=float).astype(np.float32)
        sums = {
            "expected": [expected],
            "log_share": [pc.sum(partial_stats["log_share"])],
        }
        return pa.table({"topic": partial_stats["topic"][:1], **sums})

    schema = "topic int, expected array<float>, log_share double"
    task_stats = corpus.mapInArrow(inference.evidence, schema)
    totals = (
        task_stats.groupBy("topic")
        .applyInArrow(merge_stats, schema)
        .toArrow()
        .sort_by("topic")
    )
    return to_matrix(totals).astype(float), totals["log_share"].to_numpy()


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step toward the prior that matches the mean log topic proportions."""

    def trigamma(x: np.ndarray) -> np.ndarray:
        return (digamma(x * 1.0001) - digamma(x * 0.9999)) / (x * 0.0002)

    if len(prior) == 1:
        return prior
    gradient = mean_log_shares - dirichlet_expectation(prior)
    inv_trigamma = 1 / trigamma(prior)
    correction = (
        gradient @ inv_trigamma / (inv_trigamma.sum() - 1 / trigamma(prior.sum()))
    )
    updated_prior = prior + learning_rate * (gradient - correction) * inv_trigamma
    return updated_prior if (updated_prior > 0).all() else prior


def _get_top_terms(expected_counts: np.ndarray, terms: list[str]) -> list[tuple]:
    """Return each topic's most distinctive terms and their probabilities within the topic.

    Terms are ranked by their contribution to the topic's KL divergence from the corpus.
    """
    corpus_probs = expected_counts.sum(axis=1) / expected_counts.sum()
    rows = []
    for topic, term_probs in enumerate(
        (expected_counts / expected_counts.sum(axis=0)).T
    ):
        top_indices = np.argsort(-term_probs * np.log(term_probs / corpus_probs))[
            :_NUM_TOP_TERMS
        ]
        rows.append(
            (topic, [terms[i] for i in top_indices], term_probs[top_indices].tolist())
        )
    return rows
