"""Book-length queries prune most candidates and still return the exact top-k results."""

import numpy as np
import pytest

from plotseek.operators import shard_scoring, sharded_search
from plotseek.operators.search import nearest_neighbours
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    rows,
    generate_sparse_weights,
    make_vectors_df,
)
from tests.test_shard_scoring import assert_exact_hits


def generate_book_weights(num_books: int, seed: int = 0) -> np.ndarray:
    """Generate vectors with about 100 low-weight terms and two high-weight proper names each.

    Many of the low-weight terms appear in every book.
    """
    rng = np.random.default_rng(seed)
    name_weights = np.zeros((num_books, 300))
    for _ in range(2):
        name_weights[np.arange(num_books), rng.integers(300, size=num_books)] = (
            4 + rng.random(num_books)
        )
    return np.hstack([generate_sparse_weights(num_books, 700, 25, seed), name_weights])


def test_long_queries_avoid_exhaustive_scoring(monkeypatch):
    query_counts = []

    def make_spy(method):
        return lambda shard, queries, num_rows: query_counts.append(num_rows) or method(
            shard, queries, num_rows
        )

    for shard_cls, method_name in [
        (shard_scoring._QuantizedShard, "bounds"),
        (shard_scoring._Shard, "scores"),
    ]:
        monkeypatch.setattr(
            shard_cls, method_name, make_spy(getattr(shard_cls, method_name))
        )
    books = generate_book_weights(6000)
    assert_exact_hits(books[:200], books, np.full(200, 3), shards=6)
    # Exclude the first shard, where no query has a score threshold to prune with yet.
    assert sum(query_counts) - 200 < 200 * 5 / 10


@pytest.mark.parametrize("seed", range(6))
def test_ranking_is_exact_for_duplicate_empty_and_low_weight_vectors(seed, monkeypatch):
    monkeypatch.setattr(shard_scoring, "_WORK_PER_CHUNK", 10 ** (2 + seed))
    books = generate_book_weights(900, seed)
    books[: 20 * seed, 700:] = 0
    books[600:800], books[800:], books[100:300:9] = books[140], books[:100], 0
    queries = books[:150].copy()
    queries[:, 990:] = 0
    assert_exact_hits(queries, books, 1 + np.arange(150) % 20, shards=2 + seed)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_dataset_wide_score_thresholds_preserve_all_neighbours(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(sharded_search, "MAX_PART_ROWS", 400)
    monkeypatch.setattr("plotseek.operators.pruning.MIN_JOINED_ROWS", 10**7)
    books = generate_book_weights(1200)
    books[:20, :], books[20:40, 700:], books[50:70] = 0, 0, books[70]
    # Boundary cases: these books score exactly at their threshold and have k or k - 1 neighbours.
    books[:4, 998], books[4:7, 999] = 1, 1
    with configured(spark, settings):
        actual = nearest_neighbours(make_vectors_df(spark, books), 3)
        actual = rows(actual, "source_id", "rank", "doc_id", "score")

    norms = np.linalg.norm(books, axis=1, keepdims=True)
    unit_vectors = books / np.where(norms > 0, norms, 1)
    scores = (unit_vectors @ unit_vectors.T).astype(np.float32)
    np.fill_diagonal(scores, 0)
    assert actual == [
        (source_id, rank, doc_id, row[doc_id])
        for source_id, row in enumerate(scores)
        for rank, doc_id in enumerate(np.argsort(-row, kind="stable")[:3], 1)
        if row[doc_id] > 0
    ]
