"""Nearest-neighbour search scores pairs within tasks instead of shuffling one row per pair."""

import numpy as np
import pytest

from plotseek.operators import sharded_search
from plotseek.operators.approximate import approximate_neighbours
from plotseek.operators.indexing import compute_dataset_sizes
from tests.support import rows, shuffle_meter, generate_sparse_weights, make_vectors_df


def test_shared_features_do_not_cause_pairwise_shuffle(spark):
    vectors = make_vectors_df(spark, generate_sparse_weights(600, 100, 4))
    with shuffle_meter(spark) as shuffle_metrics:
        assert approximate_neighbours(vectors, 5).count() == 600 * 5
    assert 0 < shuffle_metrics["rows"] < 600 * 100


@pytest.mark.parametrize("min_score", [-np.inf, 0.5])
def test_score_bounds_preserve_hits_with_duplicates_and_zero_scores(
    spark, monkeypatch, min_score
):
    monkeypatch.setattr(sharded_search, "MAX_PART_ROWS", 400)
    books = generate_sparse_weights(1100, 900, 2)
    queries = generate_sparse_weights(450, 900, 0.6, seed=1)
    books[::7], books[1], queries[0], queries[1] = books[0], 0, books[0], 0
    books_df = make_vectors_df(spark, books)
    queries_df = make_vectors_df(spark, queries, "query").selectExpr(
        "*", "int(1 + query % 140) AS top_n"
    )
    hits = sharded_search.scanned_top_matches(
        queries_df,
        ["query"],
        books_df,
        compute_dataset_sizes(books_df),
        140,
        min_score=min_score,
    )

    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(books, axis=1))
    scores = (queries @ books.T / np.where(norms > 0, norms, 1)).astype(np.float32)
    assert rows(hits, "query", "rank", "doc_id", "score") == [
        (query_id, rank, doc_id, row[doc_id])
        for query_id, row in enumerate(scores)
        for rank, doc_id in enumerate(
            np.argsort(-row, kind="stable")[: 1 + query_id % 140], 1
        )
        if row[doc_id] >= min_score
    ]


def test_shuffle_size_stays_bounded_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(sharded_search, "MAX_PART_ROWS", 25)
    matrix = generate_sparse_weights(400, 600, 100)
    books_df = make_vectors_df(spark, matrix)
    queries_df = make_vectors_df(spark, matrix, "query").selectExpr("*", "1 AS top_n")
    with shuffle_meter(spark) as shuffle_metrics:
        hits = sharded_search.scanned_top_matches(
            queries_df, ["query"], books_df, compute_dataset_sizes(books_df), 1
        )
        assert rows(hits, "query", "doc_id") == [(i, i) for i in range(400)]
    assert shuffle_metrics["bytes"] < 6 * 12 * np.count_nonzero(matrix)
