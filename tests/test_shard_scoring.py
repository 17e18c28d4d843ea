"""Test that shard scoring prunes most books while still returning the exact top-N hits."""

import numpy as np
import pyarrow as pa
import pytest

from plotseek.operators import shard_scoring
from plotseek.operators.shard_scoring import BlockSearch
from tests.support import generate_sparse_weights


def make_vector_table(matrix: np.ndarray, **columns: np.ndarray) -> pa.Table:
    features = pa.array(
        [np.flatnonzero(row).tolist() for row in matrix], pa.list_(pa.int32())
    )
    weights = pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64()))
    norm = np.linalg.norm(matrix, axis=1)
    return pa.table({**columns, "features": features, "weights": weights, "norm": norm})


def assert_exact_hits(
    queries: np.ndarray, books: np.ndarray, top_n: np.ndarray, shards: int
) -> None:
    query_block = make_vector_table(queries, query=np.arange(len(queries)), top_n=top_n)
    search = BlockSearch(query_block, ["query"], -np.inf)
    for doc_ids in reversed(np.array_split(np.arange(len(books)), shards)):
        search.meet(make_vector_table(books[doc_ids], doc_id=doc_ids))
    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(books, axis=1))
    scores = (queries @ books.T / np.where(norms > 0, norms, 1)).astype(np.float32)
    assert [
        tuple(hit.values()) for batch in search.hits() for hit in batch.to_pylist()
    ] == [
        (query_id, doc_id, row[doc_id])
        for query_id, row in enumerate(scores)
        for doc_id in np.argsort(-row, kind="stable")[: top_n[query_id]]
    ]


def test_short_queries_avoid_exhaustive_scoring(monkeypatch):
    scored_row_counts = []

    def make_spy(method):
        return lambda shard, queries, num_rows: scored_row_counts.append(
            num_rows
        ) or method(shard, queries, num_rows)

    for shard_cls, method_name in [
        (shard_scoring._QuantizedShard, "bounds"),
        (shard_scoring._Shard, "scores"),
    ]:
        monkeypatch.setattr(
            shard_cls, method_name, make_spy(getattr(shard_cls, method_name))
        )
    idf = np.log(np.arange(2, 1502))
    books = generate_sparse_weights(8000, 1500, 4)
    queries = generate_sparse_weights(200, 1500, 1, seed=1)
    assert_exact_hits(queries * idf, books * idf, np.full(200, 3), shards=8)
    # Exclude the first shard, where no query has a pruning threshold yet.
    assert sum(scored_row_counts) - 200 < 200 * 7 / 3


@pytest.mark.parametrize("seed", range(6))
def test_ranking_is_exact_with_cross_shard_ties_and_empty_vectors(seed):
    books = generate_sparse_weights(1500, 400, 3, seed)
    queries = generate_sparse_weights(150, 400, 2, seed + 10)
    books[:, :seed], queries[:, :seed] = 0, 0
    books[1000:], books[500:750], queries[0], queries[1] = books[:500], 0, 0, books[0]
    assert_exact_hits(queries, books, 1 + np.arange(150) % 20, shards=6)
