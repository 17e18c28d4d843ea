"""Shuffle volume for large query batches scales with input size, not with query-book pairs."""

import numpy as np

from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import IdfModel, Index, compute_dataset_sizes
from plotseek.operators.search import (
    QueryBatch,
    _find_with_deduplication,
    approximate_matches,
    nearest_neighbours,
)
from plotseek.operators.sharded_search import scanned_top_matches
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    shuffle_meter,
    generate_sparse_weights,
    make_vectors_df,
)


def test_nearest_neighbours_does_not_shuffle_one_row_per_feature(spark):
    matrix = generate_sparse_weights(4000, 600, 40)
    with configured(spark, LARGE_DATA_SETTINGS), shuffle_meter(
        spark
    ) as shuffle_metrics:
        assert nearest_neighbours(make_vectors_df(spark, matrix), 2).count() == 4000 * 2
    assert shuffle_metrics["rows"] < np.count_nonzero(matrix) / 2


def test_short_queries_do_not_shuffle_one_row_per_posting(spark):
    books_df = make_vectors_df(spark, generate_sparse_weights(1000, 200, 3))
    queries_df = make_vectors_df(
        spark, generate_sparse_weights(5000, 200, 1, seed=1), "query"
    )
    index = Index(IdfModel.fit(books_df, Analyzer()), books_df, books_df)
    batch = QueryBatch(queries_df.selectExpr("*", "3 AS top_n"), ["query"], 3, 0, 0)
    with shuffle_meter(spark) as shuffle_metrics:
        assert approximate_matches(index, batch).count() == 5000 * 3
    assert shuffle_metrics["rows"] < 5000 * 20


def test_deduplication_does_not_shuffle_vectors(spark):
    def find_matches(queries, keys, books, limit):
        assert books.count() == 399
        return scanned_top_matches(
            queries, keys, books, compute_dataset_sizes(books), limit
        )

    matrix = generate_sparse_weights(400, 600, 100)
    matrix[1] = matrix[0]
    queries_df = make_vectors_df(spark, matrix[:3], "query").selectExpr(
        "*", "1 AS top_n"
    )
    with shuffle_meter(spark) as shuffle_metrics:
        hits = _find_with_deduplication(
            find_matches, queries_df, ["query"], make_vectors_df(spark, matrix), 1
        )
        assert dict(hits.select("query", "doc_id").collect()) == {0: 0, 1: 0, 2: 2}
    assert shuffle_metrics["bytes"] < 3 * np.count_nonzero(matrix)


def test_batch_with_enough_blocks_for_all_cores_shuffles_each_hit_once(
    spark, monkeypatch
):
    monkeypatch.setattr("plotseek.operators.sharded_search.MAX_PART_ROWS", 100)
    books_df = make_vectors_df(spark, generate_sparse_weights(600, 200, 3))
    query_vectors = make_vectors_df(
        spark, generate_sparse_weights(800, 200, 1, seed=1), "query"
    )
    queries_df = query_vectors.selectExpr("*", "20 AS top_n")
    with shuffle_meter(spark) as shuffle_metrics:
        assert (
            scanned_top_matches(
                queries_df, ["query"], books_df, compute_dataset_sizes(books_df), 20
            ).count()
            == 800 * 20
        )
    assert shuffle_metrics["rows"] < 1.5 * 800 * 20


def test_multi_block_batch_shuffles_compressed_books_once(spark):
    term_counts = np.ceil(3 * generate_sparse_weights(3000, 600, 40))
    matrix = term_counts * np.log(np.arange(2, 602))
    books_df = make_vectors_df(spark, matrix)
    queries_df = make_vectors_df(spark, matrix[:20], "query").selectExpr(
        "*", "1 AS top_n"
    )
    with configured(spark, LARGE_DATA_SETTINGS), shuffle_meter(
        spark
    ) as shuffle_metrics:
        hits = scanned_top_matches(
            queries_df, ["query"], books_df, compute_dataset_sizes(books_df), 1
        )
        assert dict(hits.select("query", "doc_id").collect()) == {
            i: i for i in range(20)
        }
    assert shuffle_metrics["rows"] < 3000 / 4
    assert shuffle_metrics["bytes"] < 4 * np.count_nonzero(matrix)
