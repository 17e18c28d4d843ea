"""Test TF-IDF weights and scores against hand-checked values, an MLlib pipeline and brute force."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from plotseek.operators import sharded_search
from plotseek.operators.indexing import Index, compute_dataset_sizes
from plotseek.operators.search import enrich_hits, build_dataset_queries, search
from plotseek.workspace import create_local_dataframe
from tests.support import LARGE_DATA_SETTINGS, make_books_df, configured, rows

TEXTS = {
    1: "The whale, the whale and the sea.",
    2: "A ship on the sea",
    3: "Island ship: a map of the sea",
    4: "The sea",
}
NO_MATCH = [(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)]
EXPECTED_HITS = {
    "whale": [(1, 1.0), (2, 0.0), (3, 0.0), (4, 0.0)],
    "ship": [(2, 1.0), (3, 0.3667), (1, 0.0), (4, 0.0)],
    "whale captain": [(1, 0.4948), (2, 0.0), (3, 0.0), (4, 0.0)],
    "'whale\\' ${env:PATH}": [(1, 0.4948), (2, 0.0), (3, 0.0), (4, 0.0)],
    "whale ship map": [(1, 0.6578), (3, 0.5672), (2, 0.3667), (4, 0.0)],
    "MAPS, ships and a whale": [(1, 0.6578), (3, 0.5672), (2, 0.3667), (4, 0.0)],
    "whale whale ship": [(1, 0.9633), (2, 0.2685), (3, 0.0985), (4, 0.0)],
    "sea": NO_MATCH,
    "captain": NO_MATCH,
    "the of": [],
}


def collect_hits_by_query(spark, index, query_texts):
    queries_df = create_local_dataframe(
        spark, [(q, q) for q in query_texts], "name string, q string"
    )
    hits_df = enrich_hits(
        search(index, build_dataset_queries(queries_df, index.datasets)), index
    )
    hits_by_query = {q: [] for q in query_texts}
    for name, _, doc_id, similarity in rows(
        hits_df, "name", "rank", "doc_id", "similarity"
    ):
        hits_by_query[name].append((doc_id, similarity))
    return hits_by_query


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["joined", "sharded"]
)
def test_search_returns_expected_hits(spark, analyzer, settings):
    with configured(spark, settings):
        index = Index.build(make_books_df(spark, TEXTS), analyzer)
        assert collect_hits_by_query(spark, index, EXPECTED_HITS) == EXPECTED_HITS


def test_unknown_term_matches_books_through_hash_collision(spark, analyzer):
    index = Index.build(make_books_df(spark, TEXTS), replace(analyzer, num_features=10))
    assert collect_hits_by_query(spark, index, ["captain"])["captain"][:2] == [
        (1, 1.0),
        (3, 0.4378),
    ]


def test_vectors_match_mllib_pipeline(spark, analyzer):
    rng = random.Random(3)
    vocabulary = [
        "the",
        "of",
        *("".join(rng.choices("abcdef", k=3)) for _ in range(80)),
    ]
    texts = {
        doc_id: " ".join(["sea", *rng.choices(vocabulary, k=doc_id)])
        for doc_id in range(40)
    }
    books_df = make_books_df(spark, texts)
    pipeline = Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="words"),
            StopWordsRemover(inputCol="words", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=50),
            IDF(inputCol="tf", outputCol="tfidf"),
        ]
    )
    expected = dict(
        pipeline.fit(books_df).transform(books_df).select("doc_id", "tfidf").collect()
    )
    vectors = Index.build(
        books_df, replace(analyzer, stem=False, num_features=50)
    ).vectors.collect()
    assert len(vectors) == len(texts)
    for vector in vectors:
        assert vector.features == expected[vector.doc_id].indices.tolist()
        assert vector.weights == pytest.approx(expected[vector.doc_id].values.tolist())
        assert vector.norm == pytest.approx(expected[vector.doc_id].norm(2))


def test_sharded_search_matches_brute_force_with_duplicates_and_negative_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(sharded_search, "MAX_PART_ROWS", 70)
    rng = np.random.default_rng(5)
    feature_probs = np.minimum(0.7, 2 / np.arange(1, 301))

    def generate_vectors(count):
        return rng.normal(1, 1, (count, 300)) * (
            rng.random((count, 300)) < feature_probs
        )

    def make_vectors_df(matrix, key_column):
        records = [
            (i, "500", np.flatnonzero(row), row[row != 0], np.linalg.norm(row))
            for i, row in enumerate(matrix)
        ]
        vector_schema = (
            "dataset string, features array<int>, weights array<double>, norm double"
        )
        return create_local_dataframe(
            spark, records, f"{key_column} bigint, {vector_schema}"
        )

    books = generate_vectors(300)
    queries = generate_vectors(150)
    books[::3], books[1], queries[0], queries[1] = books[0], 0, books[0], 0
    queries[2:30] = -np.abs(queries[2:30])
    books_df = make_vectors_df(books, "doc_id")
    queries_df = make_vectors_df(queries, "query").withColumn(
        "top_n", (20 - col("query") % 20).cast("int")
    )
    hits_df = sharded_search.scanned_top_matches(
        queries_df, ["query"], books_df, compute_dataset_sizes(books_df), 20
    )

    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(books, axis=1))
    scores = (queries @ books.T / np.where(norms > 0, norms, 1)).astype(np.float32)
    expected = [
        (query_id, rank, doc_id, row[doc_id])
        for query_id, row in enumerate(scores)
        for rank, doc_id in enumerate(
            np.argsort(-row, kind="stable")[: 20 - query_id % 20], 1
        )
    ]
    assert rows(hits_df, "query", "rank", "doc_id", "score") == expected
