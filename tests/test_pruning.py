"""Tests for exact search with score-bound pruning and the two approximate search methods."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from plotseek.operators.approximate import approximate_neighbours
from plotseek.operators.indexing import Index
from plotseek.operators.pruning import pruned_scores
from plotseek.operators.search import (
    QueryBatch,
    approximate_matches,
    build_dataset_queries,
    nearest_neighbours,
    top_matches,
)
from plotseek.operators.sharded_search import scanned_top_matches
from plotseek.plans.inputs import Inputs
from plotseek.workspace import create_local_dataframe
from tests.support import LARGE_DATA_SETTINGS, make_books_df, configured, rows

BOOKS, SHORT_QUERIES = 1200, 60


@pytest.fixture(scope="module")
def index_and_batch(spark, analyzer):
    """Build a Zipf-distributed index and a batch of short queries plus one of only common terms."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("bcdfgkmp", k=7)) for _ in range(1500)]
    zipf_weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = {
        i: " ".join(rng.choices(vocabulary, zipf_weights, k=60))
        for i in range(BOOKS - 20)
    }
    texts |= dict.fromkeys(range(BOOKS - 20, BOOKS), texts[0])
    short_queries = [
        vocabulary[3:7] + rng.sample(vocabulary[200:500], 3)
        for _ in range(SHORT_QUERIES)
    ]
    queries_df = create_local_dataframe(
        spark,
        enumerate(map(" ".join, [*short_queries, vocabulary[:9]])),
        "id int, q string",
    )
    index = Index.build(make_books_df(spark, texts), analyzer).materialized()
    return index, QueryBatch.of(build_dataset_queries(queries_df, ["500"]), index.model)


@pytest.fixture(scope="module")
def documents_index(spark, sample_dir):
    """Index documents in four languages whose nearest neighbours share common terms, not rare ones."""
    inputs = Inputs(spark, sample_dir)
    documents_df = inputs.texts("documents").withColumn("dataset", lit("500"))
    return Index.build(documents_df, inputs.analyzer).materialized()


def test_short_queries_are_pruned_and_common_term_query_falls_back_to_scan(
    index_and_batch,
):
    index, batch = index_and_batch
    pruned = pruned_scores(
        batch.vectors, batch.keys, index.vectors, index.model.extents, 10
    )
    unpruned_ids = rows(pruned.unpruned, "id")
    assert (SHORT_QUERIES,) in unpruned_ids and len(
        unpruned_ids
    ) <= 0.05 * SHORT_QUERIES
    assert pruned.scores.count() < 0.1 * BOOKS * SHORT_QUERIES < 0.1 * batch.join_rows


def test_pruned_search_matches_unpruned_search(spark, index_and_batch):
    with configured(spark, LARGE_DATA_SETTINGS):
        pruned_hits = rows(top_matches(*index_and_batch))
    assert pruned_hits == rows(top_matches(*index_and_batch))


def test_small_batch_is_scored_without_shuffling_index(index_and_batch, capsys):
    index, batch = index_and_batch
    scanned_top_matches(
        batch.vectors, batch.keys, index.vectors, index.model.extents, 10
    ).explain()
    _, scoring_input_plan = re.split("MapInArrow", capsys.readouterr().out)
    assert "Exchange" not in scoring_input_plan


def test_approximate_search_has_high_recall_for_long_queries(
    spark, sample_dir, documents_index
):
    passages_df = (
        Inputs(spark, sample_dir).read("benchmark").withColumnRenamed("text", "q")
    )
    batch = QueryBatch.of(
        build_dataset_queries(passages_df, ["500"]), documents_index.model
    )
    exact_hits = set(
        rows(top_matches(documents_index, batch), "item_id", "doc_id", "score")
    )
    approx_hits = set(
        rows(approximate_matches(documents_index, batch), "item_id", "doc_id", "score")
    )
    assert len(approx_hits & exact_hits) >= 0.95 * len(exact_hits)


def test_approximate_neighbours_include_pairs_sharing_only_common_terms(
    documents_index,
):
    exact_pdf = (
        nearest_neighbours(documents_index.vectors, 5).where("score >= 0.3").toPandas()
    )
    approx_pdf = approximate_neighbours(documents_index.vectors, 5).toPandas()
    merged_pdf = exact_pdf.merge(
        approx_pdf, "left", ["source_id", "rank"], suffixes=("", "_found")
    )
    assert (
        len(exact_pdf) > 500
        and (merged_pdf.score_found >= merged_pdf.score - 1e-6).all()
    )
