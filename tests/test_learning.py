"""Clustering, classification and topic models recover the known topics of synthetic books."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, max_by
from plotseek.learning.clusters import cluster
from plotseek.learning.shelves import fit_shelf_model, predict_shelves
from plotseek.learning.topics import fit_topics
from plotseek.operators.indexing import Index
from tests.support import make_books_df, rows

TOPICS = [
    "whale ship sail mast wave storm deck harbor anchor reef tide gull".split(),
    "king queen crown sword knight tower throne shield banner feast court duke".split(),
    "star planet rocket moon orbit comet robot laser alien crater probe pilot".split(),
]
TOPIC_BY_WORD = {
    word: topic_id for topic_id, words in enumerate(TOPICS) for word in words
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return {
        doc_id: " ".join(rng.choices(TOPICS[doc_id % 3], k=14)) for doc_id in range(90)
    }


@pytest.fixture(scope="module")
def books(spark, texts):
    return make_books_df(spark, texts).withColumn(
        "bookshelf", (col("doc_id") % 3).cast("string")
    )


def test_clustering_separates_topics_regardless_of_partitioning(books, analyzer):
    indexes = [
        Index.build(books.repartition(num_partitions), analyzer)
        for num_partitions in (1, 5)
    ]
    assignments, repartitioned_assignments = (
        rows(cluster(index, 9).members) for index in indexes
    )
    assert assignments == repartitioned_assignments
    assert (
        len({(cluster_id, doc_id % 3) for doc_id, _, cluster_id, _ in assignments}) == 9
    )


def test_saved_shelf_model_classifies_held_out_books(spark, books, analyzer, tmp_path):
    term_counts = analyzer.count_books(books)
    model_path = str(tmp_path / "model")
    fit_shelf_model(
        term_counts.filter("doc_id < 60"), analyzer.num_features
    ).write.parquet(model_path)
    holdout_df = term_counts.filter("doc_id >= 60").drop("bookshelf")
    predictions = predict_shelves(holdout_df, spark.read.parquet(model_path))
    assert rows(predictions, "doc_id", "predicted") == [
        (i, str(i % 3)) for i in range(60, 90)
    ]
    empty_model = fit_shelf_model(
        term_counts.filter("doc_id < 0"), analyzer.num_features
    )
    assert set(rows(predict_shelves(holdout_df, empty_model), "predicted")) == {(None,)}


def test_shelf_model_learns_1000_classes(spark):
    label = (col("id") % 1000).cast("int")
    features_df = spark.range(3000).select(
        col("id").alias("doc_id"),
        label.cast("string").alias("bookshelf"),
        array(label, 1000 + (col("id") % 77).cast("int")).alias("features"),
    )
    model = fit_shelf_model(features_df.filter("doc_id < 2000"), 2000)
    predictions = predict_shelves(features_df.filter("doc_id >= 2000"), model)
    assert predictions.filter("predicted = bookshelf").count() == 1000


def test_top_term_of_dominant_topic_matches_true_topic(books, analyzer):
    topics = fit_topics(books, analyzer, count=6)
    top_term = max_by(col("main_terms")[0], "share")
    doc_top_terms = rows(
        topics.mixes.join(topics.terms, "topic").groupBy("doc_id").agg(top_term)
    )
    assert (
        sum(TOPIC_BY_WORD[word] == doc_id % 3 for doc_id, word in doc_top_terms) >= 85
    )
