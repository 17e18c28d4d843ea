"""Test that TF-IDF weighting avoids a shuffle when the model's actual size allows a broadcast."""

import math
from dataclasses import replace

import pytest

from plotseek.operators.indexing import Index
from plotseek.operators.scaling import BROADCAST_LIMIT_SETTING
from plotseek.workspace import materialize
from tests.support import make_books_df, configured, shuffle_meter


def test_small_model_in_large_feature_space_does_not_shuffle_corpus(spark, analyzer):
    books_df = make_books_df(spark, {1: "whale whale", 2: "ship", 3: "the"})
    books_df = books_df.union(make_books_df(spark, {4: "whale"}, "100"))
    term_counts_df = materialize(
        replace(analyzer, num_features=1000).count_books(books_df)
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        index = Index.from_counts(
            term_counts_df, replace(analyzer, num_features=1_000_000)
        )
    with shuffle_meter(spark) as shuffle_metrics:
        weights = dict(index.vectors.select("doc_id", "weights").collect())
    assert shuffle_metrics["rows"] == 0
    idf = math.log(2)
    assert weights == {
        1: pytest.approx([2 * idf]),
        2: pytest.approx([idf]),
        3: [],
        4: [0],
    }
