"""Every large-batch path shuffles the books once, writing fewer bytes than their raw weights."""

from dataclasses import replace

import numpy as np
import pytest

from plotseek.operators import requests
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import IdfModel, Index
from plotseek.operators.search import QueryBatch, approximate_matches
from plotseek.workspace import materialize, create_local_dataframe
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    rows,
    shuffle_meter,
    generate_sparse_weights,
    make_vectors_df,
)


@pytest.fixture(autouse=True)
def too_large_to_prune(monkeypatch):
    monkeypatch.setattr("plotseek.operators.pruning.MIN_JOINED_ROWS", 10**7)


@pytest.fixture(scope="module")
def index(spark):
    vectors = make_vectors_df(
        spark,
        np.ceil(3 * generate_sparse_weights(3000, 600, 40)) * np.log(range(2, 602)),
    )
    metadata = vectors.selectExpr(
        "doc_id", "dataset", "'T' title", "'A' author", "'L' link"
    )
    return Index(IdfModel.fit(vectors, Analyzer(num_features=600)), metadata, vectors)


@pytest.fixture(scope="module")
def validated(spark):
    records = [(1, "white whale", "500", 3, "ok"), (2, "lost crown", "500", 5, "ok")]
    schema = "request_id bigint, q string, dataset string, top_n int, status string"
    return materialize(create_local_dataframe(spark, records, schema))


def test_responses_stay_within_shuffle_budget(spark, index, validated):
    with configured(spark, LARGE_DATA_SETTINGS), shuffle_meter(
        spark
    ) as shuffle_metrics:
        actual = rows(
            requests.responses(validated, requests.execute_requests(validated, index))
        )
    assert actual == rows(
        requests.responses(validated, requests.execute_requests(validated, index))
    )
    assert [response[:3] for response in actual] == [(1, 200, 3), (2, 200, 5)]
    assert shuffle_metrics["bytes"] < 4 * index.posting_count


def test_imported_vector_search_stays_within_shuffle_budget(spark, index, validated):
    with configured(spark, LARGE_DATA_SETTINGS), shuffle_meter(
        spark
    ) as shuffle_metrics:
        actual = rows(
            requests.execute_requests(
                validated, replace(index, imported=True, signed=True)
            )
        )
    assert len(actual) == 8 and actual == rows(
        requests.execute_requests(validated, index)
    )
    assert shuffle_metrics["bytes"] < 4 * index.posting_count


def test_approximate_search_stays_within_shuffle_budget(spark, index, validated):
    batch = QueryBatch.of(validated.drop("status"), index.model)
    with configured(spark, LARGE_DATA_SETTINGS), shuffle_meter(
        spark
    ) as shuffle_metrics:
        actual = rows(
            materialize(approximate_matches(index, batch)),
            "request_id",
            "rank",
            "doc_id",
        )
    assert actual == rows(
        requests.execute_requests(validated, index), "request_id", "rank", "doc_id"
    )
    assert shuffle_metrics["bytes"] < 4 * index.posting_count
