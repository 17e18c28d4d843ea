"""Tests for jobs that run against the output of a previous run."""

from dataclasses import replace

import pytest

from plotseek.errors import IncompatibleIndexError
from plotseek.plans import serving, standing
from plotseek.plans.inputs import Inputs
from plotseek.sources.index_store import IndexStore
from tests.awkward_tables import EDGE_CASE_TABLES, at, write_tables
from tests.support import make_books_df, connect, rows

SERVING_JOBS = [
    "search_one_query",
    "search_batch",
    "search_query_battery",
    "search_stream",
]


def test_rejects_incompatible_dataset_and_serves_compatible_ones(spark, tmp_path):
    queries = [("whale", "500"), ("whale", "1000"), ("the", "1000"), ("whale", "2000")]
    requests = [
        (request_id, at(0), q, dataset, "1")
        for request_id, (q, dataset) in enumerate(queries)
    ]
    input_dir = write_tables(
        tmp_path, EDGE_CASE_TABLES | {"raw_books": [], "search_requests": requests}
    )
    analyzer = Inputs(spark, input_dir).analyzer
    store = IndexStore(spark, str(tmp_path / "index"))
    store.build(make_books_df(spark, {1: "ship", 2: "whale"}), analyzer)
    store.build(
        make_books_df(spark, {3: "whale"}, "1000"), replace(analyzer, num_features=64)
    )

    responses_df = serving.serve_existing_index(
        spark, input_dir, store.path, str(tmp_path / "out")
    )
    assert rows(responses_df, "request_id", "rank", "status", "doc_id") == [
        (0, 1, "ok", 2),
        (1, 0, "incompatible_index", None),
        (2, 0, "ok", None),
        (3, 0, "dataset_not_built", None),
    ]
    rejected_df = spark.read.csv(str(tmp_path / "out" / "refused"), header=True)
    assert rows(rejected_df) == [("1000", "num_features 64 instead of 100000")]
    with pytest.raises(IncompatibleIndexError, match="1000"):
        standing.search_query_battery(spark, input_dir, index_dir=store.path)
