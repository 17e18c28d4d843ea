"""Validate approximate and model-based jobs against exact values and held-out data."""

import json

import numpy as np
import pandas as pd
import pytest

from plotseek.plans import (
    corpus_sql,
    indexes_sql,
    latency_sql,
    serving_sql,
)
from plotseek.plans.inputs_sql import build_statement
from plotseek.plans.registry import get_all_jobs, get_all_statements
from tests.support import LARGE_DATA_SETTINGS, connect, running_jobs

ESTIMATED_JOBS = sorted(
    get_all_jobs().keys() - get_all_statements().keys() - {"serve_existing_index"}
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_name(request):
    return request.param


@pytest.fixture(scope="module")
def result(request, spark, data_name):
    settings = LARGE_DATA_SETTINGS if data_name == "awkward_dir" else {}
    with running_jobs(
        spark, ESTIMATED_JOBS, request.getfixturevalue(data_name), settings
    ) as futures:
        yield lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def exact(request, data_name):
    conn = connect(request.getfixturevalue(data_name))
    return lambda sql: conn.sql(sql).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def cosines(exact) -> dict[str, pd.DataFrame]:
    """Return each dataset's pairwise cosine similarity matrix, excluding zero-norm vectors."""
    matrices = {}
    for dataset, postings in (
        exact(indexes_sql.INVERTED_INDEX).query("norm > 0").groupby("dataset")
    ):
        normalized = postings.assign(unit=postings.weight / postings.norm)
        matrix = normalized.pivot(
            index="doc_id", columns="feature", values="unit"
        ).fillna(0)
        matrices[dataset] = matrix @ matrix.T
    return matrices


def test_response_bodies_contain_exact_hits(result, exact):
    responses = result("search_responses").merge(
        exact(serving_sql.VALIDATE_REQUESTS), how="outer"
    )
    hits = exact(serving_sql.SEARCH_BATCH).sort_values("rank")
    status_codes = {
        "ok": 200,
        "empty_query": 400,
        "unknown_dataset": 400,
        "dataset_not_built": 503,
    }
    assert responses.request_id.is_unique
    for row in responses.itertuples():
        body = json.loads(row.response)
        request_hits = hits[hits.request_id == row.request_id]
        expected = request_hits[
            ["rank", "title", "author", "link", "similarity"]
        ].to_dict("records")
        assert row.code == status_codes[row.status]
        assert row.top_title == (expected[0]["title"] if expected else None)
        if row.status == "ok":
            assert row.hit_count == len(expected)
            assert body == dict(
                query=row.q, dataset=row.dataset, count=len(expected), results=expected
            )
        else:
            assert pd.isna(row.hit_count)
            assert list(body) == ["error"] and body["error"]


def test_approximate_search_has_exact_scores_and_high_recall(result, exact):
    actual = result("search_batch_approx")
    exact_scores = exact(
        build_statement(
            serving_sql.HITS, "SELECT id request_id, doc_id, score FROM ranked"
        )
    )
    assert len(actual.merge(exact_scores)) == len(actual)
    exact_hits = exact(build_statement(serving_sql.HITS, "FROM hits WHERE score > 0"))
    top_scores = exact_hits.groupby("request_id").score
    is_top_hit = actual.score >= actual.request_id.map(top_scores.min())
    recall = is_top_hit.groupby(actual.request_id).sum() / top_scores.size()
    assert recall.notna().all() and recall.max() <= 1
    assert recall.mean() >= 0.95


def test_vocabulary_estimates_are_within_tolerance(result, exact):
    estimates = result("vocabulary_size_approx").set_index(["scope", "dataset"])
    profile = exact(corpus_sql.CORPUS_PROFILE).assign(scope="dataset")
    counts = profile.set_index(["scope", "dataset"])[estimates.columns]
    vocabulary = exact(corpus_sql.STEM_VOCABULARY)
    counts.loc[("all", ""), :] = [
        counts.books.sum(),
        len(vocabulary),
        vocabulary.stem.nunique(),
    ]
    assert estimates.books.to_dict() == counts.books.to_dict()
    np.testing.assert_allclose(estimates.loc[counts.index], counts, rtol=0.03)


def test_percentiles_are_observed_values_within_rank_tolerance(result, exact):
    estimates = result("latency_percentiles_approx").set_index(["dataset", "phase"])
    timings = exact(latency_sql.LABEL_CACHE_PHASE)
    groups = timings[np.isfinite(timings.time_s)].groupby(["dataset", "phase"]).time_s
    assert estimates.n.to_dict() == groups.size().to_dict()
    assert estimates.max_s.to_dict() == groups.max().to_dict()
    for group, times in groups:
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            rank_error = abs(np.arange(1, len(times) + 1) - quantile * len(times))
            assert (
                estimates.at[group, column]
                in np.sort(times)[rank_error <= 0.002 * len(times) + 1]
            )
