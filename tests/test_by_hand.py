"""Check jobs against hand-computed results on tiny tables. All rows are synthetic."""

from math import hypot, log, sqrt

import pytest

from tests.awkward_tables import SHIP, WHALE, at, book, make_edit, write_tables
from tests.support import running_jobs

LONG_WORD = "b" * 40
TEXTS = {1: "whale whale ship", 2: "ship map", 3: f"sea sea seal {LONG_WORD}"}
TABLES = {
    "raw_books": [
        book(doc_id, "500", f"Book {doc_id}", text) for doc_id, text in TEXTS.items()
    ],
    "book_edits": [
        make_edit(1, 1, 0, "500", deleted=True),
        make_edit(2, 3, 0, "500", "whale map"),
    ],
    "plot_queries": [(0, "whale")],
    "known_datasets": [("500", False)],
    "search_requests": [(0, at(0), f"shp seaa {LONG_WORD}c zzz", None, None)],
    "dump_vectors": [
        (1, "500", "Sound", None, None, None, None, [SHIP, WHALE], [2.0, 6.0]),
        (2, "500", "Foreign", None, None, None, None, [SHIP], [3.0]),
        (
            3,
            "500",
            "Damaged",
            None,
            None,
            None,
            None,
            [100_000, SHIP, SHIP],
            [2.0, None],
        ),
    ],
    "dump_models": [("500", at(0), [2.0] * 100_000)],
    "timing_log": [
        (
            10 * run_id + rep,
            run_id,
            at(rep),
            "500",
            "whale",
            rep,
            seconds if rep else 9.0,
        )
        for run_id, seconds in [(1, 1.0), (2, 2.0), (3, 3.0)]
        for rep in range(3)
    ],
    "health_checks": [
        (run_id, "500", at(0), 1000 * run_id, False, True) for run_id in (1, 2, 3)
    ],
}
# IDF of a term that appears in one (RARE) or two (SHARED) of the three books.
RARE, SHARED = log(4 / 2), log(4 / 3)
JOBS = (
    "search_bm25 search_with_feedback explain_hits audit_dump_vectors recover_idf_models "
    "idf_drift ranking_shift latency_scaling_fit spelling_suggestions"
).split()


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), TABLES)
    with running_jobs(spark, JOBS, data_dir, {}) as futures:
        yield lambda name, *columns: sorted(
            tuple(row[column] for column in columns)
            for row in futures[name].result().to_pylist()
        )


def test_bm25_score_matches_formula(result):
    # Book 1 has a term frequency of 2 and exactly the average document length.
    score = log(1 + 2.5 / 1.5) * 2.2 * 2 / (2 + 1.2)
    assert result("search_bm25", "doc_id", "score") == [(1, pytest.approx(score))]


def test_relevance_feedback_retrieves_book_sharing_term_with_top_hit(result):
    book1_vector = [
        2 * RARE / hypot(2 * RARE, SHARED),
        SHARED / hypot(2 * RARE, SHARED),
        0,
    ]
    book2_vector = [0, SHARED / hypot(SHARED, RARE), RARE / hypot(SHARED, RARE)]
    query = [
        weight + 0.75 * (a + b) / 2
        for weight, a, b in zip([1, 0, 0], book1_vector, book2_vector)
    ]
    score = sum(q * b for q, b in zip(query, book2_vector)) / sqrt(
        sum(q * q for q in query)
    )
    hits = result("search_with_feedback", "rank", "doc_id", "score", "initial_score")
    assert hits[1:] == [(2, 2, pytest.approx(score), 0)]


def test_explain_hits_reports_term_contribution(result):
    contribution = pytest.approx(2 * RARE / hypot(2 * RARE, SHARED))
    actual = result(
        "explain_hits", "doc_id", "feature", "terms", "contribution", "collision_only"
    )
    assert actual == [(1, WHALE, ["whale"], contribution, False)]


def test_dump_audit_and_idf_recovery(result):
    corruption_types = [
        "not_ascending",
        "null_entry",
        "out_of_range",
        "unequal_lengths",
    ]
    expected_problems = [
        (2, "other_build"),
        *((3, problem) for problem in corruption_types),
    ]
    assert result("audit_dump_vectors", "vector_id", "problem") == expected_problems
    recovered = result(
        "recover_idf_models", "feature", "doc_freq", "idf", "delivered_idf"
    )
    assert recovered == [(SHIP, 3, 0, 2), (WHALE, 1, pytest.approx(RARE), 2)]


def test_idf_drift_after_edits(result):
    # "whale", "ship" and "map" remain, with IDFs of ln 1.5, ln 1.5 and 0 over the two books left.
    idf_deltas = [RARE - log(1.5), log(1.5) - SHARED, RARE]
    count_columns = [
        "docs_before",
        "docs_after",
        "features_added",
        "features_lost",
        "features_kept",
    ]
    (actual,) = result("idf_drift", *count_columns, "mean_change", "max_change")
    assert actual == pytest.approx((3, 2, 0, 3, 3, sum(idf_deltas) / 3, RARE))


def test_ranking_shift_after_edits(result):
    actual = result("ranking_shift", "doc_id", "rank_before", "rank_after", "movement")
    assert actual == [(1, 1, None, "left"), (2, 2, 2, "same"), (3, 3, 1, "up")]


def test_latency_fit_recovers_slope_and_intercept(result):
    (actual,) = result("latency_scaling_fit", "per_1000_books_s", "intercept_s")
    assert actual == pytest.approx((1, 0))


def test_spelling_suggests_most_frequent_candidate_for_short_and_long_words(result):
    suggestions = [(f"{LONG_WORD}c", LONG_WORD), ("seaa", "sea"), ("shp", "ship")]
    assert result("spelling_suggestions", "term", "suggestion") == suggestions
