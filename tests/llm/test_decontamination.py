"""Tests for benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plotseek.llm import jobs
from plotseek.llm.arrays import lengths_to_offsets
from plotseek.llm.decontamination import WuManber, mark_contamination
from plotseek.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    documents,
    generate_random_words,
    records,
    stored,
)

ITEM_SCHEMA = "item_id bigint, text string"
PADDING = bytes(8)


def build_matcher(patterns: list[bytes]) -> WuManber:
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    return WuManber(b"".join(patterns) + PADDING, offsets[:-1], offsets[1:])


@given(
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1),
    st.text("ab", max_size=90),
)
def test_matcher_finds_all_pattern_occurrences(patterns, text):
    text *= 12
    actual = build_matcher([p.encode() for p in patterns]).occurrences(
        text.encode() + PADDING
    )
    assert sorted(actual) == [
        (position, pattern_index)
        for position in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]


def test_shift_table_skips_most_non_matching_text():
    rng = np.random.default_rng(0)
    matcher = build_matcher([rng.bytes(60) for _ in range(200)])
    assert matcher.shifts.mean() > 45 and len(matcher.stops(rng.bytes(100_000))) < 50


@pytest.mark.parametrize("max_benchmark_bytes", [2**20, 150])
def test_matches_brute_force_on_edge_case_rows(spark, max_benchmark_bytes):
    rng = random.Random(0)
    passage = generate_random_words(rng, 30)
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:18])),
        (11, "Élan, VITAL"),
        (12, "a"),
    ]
    items += [
        (11, "Élan, VITAL"),
        (11, "other text"),
        (None, "no id"),
        (13, None),
        (14, "?!"),
    ]
    texts = [
        None,
        "",
        "...",
        "a a A",
        "élan vital ÉLAN_vital",
        "no id",
        "aa other textual",
    ]
    texts += [" ".join(passage[:12]), "-\n".join(passage[3:20]).upper()]
    texts += [
        " ".join(passage[:13] + ["x"] * padding) for padding in (247, 248, 300_000)
    ]
    rows = [*enumerate(texts), (None, texts[3]), (None, texts[3])]
    docs_df = add_conflicting_columns(documents(spark, rows))
    benchmark_df = add_conflicting_columns(
        create_local_dataframe(spark, items, ITEM_SCHEMA)
    )

    actual = records(
        mark_contamination(
            docs_df, benchmark_df, max_benchmark_bytes=max_benchmark_bytes
        )
    )
    expected = brute_force.find_benchmark_matches(
        [row["text"] for row in actual], items, 13
    )
    assert len(actual) == len(rows)
    for row, (n_words, hits, item_ids) in zip(actual, expected):
        covered_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], covered_positions, row["item_ids"]) == (
            n_words,
            sorted(hits),
            item_ids,
        )
        assert (row["n_hit"], row["contaminated"]) == (
            len(hits),
            0 < n_words <= 20 * len(hits),
        )
        assert_conflicting_columns_preserved(row, ["n_words", "hit_spans"])


def test_duplicate_benchmark_ngrams_do_not_cause_match_explosion(spark):
    # Matching each n-gram separately would yield a billion matches for the repetitive text alone.
    repetitive_text = "la " * 10_000
    instruction = " ".join(generate_random_words(random.Random(1), 20))
    items = [
        (0, repetitive_text),
        *((i, f"{instruction} question{i}") for i in range(1, 2001)),
    ]
    docs_df = documents(
        spark,
        [(1, repetitive_text * 10), (2, f"{instruction} and " * 50), (3, "la " * 12)],
    )
    marked_df = mark_contamination(
        docs_df, create_local_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert collect_by_key(
        marked_df.selectExpr("doc_id", "n_hit", "size(hit_spans)", "size(item_ids)")
    ) == {
        1: (100_000, 1, 1),
        2: (1000, 50, 2000),
        3: (0, 0, 0),
    }


def test_empty_documents_or_benchmark(spark):
    empty_benchmark_df = create_local_dataframe(spark, [], ITEM_SCHEMA)
    benchmark_df = create_local_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
    assert mark_contamination(documents(spark, []), benchmark_df).collect() == []
    row = mark_contamination(documents(spark, [(1, "a b")]), empty_benchmark_df).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_job_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(*stored(sample_dir, "documents", "doc_id", "text"))
    matches = brute_force.find_benchmark_matches(
        texts, stored(sample_dir, "benchmark", "item_id", "text"), 13
    )
    expected = {}
    for doc_id, (n_words, hits, item_ids) in zip(doc_ids, matches):
        digest = brute_force.sha256(",".join(item_ids))
        expected[doc_id] = (
            n_words,
            len(hits),
            len(item_ids),
            digest,
            0 < n_words <= 20 * len(hits),
        )
    assert collect_by_key(jobs.decontamination(spark, sample_dir)) == expected
