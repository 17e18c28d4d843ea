"""Tests for substring deduplication, which removes passages found in earlier documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plotseek.llm import jobs
from plotseek.llm.substrings import find_matching_spans, remove_repeated_passages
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


@given(st.text("ab", max_size=30), st.text("ab\0", max_size=40), st.integers(1, 7))
def test_matching_spans_cover_exactly_the_shared_windows(
    target, reference, window_size
):
    starts = [
        s
        for s in range(len(target) - window_size + 1)
        if target[s : s + window_size] in reference
    ]
    covered_positions = {
        i
        for span in find_matching_spans(target, reference, window_size)
        for i in range(*span)
    }
    assert covered_positions == {
        i for start in starts for i in range(start, start + window_size)
    }


def test_finds_window_spanning_greedy_parse_boundary():
    assert list(find_matching_spans("abcdef", "abc\0bcde", 4)) == [(1, 5)]


@pytest.mark.parametrize("max_bucket_blocks", [256, 2])
def test_matches_brute_force_on_overlapping_and_periodic_passages(
    spark, max_bucket_blocks
):
    rng = random.Random(1)
    passages = [generate_random_words(rng, 60), ["la"] * 400, ["x", "y", "é\xa0z"] * 20]
    rows = [(None, " ".join(passages[0])), (1, None), (2, ""), (3, " \t\n")]
    for _ in range(150):
        words = []
        for passage in rng.choices(passages, [6, 1, 1], k=rng.randrange(4)):
            start = rng.randrange(len(passage))
            words += (
                generate_random_words(rng, rng.randrange(30), 2)
                + passage[start : start * 3]
            )
        text = "".join(word + rng.choice([" ", "\n", " \r\n"]) for word in words)
        rows.append((rng.randrange(-50, 100), text))
    rows += rows[-5:]

    deduplicated = records(
        remove_repeated_passages(documents(spark, rows), 12, max_bucket_blocks)
    )
    actual = [
        (
            row["doc_id"],
            brute_force.split_on_whitespace(row["text"]),
            row["n_words"],
            row["n_removed"],
        )
        for row in deduplicated
    ]
    word_counts = [len(brute_force.split_on_whitespace(text)) for _, text in rows]
    expected = [
        (doc_id, remaining_words, n_words, n_words - len(remaining_words))
        for (doc_id, _), remaining_words, n_words in zip(
            rows, brute_force.remove_duplicate_spans(rows, 12), word_counts
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_whitespace_and_other_columns_for_long_texts(spark):
    long_text = " ".join(generate_random_words(random.Random(2), 150_000))
    rows = [(1, long_text), (2, f"Own\tstart.\n{long_text}\n\nOwn end."), (3, None)]
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows))
    )
    first, second, third = records(deduplicated_df.orderBy("doc_id"))
    assert (first["text"], third["text"]) == (long_text, None)
    assert second["text"] == "Own\tstart.\n\n\nOwn end."
    assert second["removed_spans"] == [{"start": 2, "end": 150_002}]
    assert_conflicting_columns_preserved(second, ["n_words"])


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = {}
    for (doc_id, text), remaining_words in zip(
        rows, brute_force.remove_duplicate_spans(rows, 50)
    ):
        n_words = len(brute_force.split_on_whitespace(text))
        expected[doc_id] = (
            n_words,
            n_words - len(remaining_words),
            brute_force.sha256(" ".join(remaining_words)),
        )
    assert collect_by_key(jobs.substring_dedup(spark, sample_dir)) == expected
