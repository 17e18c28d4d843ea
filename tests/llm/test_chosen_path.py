"""Tests for the Chosen Path Jaccard similarity join."""

import random

import pytest

from plotseek.llm import jobs
from plotseek.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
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


def assert_equals_brute_force(
    spark, texts: list[list[str]], config: ChosenPathConfig
) -> None:
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    expected_pairs = brute_force.find_jaccard_pairs(
        rows, config.threshold, config.shingle_words
    )
    linked_df = link_near_duplicates(documents(spark, rows), config)
    assert expected_pairs and collect_by_key(
        linked_df.select("doc_id", "class_id", "n_links")
    ) == brute_force.find_connected_components(range(len(rows)), expected_pairs)


def test_run_count_increases_with_depth_and_recall():
    default_config = ChosenPathConfig()
    high_recall_config = ChosenPathConfig(recall=0.999)
    assert (
        1
        < default_config.runs_for(3)
        < default_config.runs_for(21)
        < high_recall_config.runs_for(21)
    )
    assert ChosenPathConfig(threshold=1).runs_for(21) == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(0), []
    for shared_shingles in [80] * 300 + [79] * 100:
        words = generate_random_words(rng, 104)
        texts += [words, words[: shared_shingles + 4]]
    assert_equals_brute_force(spark, texts, ChosenPathConfig())


def test_oversized_buckets_are_split_or_compared_in_tiles(spark):
    rng = random.Random(1)
    original = generate_random_words(rng, 90)
    prefix = generate_random_words(rng, 40)
    near_duplicates = [list(original) for _ in range(80)]
    for words in near_duplicates:
        for position in rng.sample(range(90), rng.randint(1, 2)):
            words[position] = f"changed{rng.random()}"
    prefixed_texts = [
        prefix + generate_random_words(rng, rng.randint(2, 60)) for _ in range(120)
    ]
    source_words = generate_random_words(rng, 300)
    sliding_windows = [source_words[start : start + 100] for start in range(0, 200, 8)]
    texts = (
        near_duplicates
        + prefixed_texts
        + sliding_windows
        + [original] * 30
        + [prefixed_texts[5] + ["more"]]
    )
    assert_equals_brute_force(
        spark, rng.sample(texts, len(texts)), ChosenPathConfig(bucket_size=24)
    )


def test_counts_links_in_dense_near_duplicate_cluster(spark):
    rng = random.Random(3)
    original = generate_random_words(rng, 150)
    texts = [list(original) for _ in range(200)]
    for words in texts:
        for position in rng.sample(range(150), rng.choice([1, 1, 1, 2, 3])):
            words[position] = f"changed{rng.random()}"
    assert_equals_brute_force(
        spark, texts + texts[:9], ChosenPathConfig(bucket_size=16)
    )


def test_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(2), 150_000))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, " a\n\tb"),
        (7, "b a"),
    ]
    rows += [
        (6, " a\n\tb"),
        (6, None),
        (None, "a b"),
        (8, long_text),
        (9, f"More {long_text}"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    actual = records(link_near_duplicates(docs_df))
    assert len(actual) == len(rows)
    for row in actual:
        expected_links = {5: (5, 1), 6: (5, 1), 8: (8, 1), 9: (8, 1)}
        assert (row["class_id"], row["n_links"]) == expected_links.get(
            row["doc_id"], (row["doc_id"], 0)
        )
    assert_conflicting_columns_preserved(actual[0], ["n_links"])

    deduplicated = records(
        drop_near_duplicates(docs_df.union(docs_df.filter("doc_id = 5"))).orderBy(
            "doc_id"
        )
    )
    assert [row["doc_id"] for row in deduplicated] == [None, 1, 2, 3, 4, 5, 7, 8]
    assert list(deduplicated[0]) == docs_df.columns


def test_empty_input(spark):
    assert link_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = brute_force.find_connected_components(
        [row[0] for row in rows], brute_force.find_jaccard_pairs(rows)
    )
    assert collect_by_key(jobs.jaccard_join(spark, sample_dir)) == expected
