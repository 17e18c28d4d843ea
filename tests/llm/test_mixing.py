"""Tests for resampling sources to target mixture weights."""

from collections import Counter

import pytest

from plotseek.llm import jobs
from plotseek.llm.mixing import round_robin_weights, mix_sources, named_weights
from plotseek.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    records,
    stored,
)
from tests.support import LARGE_DATA_SETTINGS, configured

SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # A 1,500-word budget is split 5:2:1:5. "B" is capped at 20, then null at 600, then "a" at 500.
    source_sizes = {"B": 10, "a": 250, "é": 440, None: 300}
    rows = [
        (doc_id, source, "w " * n_words)
        for doc_id, (source, n_words) in enumerate(source_sizes.items())
    ]
    mixed_df = jobs.build_training_mix(
        create_local_dataframe(spark, rows, SCHEMA), keep_unused=True
    )
    targets = {row["source"]: row["target"] for row in records(mixed_df)}
    assert targets == pytest.approx({"B": 20, "a": 500, "é": 380, None: 600})


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    rows = [(i, "big" if i < 6000 else "small", f"two w{i}") for i in range(8000)]
    docs_df = create_local_dataframe(spark, rows, SCHEMA)
    weights = named_weights({"big": 3, "small": 5})
    copy_counts = Counter(
        row["doc_id"] for row in records(mix_sources(docs_df, weights))
    )
    big_counts = [copy_counts[i] for i in range(6000)]
    small_counts = [copy_counts[i] for i in range(6000, 8000)]
    assert (set(big_counts), set(small_counts)) == ({0, 1}, {2, 3})
    assert (sum(big_counts), sum(small_counts)) == pytest.approx((3000, 5000), rel=0.04)
    with configured(spark, LARGE_DATA_SETTINGS):
        repartitioned_rows = records(mix_sources(docs_df.repartition(7), weights))
    assert Counter(row["doc_id"] for row in repartitioned_rows) == copy_counts


def test_round_robin_weights_cycle_across_partitions(spark):
    sources = [f"s{i:04}" for i in range(500)] + [None]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = round_robin_weights([5, 2, 1])(
            create_local_dataframe(spark, zip(sources), "source string")
        )
    assert dict(weights_df.collect()) == {
        source: [5, 2, 1][i % 3] for i, source in enumerate(sources)
    }


def test_edge_case_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "z " * 200_000)]
    rows += [(2, "a", None), (3, "wordless", "")]
    docs_df = add_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    actual = records(
        mix_sources(docs_df, named_weights({None: 1}, 1), budget=9, max_repeats=2)
    )
    copy_counts = Counter(
        (row["doc_id"], row["size"], row["source_size"]) for row in actual
    )
    assert copy_counts == {(1, 2, 4): 4, (None, 200_000, 200_000): 2, (2, 0, 4): 2}
    assert_conflicting_columns_preserved(actual[0], ["size", "copy"])
    assert (
        jobs.build_training_mix(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_job_meets_word_budget(spark, sample_dir):
    actual = collect_by_key(jobs.source_mix(spark, sample_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for doc_id, source, text in stored(
        sample_dir, "documents", "doc_id", "source", "text"
    ):
        n_words, _, targets[source], n_sampled_words = actual[doc_id]
        assert n_words == len(
            brute_force.split_on_whitespace(text)
        ) and n_sampled_words in (0, n_words, 2 * n_words)
        source_sizes[source] += n_words
        sampled_sizes[source] += n_sampled_words
    assert {row[1] for row in actual.values()} == set(source_sizes.values())
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    assert sampled_sizes.total() == pytest.approx(1.5 * source_sizes.total(), rel=0.04)
