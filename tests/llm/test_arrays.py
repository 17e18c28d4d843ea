"""Tests for the helpers shared by the operators."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, sqrt

from plotseek.llm.arrays import Words
from plotseek.llm.frames import SPANS, map_groups, merge_spans
from plotseek.llm.links import connected_components
from plotseek.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.support import configured


@given(st.lists(st.text("ab\0é \n\v\x1c\xa0", max_size=40).map(str.encode), max_size=5))
def test_words_match_bytes_split_and_hash_by_full_content(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes.tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_sequence_hash_depends_on_word_order_not_position():
    hashes = Words([b"a b c", b"x  a\tb b a"]).sequence_hashes(np.array([0, 4, 6]), 2)
    assert hashes[0] == hashes[1] != hashes[2]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(7, 9), (0, 5), (1, 2), (5, 6), (7, 9)]
    df = create_local_dataframe(spark, [(spans,), ([],)], f"spans {SPANS}")
    merged = [row[0] for row in df.select(merge_spans(col("spans"))).collect()]
    assert merged == [[(0, 6), (7, 9)], []]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    def count_group_rows(batch, bounds):
        return {"key": batch["key"].to_numpy()[bounds[:-1]], "rows": np.diff(bounds)}

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(
            df, ["key"], count_group_rows, "key bigint, rows bigint"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    shuffled = (np.random.default_rng(0).permutation(150) + 1000).tolist()
    edges = [(n, n + 1) for n in range(100)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, leaf) for leaf in range(2000, 2050)] + [(7000, 7000)]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "id bigint, root bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, (root, _) in expected.items() if n != root
    )
