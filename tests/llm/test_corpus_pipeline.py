"""Tests for the pipeline that converts raw documents to a token archive."""

from collections import Counter

import pytest

import corpus_pipeline
from plotseek.llm import jobs
from plotseek.workspace import materialize, create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns, records, stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_applies_every_stage(spark, sample_dir):
    high_quality_df = jobs.quality_scores(spark, sample_dir).filter("predicted = 1")
    high_quality_ids = {row.doc_id for row in high_quality_df.collect()}
    rows = [
        row
        for row in stored(sample_dir, "documents", "doc_id", "text")
        if row[0] in high_quality_ids
    ]
    components = brute_force.find_connected_components(
        high_quality_ids, brute_force.find_jaccard_pairs(rows)
    )
    deduplicated_ids, texts = zip(
        *[row for row in rows if components[row[0]][0] == row[0]]
    )
    matches = brute_force.find_benchmark_matches(
        texts, stored(sample_dir, "benchmark", "item_id", "text"), 13
    )
    clean_ids = [
        doc_id
        for doc_id, (n_words, hits, _) in zip(deduplicated_ids, matches)
        if 20 * len(hits) < n_words
    ]
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    assert (
        docs_df.count() > len(high_quality_ids) > len(deduplicated_ids) > len(clean_ids)
    )

    mixed_df = jobs.build_training_mix(docs_df.filter(docs_df.doc_id.isin(clean_ids)))
    archived = records(corpus_pipeline.run(spark, sample_dir).orderBy("start"))
    assert [row["doc_id"] for row in archived] == sorted(
        row["doc_id"] for row in records(mixed_df)
    )
    assert set(Counter(row["doc_id"] for row in archived).values()) == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    # Synthetic test data.
    prose = "The keeper of the light walked down to the shore, and the boats came in."
    rows = [(1, prose, "en", "a", 72)] * 2 + [(None, prose, None, None, None)]
    rows += [(2, None, None, None, None), (3, "", "en", "a", 0)]
    rows += [(4, "SALE!! " * 90_000, "", "b", 1)]
    docs_df = add_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    result_df = materialize(stage(spark, docs_df, sample_dir))
    output_counts = Counter(row["doc_id"] for row in records(result_df))
    input_counts = {1: 2, None: 1, 2: 1, 3: 1, 4: 1}
    expected = {
        "quality": {1: 2, None: 1},
        "near_duplicates": input_counts | {1: 1},
        "mixing": {1: 4, None: 2, 2: 2, 3: 2, 4: max(1, min(2, output_counts[4]))},
    }
    assert output_counts == expected.get(name, input_counts)
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    assert (
        stage(spark, create_local_dataframe(spark, [], SCHEMA), sample_dir).collect()
        == []
    )
