"""Tests for line quality scoring with a conditional random field (CRF)."""

from itertools import pairwise, product

import numpy as np
import pytest

from plotseek.llm import jobs
from plotseek.llm.line_quality import fit_line_model, forward_backward, score_quality
from plotseek.llm.optimizer import sigmoid
from plotseek.workspace import create_local_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    documents,
    records,
    stored,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
# Both lines are synthetic test data.
PROSE = "The keeper of the light walked down to the shore, and the boats came in with the evening."
SPAM_TEXT = "BUY!! NOW!! CHEAP!! OFFER!! CLICK!! HERE!! TODAY!! ONLY!! BEST!! PRICE!! DEAL!! SALE!!"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return jobs.fit_quality_model(spark, sample_dir)


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(0, 2, 11)
    transitions = rng.normal(0, 2, (2, 2))
    offsets, expected = np.array([0, 1, 1, 7, 11]), []
    for start, end in pairwise(offsets):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)), int)
        scores = label_sequences @ emissions[start:end]
        scores += transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(
            axis=1
        )
        expected += list(np.exp(scores) @ label_sequences / np.exp(scores).sum())
    forward, backward = forward_backward(emissions, transitions, offsets)
    assert sigmoid(forward + emissions + backward) == pytest.approx(expected)


def test_held_out_recall_meets_minimum_for_both_classes(spark, sample_dir):
    actual = collect_by_key(jobs.quality_scores(spark, sample_dir))
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    for label, min_recall in [(1, 0.99), (0, 0.9)]:
        held_out = [
            actual[doc_id]
            for doc_id, quality in labels
            if quality == label and actual[doc_id][0]
        ]
        assert (
            np.mean([predicted == label for _, _, predicted in held_out]) >= min_recall
        )
    assert all(predicted == (score >= 0.3) for _, score, predicted in actual.values())


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, model):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    flipped_quality = labels_df.quality.bitwiseXOR(jobs.is_held_out().cast("int"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert np.array_equal(
        jobs.fit_quality_model(spark, str(tmp_path)).weights, model.weights
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        PROSE.replace("boats", replacement)
        for replacement in ("ships", "gulls", "waves", "tides")
    ]
    lines += [SPAM_TEXT[start:] for start in (0, 6, 12, 20)]
    (row,) = records(score_quality(documents(spark, [(1, "\n\n".join(lines))]), model))
    assert min(row["line_scores"][:3]) > 0.5 > max(row["line_scores"][4:])
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=[*map(len, lines)])
    )


def test_edge_case_rows(spark, model):
    texts = [None, "", " \n\t", PROSE, PROSE, f"{SPAM_TEXT}\n" * 8000, "é" * 600_000]
    rows = [
        (None if text == PROSE else doc_id, text) for doc_id, text in enumerate(texts)
    ]
    actual = records(
        score_quality(add_conflicting_columns(documents(spark, rows)), model).orderBy(
            "doc_id"
        )
    )
    prose, duplicate_prose, null, empty, blank, spam, long_word = (
        row["score"] for row in actual
    )
    assert (null, empty, blank) == (0, 0, 0)
    assert spam < 0.3 < prose == duplicate_prose and 0 <= long_word <= 1
    assert_conflicting_columns_preserved(actual[0], ["score"])
    assert score_quality(documents(spark, []), model).collect() == []


def test_invalid_or_missing_labels_leave_model_untrained(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (1, SPAM_TEXT),
                (2, SPAM_TEXT),
                (3, SPAM_TEXT),
                (4, None),
                (None, SPAM_TEXT),
            ],
        )
    )
    invalid_labels = [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 0), (99, 0)]
    for label_rows in (invalid_labels, []):
        untrained_model = fit_line_model(
            docs_df,
            add_conflicting_columns(
                create_local_dataframe(spark, label_rows, LABEL_SCHEMA)
            ),
        )
        assert untrained_model.score([SPAM_TEXT.encode()])["score"].tolist() == [0.5]
