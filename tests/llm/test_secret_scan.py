"""Tests for secret scanning. All keys and passwords here are synthetic test data."""

import random
import string

import numpy as np
import pytest

from plotseek.llm import jobs
from plotseek.llm.char_network import CharNetwork, Classifier
from plotseek.llm.secret_scan import fit_secret_model, label_findings, scan_secrets
from plotseek.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    documents,
    records,
    stored,
)

FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
SYLLABLES = "con ter na tion al re pre sent ing ment able ver si ty".split()


def generate_snippets(rng: random.Random, count: int) -> tuple[list, list]:
    """Generate random-key snippets and long-word snippets with identical surrounding context."""
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(16, 40))) for _ in range(count)
    ]
    words = ["".join(rng.choices(SYLLABLES, k=8)).capitalize() for _ in range(count)]
    return [("use the ", key, " here") for key in keys], [
        ("use the ", word, " here") for word in words
    ]


@pytest.fixture(scope="module")
def model(spark):
    keys, words = generate_snippets(random.Random(0), 400)
    rows = [(*key, True) for key in keys] + [(*word, False) for word in words]
    rows += [
        (None, "Nocontextatallhere", None, False),
        ("", None, "", True),
        ("", "x", "", None),
    ]
    return fit_secret_model(
        add_conflicting_columns(
            create_local_dataframe(spark, rows + rows[:9], FINDING_SCHEMA)
        )
    )


def test_gradients_match_finite_differences():
    network = CharNetwork(np.random.default_rng(0))
    labels = np.array([1, 0])
    snippets = [("key=", "a8F3kQ9z", " and"), ("", "Plainword", "é.")]

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(snippets)).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(snippets, labels)
    ):
        max_index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        parameter.flat[max_index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.02
        )


def test_classifies_unseen_keys_and_words(model):
    keys, words = generate_snippets(random.Random(1), 500)
    assert (model.probabilities(keys) >= model.threshold).mean() >= 0.98
    assert (model.probabilities(words) >= model.threshold).mean() <= 0.01


def test_noisy_labels_lower_threshold_and_preserve_calibration():
    rng = random.Random(2)
    (keys, words), (_, mislabelled_words) = generate_snippets(
        rng, 1600
    ), generate_snippets(rng, 400)
    secrets = rng.sample(keys + mislabelled_words, 2000)
    noisy_model = Classifier.fit(secrets, words, recall=0.95, seed=0)
    assert noisy_model.threshold < 0.5
    assert (
        noisy_model.probabilities(secrets[:500]) >= noisy_model.threshold
    ).mean() >= 0.95
    # Words make up 20% of positives and all negatives, so a word's odds of being a secret are 1:5.
    unseen_words = generate_snippets(rng, 500)[1]
    assert noisy_model.probabilities(unseen_words).mean() == pytest.approx(
        1 / 6, abs=0.05
    )


def test_preserves_rule_spans_and_adds_model_spans(spark, model):
    texts = [
        None,
        "",
        '🙂é API_KEY" : "0123456789abcdef" token=short Secret=AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM',
        "token=secret: plainplainplainplain; ſecret=plainplainplainplain passwd:plainplainplain",
        "word " * 200_000 + "password=" + "Zx9" * 100_000,
        "Send zq7Vt2LmP0aXw9RkB4yHc8Nd to the Representingconternationality.",
    ]
    rows = [*enumerate(texts), (None, texts[2]), (None, texts[2])]
    for row in records(
        scan_secrets(add_conflicting_columns(documents(spark, rows)), model)
    ):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        expected_model_spans = {
            texts[2]: [("learned", 71, 88)],
            texts[-1]: [("learned", 5, 29)],
        }
        assert spans == brute_force.find_rule_spans(
            row["text"]
        ) + expected_model_spans.get(row["text"], [])
        assert_conflicting_columns_preserved(row)


def test_falls_back_to_rules_without_training_data(spark):
    empty_df = documents(spark, [])
    assert fit_secret_model(label_findings(empty_df)) is None
    assert scan_secrets(empty_df, None).collect() == []
    docs_df = documents(spark, [(1, "zq7Vt2LmP0aXw9RkB4yHc8Nd 0123456789abcdef")])
    assert scan_secrets(docs_df, None).first().secrets == [("hex", 25, 25, 41, None)]


def test_job_matches_rules_with_low_false_positive_rate(spark, sample_dir):
    actual = collect_by_key(jobs.secret_scan(spark, sample_dir))
    false_positives = 0
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force.find_rule_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert actual[doc_id][:4] == (
            *counts,
            brute_force.sha256(",".join(serialized_spans)),
        )
        assert set(serialized_spans) <= set(actual[doc_id][4].split(","))
        false_positives += "learned" in actual[doc_id][4]
    assert false_positives <= 0.01 * len(actual)
