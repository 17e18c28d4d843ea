"""Tests for license detection, which aligns text to templates by diagonal voting."""

import re

from plotseek.llm import jobs, licenses
from plotseek.llm.license_templates import NOTICES
from plotseek.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    add_conflicting_columns,
    documents,
    records,
    stored,
)


def collect_license_spans(spark, texts: list) -> list[list[tuple]]:
    rows = records(scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id"))
    fields = ("label", "start", "end", "similarity")
    return [[tuple(map(span.get, fields)) for span in row["licenses"]] for row in rows]


def test_finds_all_license_name_occurrences_by_exact_word_match(spark):
    texts = {
        "MIT\0License, mit_LICENSE": [("mit", 0, 2, 1.0), ("mit", 2, 4, 1.0)],
        "the Lesser General\nPublic-License": [("lgpl", 1, 5, 1.0), ("gpl", 2, 5, 1.0)],
        "general public and public license; submit license; MİT license; mit\xa0license; mit": [],
    }
    assert collect_license_spans(spark, list(texts)) == list(texts.values())


def test_matches_edited_notices_across_neighbouring_diagonals(spark):
    words = brute_force.folded_words(NOTICES[0].text)
    n_words, filler = len(words), ["filler"] * 30
    edited = [*words[:12], "two", "more", *words[12:30], *words[31:]]
    split_notice = words[: n_words // 2] + filler + words[n_words // 2 :]
    texts = [filler + edited, words + words, split_notice, words[:20], sorted(words)]
    assert collect_license_spans(spark, [" ".join(text) for text in texts]) == [
        [("mit", 30, 31 + n_words, (n_words - 1) / (n_words + 1))],
        [("mit", 0, n_words, 1.0), ("mit", n_words, 2 * n_words, 1.0)],
        [],
        [],
        [],
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "MIT license"),
        (3, "Apache License"),
        (3, "none"),
    ]
    rows += [(3, "Apache License"), (4, "word " * 300_000 + "mit license")]
    actual = records(scan_licenses(add_conflicting_columns(documents(spark, rows))))
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["n_words"],
            len(row["licenses"]),
        ) == brute_force.find_license_mentions(row["text"])[:2]
        assert_conflicting_columns_preserved(row, ["n_words"])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_matches_brute_force_without_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    scanned_df = jobs.license_scan(spark, sample_dir)
    actual = collect_by_key(scanned_df)
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        *mention_fields, labels, score = actual[doc_id]
        assert tuple(mention_fields) == brute_force.find_license_mentions(text)
        assert set(mention_fields[-1].split(",")) - {""} <= set(labels.split(","))
        assert (score > 0) == bool(labels)
        assert ("CC BY-NC" in (text or "")) == ("cc-by-nc" in labels)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
