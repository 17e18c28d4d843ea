"""Tests for text cleaning, tokenization and field parsing. The malformed inputs are synthetic."""

import sys

import pytest
from pyspark.sql.functions import lit

from plotseek.functions.fields import book_number, dataset_sort_keys, missing_as_null
from plotseek.functions.text import (
    clean_text,
    has_further_space,
    middle_words,
    raw_words,
    strip,
)
from plotseek.workspace import create_local_dataframe
from tests.awkward_tables import DOTTED_I, SEA, WHALE
from tests.support import evaluate_column_function, rows


def test_cleaning_removes_characters_without_splitting_tokens(spark, analyzer):
    texts = [
        "Don't stop",
        "well-known",
        "caf\xe9 1851",
        "sea\x0bthe  whale\n",
        "123 !!!",
        None,
    ]
    expected = [["dont", "stop"], ["wellknown"], ["caf"], ["sea", "whale"], [], []]
    assert evaluate_column_function(spark, analyzer.tokens, texts) == expected
    assert evaluate_column_function(spark, analyzer.query_tokens, texts) == expected


def test_only_queries_are_split_on_extended_whitespace(spark, analyzer):
    texts = ["sea\xa0whale", "sea\x1cwhale"]
    assert evaluate_column_function(spark, analyzer.tokens, texts) == [["seawhale"]] * 2
    assert (
        evaluate_column_function(spark, analyzer.query_tokens, texts)
        == [["sea", "whale"]] * 2
    )


def test_cleaning_keeps_non_ascii_letters_that_lowercase_to_ascii(spark):
    assert evaluate_column_function(
        spark, clean_text, [f"\N{KELVIN SIGN}{DOTTED_I}\xc9"]
    ) == ["ki"]


def test_whitespace_definition_matches_python(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    all_chars_text = "x".join(characters)
    whitespace_chars = [character for character in characters if character.isspace()]
    assert evaluate_column_function(spark, raw_words, [all_chars_text]) == [
        all_chars_text.split()
    ]
    assert evaluate_column_function(
        spark, strip, ["a b".join(["".join(whitespace_chars)] * 2)]
    ) == ["a b"]
    assert evaluate_column_function(spark, has_further_space, whitespace_chars) == [
        c not in " \t\n\v\f\r" for c in whitespace_chars
    ]
    assert evaluate_column_function(
        spark, has_further_space, ["".join(all_chars_text.split())]
    ) == [False]


def test_stem_matching_stop_word_is_retained(spark, analyzer):
    assert evaluate_column_function(spark, analyzer.book_terms, ["other others"]) == [
        ["other"]
    ]


def test_known_terms_hash_to_expected_features(spark, analyzer):
    terms_df = create_local_dataframe(spark, [("sea",), ("whale",)], "term string")
    assert rows(analyzer.with_feature(terms_df)) == [("sea", SEA), ("whale", WHALE)]


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (1, "e"),
        (3, "def"),
        (4, "cdef"),
        (7, "bcdefgh"),
        (8, "abcdefgh"),
        (20, "abcdefgh"),
    ],
)
def test_middle_words(spark, count, expected):
    def extract_middle_words(text):
        return middle_words(raw_words(text), lit(count))

    assert evaluate_column_function(
        spark, extract_middle_words, ["a b c d e f g h", " "]
    ) == [list(expected), []]


def test_missing_value_markers_require_exact_match(spark):
    fields = ["", "NA", "#N/A N/A", None, " ", "NA ", "na"]
    assert evaluate_column_function(spark, missing_as_null, fields) == [None] * 4 + [
        " ",
        "NA ",
        "na",
    ]


def test_book_number_parsing(spark):
    valid_cases = {
        " 12 ": 12,
        "12.75": 12,
        "+0012": 12,
        "-3.9": -3,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        "12-b",
        "1e3",
        ".5",
        "12\n",
        "\t12",
        str(2**63),
        "\N{FULLWIDTH DIGIT ONE}",
        None,
    ]
    assert evaluate_column_function(spark, book_number, valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate_column_function(spark, book_number, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_datasets_sort_numerically_with_non_numeric_names_last(spark):
    expected = ["0", "0500", "500", "2000", "9" * 30, "1x", "trial"]
    datasets_df = create_local_dataframe(
        spark, zip(reversed(expected)), "dataset string"
    )
    assert [
        row.dataset for row in datasets_df.orderBy(dataset_sort_keys()).collect()
    ] == expected
