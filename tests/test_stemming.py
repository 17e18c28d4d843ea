"""Tests for the Porter2 stemmer."""

import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plotseek.functions import stemming
from plotseek.functions.stemming import stem, stem_words
from plotseek.functions.text import split_ascii_whitespace
from plotseek.plans.inputs_sql import STEMS, build_statement
from tests.support import evaluate_column_function

# (word, stem) pairs derived from the algorithm's published specification.
EXAMPLES = """
caresses caress ties tie cries cri gaps gap gas gas this this kiwis kiwi bus bus
agreed agre feed feed hopping hop hoping hope running run luxuriated luxuri bed bed sing sing
cry cri say say by by yes yes saying say boyish boyish
relational relat rational ration hopeful hope consignment consign detective detect
consolation consol consolatory consolatori consolingly consol conspicuously conspicu
conspiracy conspiraci constable constabl constancy constanc knackeries knackeri knitting knit
knives knive knightly knight controlling control adoption adopt opinion opinion
whale whale treasure treasur generously generous generate generat communism communism
arsenal arsenal skies sky dying die news news early earli innings inning proceed proceed
""".split()


@pytest.mark.parametrize(("word", "expected"), list(zip(EXAMPLES[::2], EXAMPLES[1::2])))
def test_known_stems(word, expected):
    assert stem(word) == expected


@given(st.text("aeiybdgnslt", min_size=1, max_size=12))
def test_stem_is_lowercase_keeps_first_letter_and_never_exceeds_word_length(word):
    assert stem(word).islower()
    assert stem(word)[0] == word[0]
    assert len(stem(word)) <= len(word)


def test_stem_matches_sql_stemmer_on_chained_suffixes():
    rng = random.Random(1)
    suffixes = [*stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    suffixes += "s ies ied sses ed eed ing ly y e ll bb at".split() * 3
    prefixes = ["", "", "", "y", *stemming.REGION_PREFIXES]
    words = {
        rng.choice(prefixes)
        + "".join(rng.choices("aeoybtlwx", k=rng.randrange(5)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(50_000)
    }
    connection = duckdb.connect()
    connection.register("tokens", pa.table({"token": list(words)}))
    expected = dict(connection.sql(build_statement(STEMS, "FROM stems")).fetchall())
    assert {word: stem(word) for word in words} == expected


def test_stem_words_preserves_order_and_duplicates(spark):
    def tokenize_and_stem(text):
        return stem_words(split_ascii_whitespace(text))

    texts = ["cries hoping cries", "", "skies"]
    assert evaluate_column_function(spark, tokenize_and_stem, texts) == [
        ["cri", "hope", "cri"],
        [],
        ["sky"],
    ]
