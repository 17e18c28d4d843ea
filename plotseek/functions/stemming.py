"""Porter2 stemming (Snowball English, before version 3), which Spark has no built-in for.

This is the only text analysis step that runs outside the JVM. Arrow dictionary encoding lets it
stem each distinct word once per task, whereas column expressions would stem every occurrence.
"""

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Word lists and suffix tables from the published Porter2 algorithm.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
INVARIANT_SINGULARS = set(
    "inning outing canning herring earring proceed exceed succeed".split()
)
REGION_PREFIXES = ("gener", "commun", "arsen")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that only match when preceded by one of these letters.
REQUIRED_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SYLLABLE = ".*?[aeiouy][^aeiouy]"
_REGIONS = re.compile(f"({'|'.join(REGION_PREFIXES)}|{_SYLLABLE}|.*)({_SYLLABLE}|.*)")
_SHORT_ENDING = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
_VERB_ENDING = re.compile("(eed|ed|ing)(?:ly)?$")
_SUFFIX_STEPS = [
    (rules, tuple(sorted(rules, key=len, reverse=True)))
    for rules in (STEP_2, STEP_3, STEP_4)
]
_STEM_CACHE_SIZE = 200_000
_WORDS_PER_SLICE = 250_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stem_words(words: Column) -> Column:
    """Stem an array of words containing only the letters a-z, preserving order."""
    return arrow_udf(_stem_batches, ArrayType(StringType()))(words)


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem)
    for batch in batches:
        # Process each batch in slices, since encoding uses several times the memory of its input.
        offsets = batch.offsets.to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _WORDS_PER_SLICE, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            words = batch[start:stop].flatten().dictionary_encode()
            stems = pa.array(
                list(map(cached_stem, words.dictionary.to_numpy(False))), pa.string()
            )
            slice_offsets = offsets[start : stop + 1] - offsets[start]
            yield pa.ListArray.from_arrays(slice_offsets, stems.take(words.indices))


def stem(word: str) -> str:
    """Return the stem of a word. A "y" that acts as a consonant is temporarily marked as "Y"."""
    if len(word) <= 2 or word in INVARIANT_WORDS or word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(word, word)
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1, r2 = _REGIONS.match(word).span(2)

    word = _strip_plural_suffix(word)
    if word in INVARIANT_SINGULARS:
        return word
    word = _strip_verb_suffix(word, r1)
    if word.endswith("y") and len(word) > 2:
        word = word[:-1] + "i"

    for rules, suffixes_longest_first in _SUFFIX_STEPS:
        if word.endswith(suffixes_longest_first):
            suffix = next(filter(word.endswith, suffixes_longest_first))
            base = word.removesuffix(suffix)
            region_start = r2 if rules is STEP_4 or suffix == "ative" else r1
            if len(base) >= region_start and base[-1] in REQUIRED_LETTERS.get(
                suffix, base
            ):
                word = base + rules[suffix]

    base = word[:-1]
    has_silent_e = (
        word.endswith("e") and len(base) >= r1 and not _SHORT_ENDING.search(base)
    )
    if has_silent_e or (word.endswith(("e", "ll")) and len(base) >= r2):
        word = base
    return word.lower()


def _strip_plural_suffix(word: str) -> str:
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith("s") and word[-2] not in "us" and _VOWEL.search(word[:-2]):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix_match = _VERB_ENDING.search(word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(DOUBLES):
        return base[:-1]
    is_short = len(base) == r1 and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base
