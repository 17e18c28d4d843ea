"""Column expressions for whitespace handling, text cleaning, tokenization and excerpts."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    floor,
    greatest,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    split,
    substring,
    unhex,
)

# In addition to ASCII whitespace: separators U+001C to U+001F and the rest of Unicode White_Space.
EXTRA_WHITESPACE = (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Exclude printable ASCII first to skip the Unicode property lookup for most characters.
_WHITESPACE_PATTERN = r"[[^!-~]&&[\p{IsWhite_Space}\x1c-\x1f]]"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(string.whitespace + EXTRA_WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace, including Unicode whitespace, into a single space."""
    return regexp_replace(text, f"{_WHITESPACE_PATTERN}++", " ")


def has_further_space(text: Column) -> Column:
    """Check whether the text contains whitespace other than standard ASCII whitespace."""
    return text.rlike(rf"[^ -~](?<={_WHITESPACE_PATTERN})(?<!\s)")


def clean_text(text: Column) -> Column:
    """Lowercase, then keep only a-z and ASCII whitespace: "Well-known" becomes "wellknown"."""
    # Java matches an enumerated character class with one table lookup, which is faster than ranges.
    return regexp_replace(
        lower(text), rf"[^{string.ascii_lowercase} \t\n\x0b\f\r]+", ""
    )


def split_ascii_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"\s+"), "")


def raw_words(text: Column) -> Column:
    """Split text on ASCII or Unicode whitespace, preserving case and punctuation."""
    return array_remove(split(text, _WHITESPACE_PATTERN), "")


def middle_words(words: Column, count: Column) -> Column:
    """Return the middle ``count`` words, or all words if there are at most ``count``."""
    offset = greatest(floor(size(words) / 2) - floor(count / 2), lit(0))
    return F.slice(words, offset.cast("int") + 1, count)


def digest(text: Column) -> Column:
    """Return a 128-bit hash (truncated SHA-256) of the text for use as a join or grouping key."""
    return substring(unhex(sha2(text, 256)), 1, 16)
