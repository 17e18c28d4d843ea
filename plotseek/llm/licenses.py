"""Detect license text in documents by diagonal voting, using only built-in DataFrame functions.

A k-gram at word offset ``p`` in a document and ``q`` in a template votes for the diagonal
``p - q``. An exact copy of the template puts all its votes on one diagonal; inserted or deleted
words shift the subsequent votes to a nearby diagonal.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from plotseek.llm.frames import join_results, document_key
from plotseek.llm.license_templates import TEMPLATES, Template
from plotseek.workspace import materialize, create_local_dataframe

MAX_TEMPLATE_GRAMS = 1_000_000

# Normalization lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_FOLDING = string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + " " * len(
    _SEPARATORS
)
_EXACT_GRAM_WORDS = 2
_GRAM_COLUMNS = (
    "template int, label string, exact boolean, template_words int, k int, "
    "template_place int, gram_words array<string>"
)
_MATCH = ("doc_id", "version", "template", "label", "exact", "template_words", "k")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_size: int = 4,
    max_drift: int = 8,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of the template matches in ``docs.text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each match has
    ``start`` and ``end``, zero-based word offsets with the end exclusive; ``template``, an index
    into ``templates``; ``label``; and ``similarity``, the number of template words covered by
    matching k-grams of ``gram_size`` words, divided by the longer of the template and the span.
    Diagonals up to ``max_drift`` apart are merged, and a match must score at least
    ``min_similarity``. Exact templates allow no drift and require a similarity of 1. Matches are
    sorted in ascending order and may overlap.

    The template k-grams are broadcast; more than ``MAX_TEMPLATE_GRAMS`` raises ``ValueError``.
    Only matching document k-grams are shuffled.

    Null and empty texts have no words or matches, and long texts are not truncated. Each row gets
    the result for its own text, even if ``doc_id`` is null or duplicated. Empty input returns no
    rows.
    """
    grams = list(_generate_template_grams(templates, gram_size))
    if not 0 < len(grams) <= MAX_TEMPLATE_GRAMS:
        raise ValueError(f"The templates must have 1 to {MAX_TEMPLATE_GRAMS} k-grams.")
    sizes = sorted({len(gram[-1]) for gram in grams})
    template_grams = create_local_dataframe(docs.sparkSession, grams, _GRAM_COLUMNS)
    scanned = materialize(_match_grams(docs, template_grams, sizes))
    matches = _filter_bands_by_similarity(
        _merge_diagonal_bands(scanned.dropna(subset="template"), max_drift),
        min_similarity,
    )
    word_counts = scanned.select("doc_id", "version", "n_words")
    per_doc = word_counts.unionByName(matches, allowMissingColumns=True).groupBy(
        "doc_id", "version"
    )
    licenses = sort_array(collect_list("place")).alias("licenses")
    return join_results(
        docs, per_doc.agg(F.max("n_words").alias("n_words"), licenses), **document_key()
    )


def _generate_template_grams(
    templates: Iterable[Template], gram_size: int
) -> Iterator[tuple]:
    for template_index, template in enumerate(templates):
        words = template.text.translate(str.maketrans(*_FOLDING)).split(" ")
        words = list(filter(None, words))
        k = max(1, min(len(words), _EXACT_GRAM_WORDS if template.exact else gram_size))
        for start in range(len(words) - k + 1):
            gram = words[start : start + k]
            yield template_index, template.label, template.exact, len(
                words
            ), k, start, gram


def _gram_hash(words: str, start: Column, k: int) -> Column:
    return xxhash64(lit(k), *[get(words, start + offset) for offset in range(k)])


def _match_grams(
    docs: DataFrame, template_grams: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Join document and template k-grams on their hash, then compare words to rule out collisions.

    The row for a document's first word is kept even without a match, to preserve ``n_words``.
    """
    normalized_text = translate(coalesce("text", lit("")), *_FOLDING)
    words = array_remove(split(normalized_text, " "), "")
    tokenized = docs.select("doc_id", "text").withColumns(
        document_key() | {"words": words}
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    doc_hashes = array(*[_gram_hash("words", col("place"), k) for k in sizes])
    hash_cases = [
        when(col("k") == k, _gram_hash("gram_words", lit(0), k)) for k in sizes
    ]
    gram_lookup = broadcast(template_grams.withColumn("gram", coalesce(*hash_cases)))
    joined = exploded.withColumn("gram", explode(doc_hashes)).join(
        gram_lookup, "gram", "left"
    )
    is_match = col("gram_words") == F.slice("words", col("place") + 1, col("k"))
    filtered = joined.filter(is_match | (coalesce("place", lit(0)) == 0))
    filtered = filtered.withColumn("template", when(is_match, col("template")))
    n_words = size("words").cast("bigint").alias("n_words")
    return filtered.select(*_MATCH, "place", "template_place", n_words)


def _merge_diagonal_bands(gram_matches: DataFrame, max_drift: int) -> DataFrame:
    """Group k-gram matches by diagonal and merge each run of nearby diagonals into a band."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    diagonals = gram_matches.groupBy(*_MATCH, diagonal).agg(
        collect_set("template_place").alias("voters"),
        F.min("place").alias("start"),
        F.max(col("place") + col("k")).alias("end"),
    )
    window = Window.partitionBy(*_MATCH).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    # Cap the gap so that two occurrences of a short template are not merged into one match.
    max_gap = least(lit(max_drift), col("template_words") / 2)
    band_id = count_if(gap > when(col("exact"), 0).otherwise(max_gap)).over(window)
    return (
        diagonals.withColumn("band", band_id)
        .groupBy(*_MATCH, "band")
        .agg(
            flatten(collect_list("voters")).alias("voters"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _filter_bands_by_similarity(bands: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the bands whose matched words cover enough of both the template and their span."""
    covered = transform("voters", lambda start: sequence(start, start + col("k") - 1))
    max_len = greatest("template_words", col("end") - col("start"))
    scored = bands.withColumn(
        "similarity", size(array_distinct(flatten(covered))) / max_len
    )
    threshold = when(col("exact"), 1.0).otherwise(min_similarity)
    match_struct = struct("start", "end", "template", "label", "similarity")
    return scored.filter(col("similarity") >= threshold).withColumn(
        "place", match_struct
    )
