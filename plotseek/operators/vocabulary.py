"""Token and term statistics.

Corpus-wide statistics count tokens first and then stem the much smaller vocabulary. Counts are
partially aggregated within each task, so shuffle size scales with the vocabulary, not the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from plotseek.functions.text import (
    split_ascii_whitespace,
    clean_text,
    has_further_space,
)
from plotseek.functions.vectors import to_float32, zip_arrays
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import BOOK_KEY, with_idf
from plotseek.operators.scaling import Lookup, top_per_group, with_dataset_totals
from plotseek.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def tokenize(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add ``text_clean``, ``word_count`` and ``tokens`` columns to ``books``."""
    return (
        books.withColumn("text_clean", trim(clean_text(col("text"))))
        .withColumn("words", split_ascii_whitespace(col("text_clean")))
        .withColumn("word_count", size("words"))
        .withColumn("tokens", analyzer.drop_stop_words(col("words")))
        .drop("words")
    )


def term_counts(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the frequency ``n`` of each ``term`` in each book."""
    counts = _count_terms_per_row(books, BOOK_KEY, analyzer.book_terms(col("text")))
    return counts.select("doc_id", "term", "dataset", "n")


def count_query_terms(
    queries: DataFrame, keys: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return the frequency ``n`` of each ``term`` in each query."""
    return _count_terms_per_row(queries, keys, analyzer.query_terms(col("q")))


def hash_term_counts(
    terms: DataFrame, keys: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Hash (``term``, ``n``) rows into sparse ``features`` and ``counts`` arrays per key."""
    counts = (
        analyzer.with_feature(terms)
        .groupBy(*keys, "feature")
        .agg(F.sum("n").alias("n"))
    )
    entry = struct(col("feature").alias("features"), col("n").alias("counts"))
    vectors = counts.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return vectors.select(*keys, "entries.features", "entries.counts")


def _count_terms_per_row(
    texts: DataFrame, keys: Sequence[str], terms: Column
) -> DataFrame:
    """Count terms by run-length encoding each row's sorted terms, avoiding a groupBy shuffle."""

    def get_run_end(term: Column, position: Column) -> Column:
        return when(~term.eqNullSafe(get("terms", position + 1)), position)

    previous_end = coalesce(get("ends", col("run") - 1), lit(-1))
    return (
        texts.select(*keys, sort_array(terms).alias("terms"))
        .withColumn("ends", array_compact(transform("terms", get_run_end)))
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .filter(col("end").isNotNull())
        .select(
            *keys,
            get("terms", "end").alias("term"),
            (col("end") - previous_end).cast("bigint").alias("n"),
        )
    )


def _stem_token(token_col: str, analyzer: Analyzer) -> Column:
    return explode(analyzer.stems(array(token_col)))


def count_token_occurrences(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the ``occurrences`` of each token per dataset and add its stemmed ``term``."""
    tokens = books.select(
        "dataset", explode(analyzer.tokens(col("text"))).alias("token")
    )
    token_counts = tokens.groupBy("dataset", "token").agg(
        count("*").alias("occurrences")
    )
    return token_counts.withColumn("term", _stem_token("token", analyzer))


def count_term_occurrences(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Count the ``occurrences`` of each term per dataset."""
    by_term = count_token_occurrences(books, analyzer).groupBy("dataset", "term")
    return by_term.agg(F.sum("occurrences").alias("occurrences"))


def get_token_stems(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct token's stem, frequencies and the number of tokens sharing that stem."""
    # Append each book's distinct tokens to get occurrence and document counts in one aggregation.
    exploded = books.select(analyzer.tokens(col("text")).alias("tokens")).select(
        size("tokens").alias("length"),
        posexplode(concat("tokens", array_distinct("tokens"))).alias("place", "token"),
    )
    is_occurrence = col("place") < col("length")
    token_counts = exploded.groupBy("token").agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("books"),
    )
    form_count = count("*").over(Window.partitionBy("stem"))
    stemmed = token_counts.withColumn("stem", _stem_token("token", analyzer))
    return stemmed.select(
        "token", "stem", "occurrences", "books", form_count.alias("forms")
    )


def find_hash_collisions(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the features that two or more terms in a dataset hash to."""
    analyzed = books.select("dataset", analyzer.book_terms(col("text")).alias("terms"))
    # Put each book's features after its terms to get term counts and feature document frequencies
    # in one aggregation.
    features = concat(array_repeat(lit(None).cast("int"), size("terms")), "features")
    counts = materialize(
        analyzer.count_features(analyzed, col("terms"))
        .select("dataset", inline_outer(zip_arrays(term="terms", feature=features)))
        .groupBy("dataset", "term", "feature")
        .agg(count("*").alias("occurrences"))
    )
    collisions = (
        analyzer.with_feature(counts.drop("feature").dropna())
        .groupBy("dataset", "feature")
        .agg(
            sort_array(collect_list("term")).alias("terms"),
            F.sum("occurrences").alias("occurrences"),
            min_by("term", struct(-col("occurrences"), "term")).alias("main_term"),
        )
        .filter(size("terms") > 1)
    )
    doc_freqs = counts.select(
        "dataset", "feature", col("occurrences").alias("doc_freq")
    )
    return collisions.join(doc_freqs, ["dataset", "feature"]).select(
        "dataset", "feature", "terms", "occurrences", "doc_freq", "main_term"
    )


def find_analyzer_mismatches(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the books whose terms differ between index-time and query-time analysis.

    The two analyses differ only on non-ASCII whitespace, so only the text segments that contain it
    are stemmed and compared.
    """
    text, segments = col("text"), col("pieces")
    candidates = books.filter(has_further_space(text)).select(
        *BOOK_KEY,
        size(analyzer.tokens(text)).cast("bigint").alias("as_book"),
        array_join(
            F.filter(split_ascii_whitespace(text), has_further_space), " "
        ).alias("pieces"),
    )
    book_tokens = analyzer.tokens(segments)
    query_tokens = analyzer.query_tokens(segments)
    tokens_by_sign = create_map(lit(1), book_tokens, lit(-1), query_tokens)
    term_diffs = (
        candidates.select(
            *BOOK_KEY, "as_book", explode(tokens_by_sign).alias("sign", "tokens")
        )
        .withColumn("term", explode(analyzer.stems(col("tokens"))))
        .groupBy(*BOOK_KEY, "as_book", "term")
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
    )
    mismatches = term_diffs.groupBy(*BOOK_KEY, "as_book").agg(
        F.sum(greatest("surplus", lit(0))).alias("only_book"),
        F.sum(greatest(-col("surplus"), lit(0))).alias("only_query"),
    )
    query_length = (col("as_book") - col("only_book") + col("only_query")).alias(
        "as_query"
    )
    return mismatches.select(
        *BOOK_KEY, "as_book", query_length, "only_book", "only_query"
    )


def profile_corpus(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Profile each dataset's missing metadata and its counts after each text analysis step."""
    book_stats = books.groupBy("dataset").agg(
        count("*").alias("books"),
        count_distinct("author").alias("authors"),
        count_if(col("link").isNull()).alias("without_link"),
        count_if(col("bookshelf").isNull()).alias("without_bookshelf"),
    )
    # Take book-level metrics from each book's first token row, so texts are analyzed only once.
    is_first = coalesce("place", lit(0)) == 0
    token_stats = materialize(
        tokenize(books, analyzer)
        .select("*", posexplode_outer("tokens").alias("place", "token"))
        .groupBy("dataset", "token")
        .agg(
            count("*").alias("rows"),
            F.sum(when(is_first, col("word_count"))).alias("words"),
            F.max(col("place") + 1).alias("last"),
        )
    )
    has_token = col("token").isNotNull()
    text_stats = token_stats.groupBy("dataset").agg(
        F.sum("words").alias("words"),
        F.sum(when(has_token, col("rows"))).alias("tokens"),
        F.sum(when(~has_token, col("rows"))).alias("termless"),
        F.max("last").cast("bigint").alias("longest"),
    )
    stemmed = token_stats.filter(has_token).withColumn(
        "term", _stem_token("token", analyzer)
    )
    vocabulary = analyzer.with_feature(stemmed)
    vocab_stats = vocabulary.groupBy("dataset").agg(
        count("*").alias("distinct_tokens"),
        count_distinct("term").alias("distinct_terms"),
        count_distinct("feature").alias("features"),
    )
    return (
        book_stats.join(text_stats, "dataset")
        .join(vocab_stats, "dataset", "left")
        .fillna(0)
    )


def estimate_vocabulary_sizes(books: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Estimate distinct token and term counts with HyperLogLog, per dataset and overall.

    Only fixed-size sketches are shuffled.
    """
    tokenized = books.withColumn("tokens", array_distinct(analyzer.tokens(col("text"))))
    pairs = arrays_zip("tokens", analyzer.stems(col("tokens")).alias("terms"))
    sketches = materialize(
        tokenized.select("dataset", posexplode_outer(pairs).alias("place", "word"))
        .groupBy("dataset")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("books"),
            hll_sketch_agg("word.tokens", _SKETCH_BITS).alias("tokens"),
            hll_sketch_agg("word.terms", _SKETCH_BITS).alias("terms"),
        )
    )
    agg_exprs = [
        coalesce(F.sum("books"), lit(0)).alias("books"),
        hll_sketch_estimate(hll_union_agg("tokens")).alias("distinct_tokens"),
        hll_sketch_estimate(hll_union_agg("terms")).alias("distinct_terms"),
    ]
    per_dataset = sketches.groupBy(lit("dataset").alias("scope"), "dataset").agg(
        *agg_exprs
    )
    return per_dataset.union(sketches.select(lit("all"), lit(""), *agg_exprs))


def find_frequent_terms(books: DataFrame, analyzer: Analyzer, one_in: int) -> DataFrame:
    """Return terms that make up at least ``1 / one_in`` of a dataset's ``total`` occurrences."""
    counts = materialize(count_term_occurrences(books, analyzer))
    counts_with_totals = with_dataset_totals(counts, counts, total=F.sum("occurrences"))
    return counts_with_totals.filter(col("occurrences") * one_in >= col("total"))


def extract_keywords(books: DataFrame, analyzer: Analyzer, limit: int) -> DataFrame:
    """Return each book's top terms by TF-IDF ``weight``, computed without feature hashing."""
    counts = materialize(term_counts(books, analyzer))
    doc_freqs = counts.groupBy("dataset", "term").agg(count("*").alias("doc_freq"))
    term_stats = with_dataset_totals(doc_freqs, books, num_docs=count("*"))
    idf = Lookup.measured(
        with_idf(term_stats, col("num_docs")).select("dataset", "term", "idf")
    )
    weighted = (
        idf.join_to(counts, ["dataset", "term"], "doc_id")
        .withColumn("weight", to_float32(col("n") * col("idf")))
        .filter(col("weight") > 0)
    )
    top_terms = top_per_group(weighted, BOOK_KEY, [desc("weight"), "term"], limit)
    return top_terms.select("doc_id", "rank", "dataset", "term", "weight")
