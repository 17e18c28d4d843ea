"""Jobs that inspect text analysis output and profile the datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plotseek.operators import catalog, vocabulary
from plotseek.operators.staging import to_books
from plotseek.plans.inputs import Inputs


def tokenize_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's cleaned text and its unstemmed tokens with stop words removed."""
    inputs = Inputs(spark, data_dir)
    tokenized = vocabulary.tokenize(inputs.books(), inputs.analyzer)
    return tokenized.select("doc_id", "dataset", "text_clean", "word_count", "tokens")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each corpus token to its stem, showing which word forms search treats as equivalent."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.get_token_stems(inputs.books(), inputs.analyzer)


def book_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's term counts and feature indices as a readable form of its vector."""
    inputs = Inputs(spark, data_dir)
    return inputs.analyzer.with_feature(
        vocabulary.term_counts(inputs.books(), inputs.analyzer)
    )


def book_keywords(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each book's most distinctive terms within its dataset, ranked by TF-IDF."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.extract_keywords(inputs.books(), inputs.analyzer, limit)


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features that multiple distinct terms hash to."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_hash_collisions(inputs.books(), inputs.analyzer)


def analyzer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books that tokenize differently at index and query time, and count the differences."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.find_analyzer_mismatches(inputs.books(), inputs.analyzer)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's books, missing metadata values, words, tokens, terms and features."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.profile_corpus(inputs.books(), inputs.analyzer)


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each vocabulary, as a guide to choosing the number of features."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.estimate_vocabulary_sizes(inputs.books(), inputs.analyzer)


def frequent_terms_approx(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find each dataset's high-frequency terms, which are stop word candidates.

    Counts are partially aggregated within each task, so a sketch would save little and ``estimate``
    is actually an exact count.
    """
    inputs = Inputs(spark, data_dir)
    frequent_terms = vocabulary.find_frequent_terms(
        inputs.books(), inputs.analyzer, one_in
    )
    return frequent_terms.select(
        "dataset", "term", "total", col("occurrences").alias("estimate")
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles shared by multiple books; the quality test treats these books as equivalent."""
    return catalog.find_duplicate_titles(
        to_books(Inputs(spark, data_dir).read("raw_books"))
    )


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalog overlap between each pair of datasets."""
    return catalog.count_shared_works(
        to_books(Inputs(spark, data_dir).read("raw_books"))
    )
