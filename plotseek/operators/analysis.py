"""Convert text to tokens, terms and hashed features.

All transformations are row-wise, so analyzing a corpus takes one scan and no shuffle.
"""

import hashlib
import re
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    split,
    unwrap_udt,
)

from plotseek.functions.stemming import stem_words
from plotseek.functions.text import clean_text, normalize_whitespace

DEFAULT_NUM_FEATURES = 100_000

_is_token = re.compile("[a-z]+").fullmatch


@dataclass(frozen=True)
class Analyzer:
    """Text analysis rules that must match between an index and its queries.

    A *token* is a cleaned word that is not a stop word, a *term* is its stem, and a *feature* is
    the hash bucket of a term.
    """

    stop_words: frozenset[str] = frozenset()
    stem: bool = True
    num_features: int = DEFAULT_NUM_FEATURES

    @classmethod
    def english(cls, num_features: int = DEFAULT_NUM_FEATURES) -> "Analyzer":
        """Create an analyzer with stemming and Spark's default English stop words."""
        return cls(
            frozenset(StopWordsRemover.loadDefaultStopWords("english")),
            True,
            num_features,
        )

    @property
    def settings(self) -> dict:
        """The settings stored with an index so that readers can check compatibility."""
        stop_list = "\n".join(sorted(self.stop_words)).encode()
        return {
            "num_features": self.num_features,
            "stemmer": "porter2" if self.stem else None,
            "stop_words_sha256": hashlib.sha256(stop_list).hexdigest(),
        }

    @staticmethod
    def words(text: Column) -> Column:
        """Clean the text and split it on ASCII whitespace. The result may contain empty strings."""
        return split(clean_text(coalesce(text, lit(""))), r"\s+")

    def tokens(self, text: Column) -> Column:
        """Return tokens in order, split on ASCII whitespace only. Null yields an empty array."""
        return self.drop_stop_words(self.words(text))

    def drop_stop_words(self, words: Column) -> Column:
        """Remove stop words and empty strings from an array of words."""
        # A SQL string sends the list to the JVM in one call. Only a-z words match, so no escaping.
        literals = "".join(
            f", '{word}'" for word in sorted(self.stop_words) if _is_token(word)
        )
        return call_function(
            "filter", words, expr(f"word -> word NOT IN (''{literals})")
        )

    def stems(self, tokens: Column) -> Column:
        """Convert an array of tokens to terms, stemming them if enabled."""
        return stem_words(tokens) if self.stem else tokens

    def book_terms(self, text: Column) -> Column:
        """Return a book's terms in order."""
        return self.stems(self.tokens(text))

    def query_tokens(self, text: Column) -> Column:
        """Tokenize a query. Unlike books, queries are split on any kind of whitespace."""
        return self.tokens(normalize_whitespace(text))

    def query_terms(self, text: Column) -> Column:
        """Return a query's terms in order."""
        return self.stems(self.query_tokens(text))

    def count_features(self, df: DataFrame, terms: Column) -> DataFrame:
        """Hash ``terms`` into sorted ``features`` and ``counts``. Hash collisions are summed."""
        hashing_tf = HashingTF(
            numFeatures=self.num_features, inputCol="_terms", outputCol="_hashed"
        )
        vector = unwrap_udt("_hashed")
        return hashing_tf.transform(df.withColumn("_terms", terms)).select(
            *df.columns,
            vector["indices"].alias("features"),
            vector["values"].cast("array<int>").alias("counts"),
        )

    def count_books(self, books: DataFrame) -> DataFrame:
        """Replace each book's ``text`` with its ``features`` and ``counts``."""
        return self.count_features(books, self.book_terms(col("text"))).drop("text")

    def count_queries(self, queries: DataFrame) -> DataFrame:
        """Replace each query's text ``q`` with its ``features`` and ``counts``."""
        return self.count_features(queries, self.query_terms(col("q"))).drop("q")

    def with_feature(self, df: DataFrame) -> DataFrame:
        """Add the hashed ``feature`` of each row's ``term``."""
        hashed = self.count_features(df, array("term"))
        return hashed.select(*df.columns, explode_outer("features").alias("feature"))
