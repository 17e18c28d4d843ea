"""Join and score (query, book) pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    col,
    desc,
    get,
    struct,
    try_divide,
)

from plotseek.functions.vectors import to_float32
from plotseek.operators.indexing import BOOK_KEY, explode_normalized_weights
from plotseek.operators.scaling import Lookup, salted_join


def hit_sort_keys() -> list[Column]:
    """Return the sort keys for hits: descending score, with ties broken by ``doc_id``."""
    return [desc("score"), asc("doc_id")]


def join_books(
    hits: DataFrame, books: DataFrame, on: Sequence[str] = BOOK_KEY
) -> DataFrame:
    """Join each hit to its book. The first column of ``hits`` must identify the query.

    Hits are broadcast if small enough. Otherwise the join is salted to handle skew, since one book
    may match every query.
    """
    hits_lookup = Lookup.measured(hits)
    if hits_lookup.fits_broadcast:
        return broadcast(hits_lookup.table).join(books, list(on))
    return salted_join(hits_lookup.table, books, on, hits.columns[0])


def join_shared_features(
    pairs: DataFrame, queries: DataFrame, keys: Sequence[str], books: DataFrame
) -> DataFrame:
    """For each (query, book) pair, return one row per feature with a nonzero weight in both.

    ``query_weight`` and ``weight`` are L2-normalized, so their products sum to the cosine
    similarity. Only the query is exploded; its few features are looked up in the book's arrays. If
    the pairs reference few books, only those books are shuffled.
    """
    query_keys = [*keys, "dataset"]
    query_vectors = queries.select(*query_keys, "features", "weights", "norm")
    query_pairs = pairs.select(*query_keys, "doc_id").join(query_vectors, query_keys)
    book_vectors = books.select(
        *BOOK_KEY, struct("features", "weights", "norm").alias("book")
    )
    referenced_books = Lookup.measured(pairs.select(BOOK_KEY).distinct())
    if referenced_books.fits_broadcast:
        book_vectors = referenced_books.join_to(book_vectors, BOOK_KEY, "doc_id")
    position = array_position("book.features", col("feature")).cast("int") - 1
    return (
        explode_normalized_weights(
            salted_join(query_pairs, book_vectors, BOOK_KEY, keys[0]),
            *keys,
            "doc_id",
            "book"
        )
        .withColumnRenamed("weight", "query_weight")
        .withColumn("weight", try_divide(get("book.weights", position), "book.norm"))
        .filter(col("weight") != 0)
        .drop("book")
    )


def score_pairs(
    pairs: DataFrame, queries: DataFrame, keys: Sequence[str], books: DataFrame
) -> DataFrame:
    """Compute the float32 cosine similarity ``score`` of each pair that shares a feature."""
    score = to_float32(F.sum(col("query_weight") * col("weight")))
    shared_features = join_shared_features(pairs, queries, keys, books)
    return shared_features.groupBy(*keys, *BOOK_KEY).agg(score.alias("score"))
