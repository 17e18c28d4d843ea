"""Approximate nearest neighbours, without generating a row for each pair that shares a feature.

Each search starts with a threshold of half the minimum score. From the first shard on, a cheap
upper bound prunes low-scoring pairs, and only promising candidates are fully scored. All of this
happens within the tasks; only each vector's top-k neighbours are shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from plotseek.operators.indexing import compute_dataset_sizes
from plotseek.operators.search import nearest_neighbours
from plotseek.operators.sharded_search import scanned_top_matches


def approximate_neighbours(
    vectors: DataFrame, limit: int, min_score: float = 0.3
) -> DataFrame:
    """Return up to ``limit`` neighbours per vector (``source_id``), with exact cosine similarity.

    Only neighbours that score below ``min_score`` can be missed.
    """
    return nearest_neighbours(
        vectors, limit, partial(_find_approximate_matches, min_score)
    )


def _find_approximate_matches(
    min_score: float,
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    limit: int,
) -> DataFrame:
    return scanned_top_matches(
        queries,
        keys,
        books,
        compute_dataset_sizes(books),
        limit,
        min_score=min_score / 2,
    )
