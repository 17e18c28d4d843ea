"""Top-k search that prunes posting lists that cannot affect a query's results.

A query's features are ordered by their maximum score contribution per posting. Probing the first
few gives a lower bound on the k-th score, which serves as the threshold. A book that contains only
later features scores at most the sum of their query weights times their maximum book weights, so
the remaining lists are skipped once that sum falls below the threshold. Books that could still
reach the threshold are fully scored.

All weights must be non-negative.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, size, sqrt, when

from plotseek.functions.vectors import to_float32
from plotseek.operators.indexing import (
    DatasetSize,
    book_count,
    explode_normalized_weights,
)
from plotseek.operators.pairs import hit_sort_keys, score_pairs
from plotseek.operators.scaling import Lookup, top_per_group
from plotseek.workspace import materialize

# A joined row costs about as much as scanning this many books, so a query that exceeds the
# resulting row budget falls back to a scan. The budget has a minimum, since scans have overhead too.
BOOKS_PER_JOINED_ROW = 50
MIN_JOINED_ROWS = 500

_FEATURE_KEY = ["dataset", "feature"]
_PROBED_POSTINGS_PER_HIT = 8
# Scores are compared as float32, so the threshold must allow for ties caused by rounding.
_ROUNDING_FACTOR = 1 - 1e-6


class PruningResult(NamedTuple):
    """The exact ``score`` of every candidate book, and the queries that were not pruned."""

    scores: DataFrame
    unpruned: DataFrame


def joined_row_limit(
    query_sizes: Mapping[str, DatasetSize], book_sizes: Mapping[str, DatasetSize]
) -> float:
    """Return the maximum row count of one pruning step, given the query and book dataset sizes."""
    return sum(
        entries
        + rows * (MIN_JOINED_ROWS + book_sizes[dataset].rows / BOOKS_PER_JOINED_ROW)
        for dataset, (rows, entries) in query_sizes.items()
        if dataset in book_sizes
    )


def pruned_scores(
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    extents: Mapping[str, DatasetSize],
    limit: int,
    slack: float = 1.0,
    has_valid_norms: bool = True,
) -> PruningResult:
    """Score each query vector against the books that could rank in its ``top_n``.

    A ``slack`` above 1 scales up the threshold, which skips more posting lists but may miss hits.
    ``has_valid_norms`` means that no book vector's magnitude exceeds its ``norm``.
    """
    query_keys = [*keys, "dataset", "top_n"]
    entries = materialize(_ordered_entries(queries, query_keys, books, has_valid_norms))
    row_budget = MIN_JOINED_ROWS + book_count(extents) / BOOKS_PER_JOINED_ROW
    in_probe_range = col("postings_before") < _PROBED_POSTINGS_PER_HIT * col("top_n")
    is_probed = in_probe_range & (col("postings") <= row_budget)
    probe_scores = _partial_scores(entries.filter(is_probed), query_keys, books)

    # Always include the probed lists, so that slack cannot leave a query with too few hits.
    is_essential = is_probed | (col("reach") >= slack * col("floor"))
    query_window = Window.partitionBy(*query_keys)
    pruning_columns = {
        "rest": F.max(when(is_essential, 0.0).otherwise(col("reach"))).over(
            query_window
        ),
        "costly": F.sum(col("postings") * is_essential.cast("int")).over(query_window)
        > row_budget,
    }
    with_threshold = _with_score_threshold(entries, probe_scores, query_keys, limit)
    essential_entries = materialize(
        with_threshold.withColumns(pruning_columns).filter(is_essential)
    )

    is_candidate = col("score") + col("rest") / slack >= col("floor")
    partial_scores = _partial_scores(
        essential_entries.filter(~col("costly")), [*query_keys, "floor", "rest"], books
    )
    candidates = materialize(partial_scores.filter(is_candidate).drop("floor"))
    final_candidates = materialize(
        _with_score_threshold(candidates, candidates, query_keys, limit).filter(
            is_candidate
        )
    )

    # Fully scoring a candidate takes one row per query feature.
    is_fully_scored = col("rest") == 0
    candidate_counts = queries.join(
        final_candidates.filter(~is_fully_scored).groupBy(query_keys).count(),
        query_keys,
    )
    over_budget = candidate_counts.filter(
        col("count") * size("features") > row_budget
    ).select(query_keys)
    fallback_queries = materialize(
        essential_entries.filter("costly")
        .select(query_keys)
        .union(over_budget)
        .distinct()
    )
    pairs_to_rescore = final_candidates.filter(~is_fully_scored).join(
        fallback_queries, query_keys, "anti"
    )
    rescored = score_pairs(pairs_to_rescore, queries, [*keys, "top_n"], books)
    scores = rescored.unionByName(
        final_candidates.filter(is_fully_scored).select(rescored.columns)
    )
    return PruningResult(scores, queries.join(fallback_queries, query_keys, "semi"))


def _with_score_threshold(
    df: DataFrame, scores: DataFrame, query_keys: list[str], limit: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th score derived from partial ``scores``.

    The bound is 0 for queries with fewer than ``top_n`` scores.
    """
    top_scores = top_per_group(scores, query_keys, hit_sort_keys(), limit)
    threshold = (col("score") * _ROUNDING_FACTOR).alias("floor")
    thresholds = top_scores.filter(col("rank") == col("top_n")).select(
        *query_keys, threshold
    )
    return df.join(thresholds, query_keys, "left").fillna({"floor": 0.0})


def _ordered_entries(
    queries: DataFrame,
    query_keys: Sequence[str],
    books: DataFrame,
    has_valid_norms: bool,
) -> DataFrame:
    """Return the query features that occur in at least one book.

    ``reach`` is an upper bound on the combined score contribution of a feature and all later ones.
    """
    aggregates = count("*").alias("postings"), F.max("weight").alias("peak")
    feature_stats = Lookup.measured(
        explode_normalized_weights(books).groupBy(_FEATURE_KEY).agg(*aggregates)
    )
    query_entries = explode_normalized_weights(
        queries, *[name for name in query_keys if name != "dataset"]
    )
    weight = col("weight")
    max_score = col("weight") * col("peak")
    # Use running sums in reverse order; an UNBOUNDED FOLLOWING frame would be quadratic.
    reverse_window = Window.partitionBy(*query_keys).orderBy(
        max_score / col("postings"), "feature"
    )
    upper_bound = F.sum(max_score).over(reverse_window)
    if has_valid_norms:
        upper_bound = least(
            upper_bound, sqrt(F.sum(weight * weight).over(reverse_window))
        )
    postings_sum = F.sum("postings")
    postings_before = postings_sum.over(
        Window.partitionBy(*query_keys)
    ) - postings_sum.over(reverse_window)
    return (
        feature_stats.join_to(query_entries, _FEATURE_KEY, query_keys[0])
        .withColumns({"reach": upper_bound, "postings_before": postings_before})
        .withColumnRenamed("weight", "query_weight")
    )


def _partial_scores(
    entries: DataFrame, carried: Sequence[str], books: DataFrame
) -> DataFrame:
    query_lookup = Lookup.measured(entries.select(*carried, "feature", "query_weight"))
    matches = query_lookup.join_to(
        explode_normalized_weights(books, "doc_id"), _FEATURE_KEY, "doc_id"
    )
    score = to_float32(F.sum(col("weight") * col("query_weight")))
    return matches.groupBy(*carried, "doc_id").agg(score.alias("score"))
