"""Batch cosine similarity search over a DataFrame of queries.

A *queries* DataFrame has the query text ``q``, the ``dataset`` to search and the number of hits
``top_n``. Its other columns are its *keys*: with ``dataset`` they identify a query, and they are
passed through to every hit. Hits are ordered by descending float32 score, then by ascending
``doc_id``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, xxhash64

from plotseek.functions.fields import typed_literal
from plotseek.functions.vectors import round_similarity, to_float32
from plotseek.operators.indexing import (
    BOOK_KEY,
    DatasetSize,
    IdfModel,
    Index,
    compute_dataset_sizes,
    pack,
    explode_normalized_weights,
)
from plotseek.operators.pairs import hit_sort_keys, join_books
from plotseek.operators.pruning import joined_row_limit, pruned_scores
from plotseek.operators.scaling import (
    Lookup,
    broadcast_if_small,
    repartition_by,
    estimate_row_bytes,
    top_per_group,
)
from plotseek.operators.sharded_search import fits_one_block, scanned_top_matches
from plotseek.workspace import materialize, materialize_observed

# A search function: (query vectors, query keys, book vectors, limit) -> ranked hits.
Finder = Callable[[DataFrame, Sequence[str], DataFrame, int], DataFrame]

DEFAULT_TOP_N = 10

# Top-k search joins on features only if the join emits at most this many rows per index posting.
# The posting count has a floor, since a small join is cheaper than any other plan.
JOIN_GROWTH_SETTING = "spark.plotseek.maxJoinRowsPerPosting"
DEFAULT_JOIN_GROWTH = 1
_MIN_POSTINGS = 2_000_000

_FILLER_ROW_BYTES = 64


@dataclass(frozen=True)
class QueryBatch:
    """Materialized query vectors with estimates of their search cost."""

    vectors: DataFrame
    keys: Sequence[str]
    max_top_n: int
    entry_bytes: int
    join_rows: int

    @classmethod
    def of(cls, queries: DataFrame, model: IdfModel) -> "QueryBatch":
        """Tokenize and vectorize ``queries``. Queries without terms are dropped and get no hits."""
        return cls.from_counts(model.analyzer.count_queries(queries), model)

    @classmethod
    def from_counts(cls, feature_counts: DataFrame, model: IdfModel) -> "QueryBatch":
        """Build weighted query vectors from precomputed feature counts."""
        keys = feature_counts.drop("dataset", "top_n", "features", "counts").columns
        query_columns = [*keys, "top_n"]
        entries = model.weigh(feature_counts, query_columns).filter(
            col("feature").isNotNull()
        )
        costs = {
            "entry_bytes": F.sum(estimate_row_bytes(entries)),
            "join_rows": F.sum("doc_freq"),
        }
        vectors, metrics = materialize_observed(
            pack(entries, query_columns, **costs),
            max_top_n=F.max("top_n"),
            **{name: F.sum(name) for name in costs},
        )
        return cls(vectors.drop(*costs), keys, **metrics)

    @property
    def entries(self) -> Lookup:
        """A lookup with one row per query and feature, and its L2-normalized ``query_weight``."""
        entries = explode_normalized_weights(self.vectors, *self.keys, "top_n", "norm")
        renamed = entries.withColumnsRenamed(
            {"weight": "query_weight", "norm": "query_norm"}
        )
        return Lookup(renamed, self.entry_bytes)


def build_dataset_queries(
    texts: DataFrame, datasets: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build one query for each combination of ``texts`` and ``datasets``."""
    dataset = explode(typed_literal(datasets, "array<string>"))
    return texts.select("*", dataset.alias("dataset"), lit(top_n).alias("top_n"))


def cosines(vectors: DataFrame, batch: QueryBatch, key: str = "doc_id") -> DataFrame:
    """Compute ``dot`` and unrounded cosine ``score`` for query-vector pairs sharing a feature."""
    return (
        _compute_weight_products(vectors, batch, key)
        .groupBy(*batch.keys, "dataset", key)
        .agg(
            F.sum(col("product") * col("norm") * col("query_norm")).alias("dot"),
            F.sum("product").alias("score"),
        )
    )


def _compute_weight_products(
    vectors: DataFrame, batch: QueryBatch, key: str
) -> DataFrame:
    """Multiply the query and vector weights of each shared feature.

    Queries are the lookup side of the join, so a vector's products can be summed before any
    shuffle when they are broadcast.
    """
    joined = batch.entries.join_to(
        explode_normalized_weights(vectors, key, "norm"), ["dataset", "feature"], key
    )
    return joined.withColumn("product", col("weight") * col("query_weight"))


def top_matches(index: Index, batch: QueryBatch) -> DataFrame:
    """Return each query's top hits with its keys, ``dataset``, ``doc_id``, ``score`` and ``rank``.

    Short result lists are padded with zero-score books. Document frequencies give the row count of
    a feature join in advance. If it exceeds the budget, a small batch scans the books directly. A
    large batch prunes each query by score bounds, falling back to a scan if that saves too little.
    """
    max_fanout = (
        index.vectors.sparkSession.conf.get(JOIN_GROWTH_SETTING, None)
        or DEFAULT_JOIN_GROWTH
    )
    max_join_rows = float(max_fanout) * max(index.posting_count, _MIN_POSTINGS)
    extents = index.model.extents
    limit = batch.max_top_n
    if batch.join_rows <= max_join_rows and not index.signed:
        vectors = index.vectors
        if batch.join_rows > index.posting_count / 4:
            # A join this large is worth a shuffle to avoid stragglers on a popular dataset's files.
            vectors = repartition_by(vectors, "doc_id")
        products = _compute_weight_products(vectors, batch, "doc_id").withColumnRenamed(
            "product", "score"
        )
        hits = _rank_and_pad_hits(
            products, batch.vectors, batch.keys, index.books, extents, limit
        )
    else:
        search_fn = partial(
            _find_best_matches,
            extents=extents,
            signed=index.signed,
            unit=not index.imported,
        )
        hits = _find_with_deduplication(
            search_fn, batch.vectors, batch.keys, index.vectors, limit, extents
        )
    return hits.select(*batch.keys, "dataset", "doc_id", "score", "rank")


def approximate_matches(
    index: Index, batch: QueryBatch, slack: float = 1.5
) -> DataFrame:
    """Return up to ``top_n`` approximate hits per query, each with an exact, positive score.

    Any book scoring more than ``slack`` times the last hit of a full list is always included.
    """
    options = {"signed": index.signed, "unit": not index.imported, "slack": slack}
    args = (
        batch.vectors,
        batch.keys,
        index.vectors,
        batch.max_top_n,
        index.model.extents,
    )
    return _find_best_matches(*args, **options).filter(col("score") > 0)


def _rank_and_pad_hits(
    scores: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    extents: Mapping[str, DatasetSize],
    limit: int,
) -> DataFrame:
    """Sum and rank ``scores``, padding short result lists with zero-score books.

    Scores are non-negative, so padding only needs the first ``limit`` books of each dataset.
    """
    query_columns = [*keys, "dataset", "top_n"]
    first_books = top_per_group(books.select(BOOK_KEY), ["dataset"], ["doc_id"], limit)
    padding_lookup = Lookup(
        first_books.drop("rank"), len(extents) * limit * _FILLER_ROW_BYTES
    )
    padding_rows = padding_lookup.join_to(
        queries.select(query_columns), ["dataset"], keys[0]
    )
    total_scores = (
        scores.select(*query_columns, "doc_id", "score")
        .unionByName(padding_rows.withColumn("score", lit(0.0)))
        .groupBy(*query_columns, "doc_id")
        .agg(to_float32(F.sum("score")).alias("score"))
    )
    ranked = top_per_group(total_scores, query_columns, hit_sort_keys(), limit)
    return ranked.filter(col("rank") <= col("top_n")).drop("top_n")


def _find_best_matches(
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    limit: int,
    extents: Mapping[str, DatasetSize],
    signed: bool = False,
    unit: bool = True,
    slack: float = 1.0,
) -> DataFrame:
    """Find the top hits with pruning where possible, and scan the books for the other queries.

    Join-based pruning shuffles O(queries * books) rows. If that could exceed the posting count,
    pruning happens inside the sharded search tasks instead, which do not need ``slack``.
    """
    query_sizes = compute_dataset_sizes(queries)
    max_join_rows = max(
        sum(extent.entries for extent in extents.values()), _MIN_POSTINGS
    )
    if signed or joined_row_limit(query_sizes, extents) > max_join_rows:
        return scanned_top_matches(
            queries, keys, books, extents, limit, query_sizes, signed=signed
        )
    scores, unpruned = pruned_scores(queries, keys, books, extents, limit, slack, unit)
    unpruned = materialize(unpruned)
    pruned = queries.join(unpruned, [*keys, "dataset"], "anti")
    hits = _rank_and_pad_hits(scores, pruned, keys, books, extents, limit)
    return hits.unionByName(scanned_top_matches(unpruned, keys, books, extents, limit))


def _find_with_deduplication(
    search_fn: Finder,
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    limit: int,
    book_sizes: Mapping[str, DatasetSize] | None = None,
) -> DataFrame:
    """Deduplicate vectors before ``search_fn`` to avoid all-pairs comparisons among duplicates.

    Identical queries are searched once. Identical books tie, so only the first ``limit`` can be
    hits. If ``book_sizes`` is given and the queries fit in one block, scan the books directly.
    """
    if book_sizes is not None and fits_one_block(
        queries, query_sizes := compute_dataset_sizes(queries)
    ):
        return scanned_top_matches(queries, keys, books, book_sizes, limit, query_sizes)
    vector_columns = ["features", "weights", "norm"]
    dedup_keys = ["content", "dataset"]
    content_hash = struct(
        *(xxhash64(lit(half), *vector_columns).alias(half) for half in ("high", "low"))
    )
    hashed_books = materialize(books.select(*BOOK_KEY, content_hash.alias("content")))
    retained_books = top_per_group(hashed_books, dedup_keys, ["doc_id"], limit)
    excess_duplicates = materialize(
        hashed_books.select(BOOK_KEY).join(retained_books, BOOK_KEY, "anti")
    )
    candidates = books.select(*BOOK_KEY, *vector_columns)
    if not excess_duplicates.isEmpty():
        candidates = candidates.join(
            broadcast_if_small(excess_duplicates), BOOK_KEY, "anti"
        )
    hashed_queries = queries.withColumn("content", content_hash)
    unique_queries = top_per_group(
        hashed_queries, dedup_keys, [desc("top_n"), *keys], 1
    )
    unique_queries = unique_queries.select(*dedup_keys, "top_n", *vector_columns)
    unique_hits = search_fn(materialize(unique_queries), ["content"], candidates, limit)
    hits = Lookup.measured(unique_hits).join_to(
        hashed_queries.select(*keys, *dedup_keys, "top_n"), dedup_keys, keys[0]
    )
    return hits.filter(col("rank") <= col("top_n")).drop("content", "top_n")


def search(index: Index, queries: DataFrame) -> DataFrame:
    """Search ``index`` and return the top hits for each query."""
    return top_matches(index, QueryBatch.of(queries, index.model))


def enrich_hits(hits: DataFrame, index: Index) -> DataFrame:
    """Add book metadata and a rounded ``similarity`` for display to each hit."""
    return join_books(hits, index.books).withColumn(
        "similarity", round_similarity(col("score"))
    )


def nearest_neighbours(
    vectors: DataFrame,
    limit: int,
    search_fn: Finder | None = None,
    source_ids: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``limit`` nearest neighbours with a positive score per vector (``source_id``).

    Results are exact unless a custom ``search_fn`` is given. Pass ``source_ids`` to find neighbours
    for only those ``doc_id`` values. ``vectors`` must be materialized, with non-negative weights.
    """
    source_vectors = (
        vectors if source_ids is None else vectors.join(source_ids, "doc_id", "semi")
    )
    source_vectors = source_vectors.withColumnRenamed("doc_id", "source_id")
    # Request one extra hit, because a vector usually matches itself.
    queries = source_vectors.filter(col("norm") > 0).withColumn("top_n", lit(limit + 1))
    extents = None if search_fn else compute_dataset_sizes(vectors)
    search_fn = search_fn or partial(_find_best_matches, extents=extents)
    hits = _find_with_deduplication(
        search_fn, queries, ["source_id"], vectors, limit + 1, extents
    )
    neighbours = hits.filter((col("doc_id") != col("source_id")) & (col("score") > 0))
    return top_per_group(
        neighbours.drop("rank"), ["source_id", "dataset"], hit_sort_keys(), limit
    )
