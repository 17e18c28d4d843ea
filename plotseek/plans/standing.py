"""Jobs that run a fixed list of standing queries against entire corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
)

from plotseek.functions.vectors import round_similarity
from plotseek.learning.related_terms import additions, related_terms
from plotseek.operators import rankings
from plotseek.operators.indexing import Index
from plotseek.operators.search import (
    DEFAULT_TOP_N,
    QueryBatch,
    cosines,
    enrich_hits,
    build_dataset_queries,
    search,
    top_matches,
)
from plotseek.operators.vocabulary import hash_term_counts, count_query_terms
from plotseek.plans.inputs import Inputs
from plotseek.workspace import materialize


def search_query_battery(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run every standing query against every dataset as a smoke test for a new index."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir)
    hits = enrich_hits(search(index, inputs.standing_queries(index.datasets)), index)
    return hits.select(
        "query_id", "dataset", "rank", "doc_id", "title", "author", "similarity"
    )


def cosine_scores(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the unrounded cosine similarity of every book that matches a standing query."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir)
    batch = QueryBatch.of(inputs.standing_queries(index.datasets), index.model)
    return cosines(index.vectors, batch).select(
        "query_id", "doc_id", "dataset", "dot", "score"
    )


def explain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hit's score by query term, flagging matches due only to hash collisions."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index().materialized()
    return rankings.explain(
        index, inputs.standing_queries(index.datasets), inputs.books()
    )


def search_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge matches from all known datasets into one top ten per query, deduplicated by work."""
    inputs = Inputs(spark, data_dir)
    known_books = inputs.books().filter(col("dataset").isin(inputs.known_datasets))
    index = Index.build(known_books, inputs.analyzer)
    batch = QueryBatch.of(inputs.standing_queries(index.datasets), index.model)
    hits = rankings.best_works(index, batch)
    return hits.select(
        "query_id", "rank", "dataset", "doc_id", "book_id", "title", "score"
    )


def search_by_bookshelf(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Facet each standing query's matches by bookshelf and return the top books per shelf."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index()
    batch = QueryBatch.of(inputs.standing_queries(index.datasets), index.model)
    return rankings.best_per_facet(index, batch, "bookshelf", limit).select(
        "query_id",
        "dataset",
        "bookshelf",
        "rank",
        "doc_id",
        "title",
        "score",
        "matches",
    )


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standing queries with BM25, which handles document length differently from cosine."""
    inputs = Inputs(spark, data_dir)
    queries = inputs.read("plot_queries")
    hits = rankings.bm25(inputs.books(), queries, inputs.analyzer, DEFAULT_TOP_N)
    return hits.select("query_id", "dataset", "rank", "doc_id", "score")


def search_with_feedback(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run the standing queries with two rounds of pseudo-relevance feedback from their top hits."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir).materialized()
    batch = QueryBatch.of(inputs.standing_queries(index.datasets), index.model)
    hits = rankings.search_with_feedback(index, batch)
    return hits.select(
        "query_id", "dataset", "rank", "doc_id", "score", "initial_score"
    )


def search_with_related_terms(
    spark: SparkSession, data_dir: str, per_term: int = 3, added_count: float = 0.5
) -> DataFrame:
    """Run the standing queries expanded with the nearest related terms, at half weight by default.

    Each hit lists the ``added_terms``; ``entered`` flags hits that expansion moved into the top ten.
    """
    inputs = Inputs(spark, data_dir)
    analyzer = inputs.analyzer
    index = inputs.index().materialized()
    query_terms = materialize(
        count_query_terms(inputs.read("plot_queries"), ["query_id"], analyzer)
    )
    related = related_terms(inputs.books(), analyzer, wanted=query_terms)
    added_terms = materialize(additions(query_terms, "query_id", related, per_term))
    terms = query_terms.unionByName(added_terms.withColumn("n", lit(added_count)))
    expanded_queries = build_dataset_queries(
        hash_term_counts(terms, ["query_id"], analyzer), index.datasets
    )
    expanded_hits = top_matches(
        index, QueryBatch.from_counts(expanded_queries, index.model)
    )
    join_keys = ["query_id", "dataset", "doc_id"]
    baseline_hits = search(index, inputs.standing_queries(index.datasets))
    added_by_query = added_terms.groupBy("query_id").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    return (
        expanded_hits.join(added_by_query, "query_id", "left")
        .join(
            baseline_hits.select(*join_keys, col("rank").alias("rank_before")),
            join_keys,
            "left",
        )
        .withColumn("added_terms", coalesce("terms", array()))
        .select(
            "query_id",
            "dataset",
            "rank",
            "doc_id",
            "score",
            "added_terms",
            "rank_before",
        )
        .withColumn("entered", isnull("rank_before"))
    )


def ranking_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each standing query's top ten before and after indexing the edits."""
    inputs = Inputs(spark, data_dir)
    hits_before, hits_after = (
        search(index, inputs.standing_queries(index.datasets))
        for index in inputs.indexes_around_edits()
    )
    return rankings.rank_changes(hits_before, hits_after)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index plain-text documents and return the ten most similar to each benchmark passage."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.texts("documents").filter(col("text").isNotNull())
    index = Index.build(
        documents.withColumn("dataset", lit("documents")), inputs.analyzer
    )
    passages = inputs.read("benchmark").withColumnRenamed("text", "q")
    hits = search(index, build_dataset_queries(passages, index.datasets))
    similarity = round_similarity(col("score")).alias("similarity")
    return hits.select("item_id", "rank", "doc_id", similarity)
