"""Jobs that serve search requests and analyse the request log."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    min_by,
    sqrt,
    when,
)

from plotseek.errors import NotBuiltError
from plotseek.operators import requests, traffic
from plotseek.operators.indexing import BOOK_KEY
from plotseek.operators.search import (
    DEFAULT_TOP_N,
    QueryBatch,
    approximate_matches,
    search,
)
from plotseek.operators.vocabulary import count_query_terms, count_term_occurrences
from plotseek.plans.inputs import Inputs
from plotseek.service import HIT_SCHEMA, SearchService
from plotseek.sources.index_store import IndexStore
from plotseek.sources.reports import Output
from plotseek.workspace import materialize, create_local_dataframe

logger = logging.getLogger(__name__)


def search_one_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    q: str | None = None,
    dataset: str = requests.DEFAULT_DATASET,
    top: int = DEFAULT_TOP_N,
    index_dir: str | None = None,
) -> DataFrame:
    """Run a single query against a stored index, defaulting to the first standing query.

    If no index exists yet, only the requested dataset is indexed, in a separate store.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    if q is None:
        q = inputs.read("plot_queries").agg(min_by("q", "query_id")).first()[0] or ""
    store = IndexStore(spark, index_dir or output.path("index"))
    if not store.entries():
        store = IndexStore(spark, output.path("partial_index"))
        if dataset not in store.entries():
            store.build(
                inputs.books().filter(col("dataset") == dataset), inputs.analyzer
            )
    with SearchService(store, inputs.analyzer) as service:
        try:
            return service.search(q, dataset, top)
        except NotBuiltError as error:
            logger.warning("No hits: %s", error)
            return create_local_dataframe(spark, [], HIT_SCHEMA)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults and limits to each request and assign its validation status."""
    inputs = Inputs(spark, data_dir)
    return inputs.requests(inputs.datasets_with_books).drop("received_at")


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms of every request, whether or not it is valid."""
    inputs = Inputs(spark, data_dir)
    queries = inputs.texts("search_requests").select("request_id", "q").distinct()
    return count_query_terms(queries, ["request_id"], inputs.analyzer)


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each accepted request using its dataset's IDF model."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index()
    query_counts = inputs.analyzer.count_queries(
        requests.filter_accepted(inputs.requests(index.datasets))
    )
    weights = index.model.weigh(query_counts, ["request_id"]).filter(
        col("feature").isNotNull()
    )
    squared_norm = F.sum(col("weight") * col("weight")).over(
        Window.partitionBy("request_id")
    )
    return weights.select(
        "request_id",
        "feature",
        "dataset",
        col("tf").cast("bigint"),
        col("doc_freq").isNotNull().alias("seen"),
        "weight",
        sqrt(squared_norm).alias("norm"),
    )


def search_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Run all logged requests against a stored index, and write the hits and rejected requests."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    index = inputs.index(index_dir or output.path("index"))
    validated = materialize(inputs.requests(index.datasets))
    output.table("rejected_requests", requests.filter_rejected(validated))
    return output.table("hits", requests.execute_requests(validated, index))


def serve_existing_index(
    spark: SparkSession, data_dir: str, index_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve all logged requests from the index in ``index_dir``, without reading any books.

    Datasets built with different settings are rejected and reported; the rest are served.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    store = IndexStore(spark, index_dir)
    analyzer = inputs.analyzer
    rejection_reasons = store.refusals(analyzer)
    rejected = {
        dataset: reason for dataset, reason in rejection_reasons.items() if reason
    }
    output.csv(
        "refused",
        create_local_dataframe(
            spark, rejected.items(), "dataset string, reason string"
        ),
    )
    index = store.load(
        analyzer, [dataset for dataset in rejection_reasons if dataset not in rejected]
    )
    validated = requests.validate(
        inputs.read("search_requests"),
        analyzer,
        inputs.known_datasets,
        index.datasets,
        [*rejected],
    )
    return output.table(
        "answers", requests.build_responses(materialize(validated), index)
    )


def search_batch_approx(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run all logged requests with relaxed score bounds, which may miss some top matches."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir).materialized()
    hits = requests.execute_requests_with(
        inputs.requests(index.datasets),
        lambda queries: approximate_matches(index, QueryBatch.of(queries, index.model)),
    )
    return hits.select("request_id", "doc_id", "dataset", "rank", "score")


def search_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build the JSON response body for each logged request and write them as JSON Lines."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir)
    validated = materialize(inputs.requests(index.datasets))
    responses = materialize(
        requests.responses(validated, requests.execute_requests(validated, index))
    )
    line_template = '{"request_id":%d,"code":%d,"response":%s}'
    lines = responses.select(
        format_string(line_template, "request_id", "code", "response")
    )
    Output(spark, out_dir).lines("responses", lines)
    return responses


def result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the hits in logged responses for display on a results page."""
    probe_results = (
        Inputs(spark, data_dir).read("probe_log").select("probe_id", "results")
    )
    return requests.format_display_rows(
        probe_results.dropDuplicates(["probe_id"]), "probe_id"
    )


def popular_queries(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Rank each dataset's queries by request count, grouping queries with the same terms."""
    inputs = Inputs(spark, data_dir)
    validated = inputs.requests(inputs.datasets_with_books)
    return traffic.get_top_queries(validated, inputs.analyzer, limit)


def unknown_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary query terms for each dataset."""
    unknown_terms, _ = _get_unknown_terms_and_vocabulary(Inputs(spark, data_dir))
    return unknown_terms


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest "did you mean" corrections for each dataset's out-of-vocabulary query terms."""
    return traffic.suggest_spellings(
        *_get_unknown_terms_and_vocabulary(Inputs(spark, data_dir))
    )


def _get_unknown_terms_and_vocabulary(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    analyzer = inputs.analyzer
    validated = inputs.requests(inputs.datasets_with_books)
    vocabulary = materialize(
        analyzer.with_feature(count_term_occurrences(inputs.books(), analyzer))
    )
    return traffic.find_unknown_terms(validated, analyzer, vocabulary), vocabulary


def book_exposure(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count how often the logged requests return each book, as a match or as zero-score padding."""
    inputs = Inputs(spark, data_dir)
    index = inputs.index(index_dir)
    hits = requests.execute_requests_with(
        inputs.requests(index.datasets), partial(search, index)
    )
    match_rank = when(col("score") > 0, col("rank"))
    exposure = hits.groupBy(BOOK_KEY).agg(
        count(match_rank).alias("shown"),
        count_if(match_rank == 1).alias("shown_first"),
        F.min(match_rank).alias("best_rank"),
        count_if(match_rank.isNull()).alias("filler"),
    )
    books = index.books.select(*BOOK_KEY, "title")
    return books.join(exposure, BOOK_KEY, "left").fillna(
        0, ["shown", "shown_first", "filler"]
    )
