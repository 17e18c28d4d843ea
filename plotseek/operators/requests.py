"""Search requests: validation, hits, JSON responses and display rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    nanvl,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from plotseek.functions.fields import empty_as_null
from plotseek.functions.text import digest, strip
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import Index
from plotseek.operators.scaling import Lookup, repartition_by, with_column_no_pushdown
from plotseek.operators.search import DEFAULT_TOP_N, enrich_hits, search

DEFAULT_DATASET = "500"
MAX_TOP_N = 50
HIT_FIELDS = ("rank", "title", "author", "link", "similarity")

# HTTP status code and error message for each rejection reason.
REJECTIONS = {
    "empty_query": (400, "The query is missing or blank."),
    "unknown_dataset": (400, "There is no such dataset."),
    "dataset_not_built": (503, "The dataset has not been indexed yet."),
    "incompatible_index": (503, "The dataset was indexed with other settings."),
}


def validate(
    requests: DataFrame,
    analyzer: Analyzer,
    known: Sequence[str],
    built: Sequence[str],
    incompatible: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate requests, normalize ``q``, ``dataset`` and ``top_n``, and add a ``status``.

    A query without terms needs no index, so it is accepted even if its dataset is not indexed.
    Supports both batch and streaming DataFrames.
    """
    query_text, dataset = col("q"), col("dataset")
    normalized = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "received_at",
        strip(coalesce(query_text, lit(""))).alias("q"),
        coalesce(strip(dataset), lit(DEFAULT_DATASET)).alias("dataset"),
        _parse_top_n(strip(col("top"))).alias("top_n"),
    )
    status = (
        when(query_text == "", "empty_query")
        .when(~dataset.isin(list(known)), "unknown_dataset")
        .when(
            dataset.isin(list(built)) | (size(analyzer.query_tokens(query_text)) == 0),
            "ok",
        )
        .when(dataset.isin(list(incompatible)), "incompatible_index")
        .otherwise("dataset_not_built")
    )
    return with_column_no_pushdown(normalized, "status", status)


def _parse_top_n(top: Column) -> Column:
    # Cast to double so that arbitrarily long numbers are clamped instead of overflowing.
    clamped = greatest(lit(1), least(lit(MAX_TOP_N), top.try_cast("double")))
    return when(top.rlike(r"^[+-]?[0-9]+\z"), clamped.cast("int")).otherwise(
        DEFAULT_TOP_N
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(col("status") == "ok")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return validated.filter(col("status") != "ok")


def execute_requests_with(
    validated: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the hits for each accepted request, using ``search_fn`` to run the queries.

    Each distinct query text is searched once per dataset with the largest requested ``top_n``, and
    its hits are joined back to the requests. Duplicate queries therefore add no search cost.
    """
    requests = filter_accepted(validated).withColumn("wording", digest(col("q")))
    queries = requests.groupBy("wording", "dataset", "q").agg(
        F.max("top_n").alias("top_n")
    )
    request_keys = requests.select("request_id", "wording", "dataset", "top_n")
    hits_lookup = Lookup.measured(search_fn(repartition_by(queries, "wording")))
    hits = hits_lookup.join_to(request_keys, ["wording", "dataset"], "request_id")
    return hits.filter(col("rank") <= col("top_n")).drop("wording", "top_n")


def execute_requests(validated: DataFrame, index: Index) -> DataFrame:
    """Run an exact search for each accepted request and return the hits with book metadata."""
    output_columns = [
        "rank",
        "dataset",
        "doc_id",
        "title",
        "author",
        "link",
        "similarity",
    ]

    def search_and_enrich(queries: DataFrame) -> DataFrame:
        return enrich_hits(search(index, queries), index).select(
            "wording", *output_columns
        )

    return execute_requests_with(validated, search_and_enrich).select(
        "request_id", *output_columns
    )


def build_responses(validated: DataFrame, index: Index) -> DataFrame:
    """Return each request's ``status`` and hits, or a single row with rank 0 if it has no hits."""
    hits = execute_requests(validated, index).drop("dataset")
    joined = validated.join(hits, "request_id", "left").fillna({"rank": 0})
    return joined.select(
        "request_id", "rank", "status", "dataset", "doc_id", "title", "similarity"
    )


def responses(validated: DataFrame, hits: DataFrame) -> DataFrame:
    """Build the HTTP status ``code`` and full JSON ``response`` for each request."""
    hits_by_request = hits.groupBy("request_id").agg(
        sort_array(collect_list(struct(*HIT_FIELDS))).alias("results")
    )
    is_ok = col("status") == "ok"
    results = coalesce("results", array())
    body = struct(
        col("q").alias("query"),
        "dataset",
        size(results).alias("count"),
        results.alias("results"),
    )
    code = when(is_ok, 200)
    response = when(is_ok, to_json(body, {"ignoreNullFields": "false"}))
    for status, (error_code, message) in REJECTIONS.items():
        has_status = col("status") == status
        code = code.when(has_status, error_code)
        response = response.when(
            has_status, to_json(struct(lit(message).alias("error")))
        )
    return validated.join(hits_by_request, "request_id", "left").select(
        "request_id",
        code.alias("code"),
        when(is_ok, size(results)).alias("hit_count"),
        get("results", 0)["title"].alias("top_title"),
        response.alias("response"),
    )


def format_display_rows(answers: DataFrame, key: str) -> DataFrame:
    """Explode ``results`` into one row per hit, with display labels and fallback values."""
    hit = col("hit")
    rank = hit["rank"].cast("string")
    similarity = nanvl(hit["similarity"], lit(0.0))
    percent = when(similarity > 0, least(similarity * 100, lit(100.0))).otherwise(0.0)
    return answers.select(key, posexplode("results").alias("offset", "hit")).select(
        key,
        (col("offset") + 1).alias("place"),
        lpad(rank, greatest(length(rank), lit(2)), lit("0")).alias("rank_label"),
        coalesce(empty_as_null(hit["title"]), lit("Unknown title")).alias("title"),
        coalesce(empty_as_null(hit["author"]), lit("Unknown author")).alias("author"),
        empty_as_null(hit["link"]).alias("link"),
        percent.alias("match_pct"),
        format_string("%.1f%% match", percent).alias("match_label"),
    )
