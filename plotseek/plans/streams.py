"""Jobs that backfill a stream by replaying an input table and return the resulting sink table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plotseek.operators.indexing import MODEL_COLUMNS
from plotseek.operators.search import QueryBatch
from plotseek.operators.staging import METADATA
from plotseek.plans.inputs import Inputs
from plotseek.sources.index_store import IndexStore
from plotseek.sources.reports import Output
from plotseek.streaming import ingest, monitoring, search
from plotseek.streaming.inbox import replay
from plotseek.streaming.sinks import SinkTable


def stream_corpus_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage books from incoming CSV files and quarantine unreadable files."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    staged = SinkTable(spark, output.path("staged_books"))
    rejected = SinkTable(spark, output.path("rejected_files"))
    job = partial(ingest.stage_files, staged=staged, rejected=rejected)
    replay(inputs, "corpus_files", job, output.path("stream"))
    text_length = length("text").alias("text_length")
    return staged.read().select(
        "file_id", "record_no", "dataset", *METADATA, text_length
    )


def stream_book_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage an initial snapshot of all books, then merge edits, which may arrive out of order."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    staged = inputs.staged_books(output, keep_existing=True)
    replay(
        inputs,
        "book_edits",
        partial(ingest.merge_edits, staged=staged),
        output.path("stream"),
    )
    text_length = length("text").alias("text_length")
    return staged.read().select("doc_id", "dataset", *METADATA, text_length, "edit_id")


def stream_idf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each dataset's IDF model as books arrive."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    store = IndexStore(spark, output.path("models"))
    job = partial(ingest.maintain_idf, store=store, analyzer=inputs.analyzer)
    replay(inputs, "raw_books", job, output.path("stream"))
    return store.load_model(inputs.analyzer).table.select(MODEL_COLUMNS)


def search_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Serve incoming search requests from a stored index with exactly-once semantics."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    index = inputs.index(index_dir or output.path("index"))
    sink = SinkTable(spark, output.path("answers"))
    job = partial(
        search.answer_requests, index=index, known=inputs.known_datasets, answers=sink
    )
    replay(inputs, "search_requests", job, output.path("stream"))
    return sink.read()


def stream_new_book_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match new books against the standing queries before the books are indexed."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    model = inputs.stored_model(output)
    queries = QueryBatch.of(inputs.standing_queries(list(model.extents)), model)
    sink = SinkTable(spark, output.path("matches"))
    job = partial(search.match_new_books, model=model, standing=queries, matches=sink)
    replay(inputs, "book_edits", job, output.path("stream"))
    return sink.read()


def stream_request_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count incoming requests by hour, dataset and status."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    sink = SinkTable(spark, output.path("request_counts"))
    job = partial(
        monitoring.watch_requests,
        analyzer=inputs.analyzer,
        known=inputs.known_datasets,
        built=inputs.datasets_with_books,
        counts=sink,
    )
    replay(inputs, "search_requests", job, output.path("stream"))
    return sink.read()


def stream_latency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate latency per dataset over a one-hour sliding window."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    sink = SinkTable(spark, output.path("latency_windows"))
    job = partial(monitoring.watch_latency, windows=sink)
    replay(inputs, "timing_log", job, output.path("stream"))
    return sink.read()


def stream_probe_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily retrieval quality metrics from incoming probe responses."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    sink = SinkTable(spark, output.path("probe_metrics"))
    job = partial(monitoring.watch_probes, metrics=sink)
    replay(inputs, "probe_log", job, output.path("stream"))
    return sink.read()
