"""Streaming search: new requests against a static index, and standing queries against new books."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from plotseek.functions.vectors import to_float32
from plotseek.operators.indexing import IdfModel, Index
from plotseek.operators.requests import build_responses, validate
from plotseek.operators.search import QueryBatch, cosines
from plotseek.operators.staging import is_complete
from plotseek.streaming.runner import StreamConfig
from plotseek.streaming.sinks import SinkTable
from plotseek.workspace import materialize


def answer_requests(
    requests: DataFrame,
    run: StreamConfig,
    index: Index,
    known: list[str],
    answers: SinkTable,
) -> StreamingQuery:
    """Respond to each request once. A request with no hits produces a single row with rank 0."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers.append(build_responses(materialize(batch_df), index), batch_id)

    return run.start(
        validate(requests, index.model.analyzer, known, index.datasets), write_batch
    )


def match_new_books(
    edits: DataFrame,
    run: StreamConfig,
    model: IdfModel,
    standing: QueryBatch,
    matches: SinkTable,
    min_score: float = 0.05,
) -> StreamingQuery:
    """Emit new book versions with cosine similarity to a standing query of at least ``min_score``."""
    is_scorable = (
        ~col("deleted") & is_complete() & col("dataset").isin(list(model.extents))
    )
    versions = edits.filter(is_scorable).select(
        "edit_id", "doc_id", "dataset", "title", "text"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        term_counts = materialize(batch_df)
        batch_matches = (
            cosines(model.vectorize(term_counts, "edit_id"), standing, "edit_id")
            .withColumn("score", to_float32(col("score")))
            .filter(col("score") >= min_score)
            .join(term_counts, ["edit_id", "dataset"])
            .select("edit_id", *standing.keys, "doc_id", "dataset", "title", "score")
        )
        matches.append(batch_matches, batch_id)

    return run.start(
        model.analyzer.count_books(versions).dropDuplicates(["edit_id"]), write_batch
    )
