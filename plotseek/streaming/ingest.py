"""Streaming jobs that keep the staged books and IDF models up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, explode
from pyspark.sql.streaming import StreamingQuery

from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import DatasetSize, IdfModel, book_count, with_idf
from plotseek.operators.scaling import collect_small_table
from plotseek.operators.staging import to_books
from plotseek.sources.corpus_csv import read_records, rejected_files
from plotseek.sources.index_store import IndexStore
from plotseek.sources.staged_books import StagedBooks
from plotseek.streaming.runner import StreamConfig
from plotseek.streaming.sinks import SinkTable
from plotseek.workspace import materialize

# Sentinel feature that no term maps to. Added to every book, so its frequency is the book count.
_ALL_BOOKS = -1


def stage_files(
    files: DataFrame, run: StreamConfig, staged: SinkTable, rejected: SinkTable
) -> StreamingQuery:
    """Append books from incoming CSV files to ``staged``; log unreadable files to ``rejected``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged.append(to_books(read_records(batch_df)), batch_id)
        rejected.append(rejected_files(batch_df), batch_id)

    return run.start(files, write_batch)


def merge_edits(
    edits: DataFrame, run: StreamConfig, staged: StagedBooks
) -> StreamingQuery:
    """Merge incoming edits into ``staged``. Stateless, since the table tracks record versions."""
    return run.start(edits, lambda batch_df, _: staged.merge(batch_df))


def maintain_idf(
    records: DataFrame, run: StreamConfig, store: IndexStore, analyzer: Analyzer
) -> StreamingQuery:
    """Update document frequencies from incoming books and save a new model after each batch.

    State is bounded at one counter per dataset and feature. A new book changes every IDF weight,
    so the model is rewritten in full; the store deletes superseded models.
    """
    features = array_append("features", _ALL_BOOKS)
    running_counts = (
        analyzer.count_books(to_books(records))
        .select("dataset", explode(features).alias("feature"))
        .groupBy("dataset", "feature")
        .agg(count("*").alias("doc_freq"))
    )

    def save_model(batch_df: DataFrame, _: int) -> None:
        doc_freqs = materialize(batch_df)
        totals = doc_freqs.groupBy("dataset").agg(F.max("doc_freq"), F.sum("doc_freq"))
        sizes = {
            dataset: DatasetSize(num_books, total_freq - num_books)
            for dataset, num_books, total_freq in collect_small_table(totals)
        }
        idf_table = with_idf(
            doc_freqs.filter(col("feature") != _ALL_BOOKS), book_count(sizes)
        )
        store.save_model(IdfModel.of(idf_table, analyzer, sizes))

    return run.start(running_counts, save_model, "complete")
