"""Input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from plotseek.files import Folder

_SOURCE_FIELDS = (
    "dataset string, title string, author string, link string, source_id string, "
    "bookshelf string, text string"
)
SCHEMAS = {
    "raw_books": f"doc_id bigint, {_SOURCE_FIELDS}",
    "book_edits": (
        f"edit_id bigint, doc_id bigint, edited_at timestamp, deleted boolean, {_SOURCE_FIELDS}"
    ),
    "corpus_files": "file_id bigint, dataset string, exported_at timestamp, csv_text string",
    "search_requests": (
        "request_id bigint, received_at timestamp, q string, dataset string, top string"
    ),
    "dump_vectors": (
        "vector_id bigint, dataset string, title string, author string, link string, "
        "book_id bigint, bookshelf string, tfidf_indices array<int>, tfidf_values array<double>"
    ),
    "dump_models": "dataset string, saved_at timestamp, idf array<double>",
    "timing_log": (
        "timing_id bigint, run_id bigint, measured_at timestamp, dataset string, q string, "
        "rep int, time_s double"
    ),
    "health_checks": (
        "run_id bigint, dataset string, checked_at timestamp, documents bigint, loaded boolean, "
        "idf_model boolean"
    ),
    "probe_log": (
        "probe_id bigint, eval_id bigint, answered_at timestamp, dataset string, title string, "
        "query_words int, results array<struct<"
        "rank: int, title: string, author: string, link: string, similarity: double>>"
    ),
    "judged_plots": "plot_id bigint, doc_id bigint, q string",
    "known_datasets": "dataset string, preload boolean",
    "plot_queries": "query_id bigint, q string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
TEXT_TABLES = ("raw_books", "book_edits", "corpus_files", "documents")

_SPLIT_BYTES = 128 * 2**20


class ParquetTables:
    """Reader for a directory of named Parquet tables. Missing columns are read as null."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition ``df`` across all cores before expensive text processing.

        Skip the shuffle if its source table ``name`` already has at least one file split per core.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            Folder(self.spark, self.path(name)).size_bytes()
            >= parallelism * _SPLIT_BYTES
        ):
            return df
        return df.repartition(parallelism, df.columns[0])
