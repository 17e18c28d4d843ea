"""Validate and normalize source records into books, and apply edits to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    try_multiply,
    when,
    xxhash64,
)

from plotseek.functions.fields import (
    book_number,
    is_present,
    matching_labels,
    missing_as_null,
)
from plotseek.operators.scaling import broadcast_if_small, list_datasets, top_per_group
from plotseek.workspace import materialize

METADATA = ("title", "author", "link", "book_id", "bookshelf")
OPTIONAL_FIELDS = ("author", "link", "bookshelf")
EDIT_COLUMNS = ("edit_id", "edited_at", "deleted")

_MAX_FILE_RECORDS = 2**31


def is_complete() -> Column:
    """Return whether a record has the required title and text."""
    return is_present(col("title")) & is_present(col("text"))


def normalize_records(records: DataFrame) -> DataFrame:
    """Convert missing optional fields to null and ``source_id`` to a numeric ``book_id``."""
    cleaned = {name: missing_as_null(col(name)) for name in OPTIONAL_FIELDS}
    normalized = records.withColumns(
        {**cleaned, "source_id": book_number(col("source_id"))}
    )
    return normalized.withColumnRenamed("source_id", "book_id")


def to_books(records: DataFrame) -> DataFrame:
    """Filter to complete records and normalize them. Non-source columns pass through."""
    return normalize_records(records.filter(is_complete()))


def assign_doc_ids(books: DataFrame) -> DataFrame:
    """Assign each book a deterministic ``doc_id`` that is unique across datasets.

    Records from source files are numbered in ``file_id`` and ``record_no`` order, falling back to
    a hash of both on overflow. Other books get a 64-bit hash of all their fields, including
    ``dataset``, and a sequence number that distinguishes exact duplicates.
    """
    if "file_id" in books.columns:
        ordered_id = try_multiply("file_id", lit(_MAX_FILE_RECORDS)) + col("record_no")
        return books.withColumn(
            "doc_id", coalesce(ordered_id, xxhash64("file_id", "record_no"))
        )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*books.columns, *map(isnull, books.columns)]
    distinct_books = books.groupBy(books.columns).agg(count("*").alias("copies"))
    copies = distinct_books.withColumn("copy", explode(sequence(lit(1), "copies")))
    return copies.select(*books.columns, xxhash64(*hash_inputs, "copy").alias("doc_id"))


def find_validation_errors(records: DataFrame) -> DataFrame:
    """Return one row for each missing title, missing text and unparseable ``source_id``."""
    source_id = col("source_id")
    error_labels = matching_labels(
        missing_title=~is_present(col("title")),
        missing_text=~is_present(col("text")),
        bad_id=is_present(source_id) & book_number(source_id).isNull(),
    )
    raw_value = (
        when(col("problem") == "missing_title", col("title"))
        .when(col("problem") == "missing_text", col("text"))
        .otherwise(source_id)
    )
    return records.withColumn("problem", explode(error_labels)).select(
        "doc_id",
        "problem",
        "dataset",
        raw_value.alias("raw_value"),
        (~is_complete()).alias("dropped"),
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each record, breaking ties by the highest ``edit_id``."""
    newest_first = [desc("edited_at"), desc("edit_id")]
    return top_per_group(edits, ["doc_id"], newest_first, 1).drop("rank")


def get_upserted_books(edits: DataFrame) -> DataFrame:
    """Return the final version of each book inserted or updated by ``edits``."""
    return to_books(get_latest_edits(edits).filter(~col("deleted")).drop(*EDIT_COLUMNS))


def replace_edited(
    df: DataFrame, edits: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Drop the rows of ``df`` whose ``doc_id`` appears in ``edits`` and append ``replacements``.

    The edited IDs are materialized to get their actual size. Spark would estimate it from the full
    edits, including text, and shuffle all of ``df`` even when the IDs could be broadcast.
    """
    edited_ids = broadcast_if_small(materialize(edits.select("doc_id").distinct()))
    return df.join(edited_ids, "doc_id", "left_anti").unionByName(replacements)


def find_changed_datasets(records: DataFrame, edits: DataFrame) -> list[str]:
    """Return the datasets that an edit targets or that currently contain an edited record."""
    edited_records = records.join(
        edits.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return list_datasets(
        edits.select("dataset").union(edited_records.select("dataset"))
    )
