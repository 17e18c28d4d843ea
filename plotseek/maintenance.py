"""Build a stored index and keep it up to date."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plotseek.errors import IncompatibleIndexError, UnknownDatasetError
from plotseek.files import TempFolder
from plotseek.operators.analysis import Analyzer
from plotseek.operators.scaling import collect_small_table
from plotseek.operators.staging import (
    find_changed_datasets,
    get_upserted_books,
    assign_doc_ids,
    replace_edited,
    to_books,
)
from plotseek.sources.index_store import IndexBuild, IndexStore
from plotseek.workspace import get_shared_folder

logger = logging.getLogger(__name__)

_STAGED_SPLIT_BYTES = 16 * 2**20


class BuildOutcome(NamedTuple):
    """The build result for a requested dataset: "built", "empty" or "missing_input"."""

    dataset: str
    status: str
    source_rows: int


def build_datasets(
    store: IndexStore,
    records: DataFrame,
    analyzer: Analyzer,
    known: Sequence[str],
    datasets: Sequence[str] | None = None,
) -> list[BuildOutcome]:
    """Index ``datasets`` (default: all ``known`` datasets) from their source records.

    A dataset with no books is skipped, and its stored data is left unchanged.
    """
    requested = list(dict.fromkeys(known if datasets is None else datasets))
    unknown = [dataset for dataset in requested if dataset not in known]
    if unknown:
        raise UnknownDatasetError(
            f"Unknown datasets {unknown}; known are {list(known)}."
        )
    requested_records = records.filter(col("dataset").isin(requested))
    row_counts = dict(collect_small_table(requested_records.groupBy("dataset").count()))
    built_datasets = store.build(to_books(requested_records), analyzer)

    outcomes = []
    for dataset in requested:
        row_count = row_counts.get(dataset, 0)
        status = (
            "built"
            if dataset in built_datasets
            else "empty" if row_count else "missing_input"
        )
        if status != "built":
            logger.warning("Skipped dataset %s: %s", dataset, status)
        outcomes.append(BuildOutcome(dataset, status, row_count))
    return outcomes


def index_records_without_ids(
    store: IndexStore, records: DataFrame, analyzer: Analyzer
) -> list[str]:
    """Index source records that have no ``doc_id``, such as records from CSV files.

    The books are first staged as Parquet, which is splittable even when a CSV file is not. The
    staging table is deleted after a successful build.
    """
    staging = TempFolder(
        store.spark, get_shared_folder(store.spark), "plotseek-staging"
    )
    books = assign_doc_ids(to_books(records))
    books.write.option("parquet.block.size", _STAGED_SPLIT_BYTES).parquet(staging.path)
    built_datasets = store.build(
        store.spark.read.schema(books.schema).parquet(staging.path), analyzer
    )
    staging.remove()
    return built_datasets


def rebuild_changed(
    store: IndexStore, records: DataFrame, edits: DataFrame, analyzer: Analyzer
) -> list[str]:
    """Reindex only the datasets affected by ``edits`` from source text and return their names."""
    changed = find_changed_datasets(records, edits)
    books = to_books(records.filter(col("dataset").isin(changed)))
    store.build(
        replace_edited(books, edits, get_upserted_books(edits)), analyzer, changed
    )
    return changed


def apply_edits(store: IndexStore, edits: DataFrame, analyzer: Analyzer) -> list[str]:
    """Update the index incrementally and return the names of the changed datasets.

    The result matches a rebuild, but only edited texts are analyzed. Stored vectors include term
    counts, so the model and the weights of unedited books can be recomputed from the index alone.
    Datasets without edits are not rewritten.
    """
    changed = find_changed_datasets(store.load(analyzer).books, edits)
    index = store.load(
        analyzer, [dataset for dataset in store.entries() if dataset in changed]
    )
    if index.imported:
        raise IncompatibleIndexError("Imported vectors have no term counts to update.")
    upserts = analyzer.count_books(get_upserted_books(edits))
    term_counts = replace_edited(index.vectors.select(upserts.columns), edits, upserts)
    IndexBuild(store, analyzer, term_counts).finish(changed)
    return changed
