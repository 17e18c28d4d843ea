"""Input loading and preparation shared by most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from plotseek.functions.fields import dataset_sort_keys
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import IdfModel, Index
from plotseek.operators.requests import validate
from plotseek.operators.scaling import collect_small_table, list_datasets
from plotseek.operators.search import build_dataset_queries
from plotseek.operators.staging import (
    get_upserted_books,
    is_complete,
    replace_edited,
    to_books,
)
from plotseek.sources.index_store import IndexStore
from plotseek.sources.reports import Output
from plotseek.sources.staged_books import StagedBooks
from plotseek.sources.tables import ParquetTables
from plotseek.workspace import materialize


class Inputs(ParquetTables):
    """Reader for a directory of input tables, with preprocessing steps shared across jobs."""

    @cached_property
    def analyzer(self) -> Analyzer:
        """The default analyzer, configured with this directory's stop words."""
        return Analyzer(
            frozenset(row.word for row in collect_small_table(self.read("stop_words")))
        )

    @cached_property
    def known_datasets(self) -> list[str]:
        """The dataset names that the service accepts, in display order."""
        sorted_datasets = self.read("known_datasets").orderBy(dataset_sort_keys())
        return [row.dataset for row in collect_small_table(sorted_datasets)]

    @cached_property
    def preloaded_datasets(self) -> list[str]:
        """The datasets that the service loads at start-up."""
        return list_datasets(self.read("known_datasets").filter("preload"))

    @cached_property
    def datasets_with_books(self) -> list[str]:
        """The datasets with at least one complete record, i.e. those a full index would contain."""
        return list_datasets(self.read("raw_books").filter(is_complete()))

    def texts(self, name: str) -> DataFrame:
        """Read a table and repartition it as needed for text processing."""
        return self.spread(name, self.read(name))

    def books(self) -> DataFrame:
        """Return all complete source records, normalized."""
        return to_books(self.texts("raw_books"))

    def staged_books(self, output: Output, keep_existing: bool = False) -> StagedBooks:
        """Stage all books, or reuse an existing table and its edits if ``keep_existing`` is set."""
        staged = StagedBooks(self.spark, output.path("staged_books"))
        if not (keep_existing and staged.exists()):
            staged.replace(to_books(self.read("raw_books")))
        return staged

    def index(self, index_dir: str | None = None) -> Index:
        """Load the index from ``index_dir``, or build a temporary index of all books if it is None.

        If ``index_dir`` is empty, the index is built there first. An existing index is loaded as
        is, without reading any books, and is rejected if it was built with a different analyzer.
        """
        if index_dir is None:
            return Index.build(self.books(), self.analyzer)
        store = IndexStore(self.spark, index_dir)
        if not store.entries():
            store.build(self.books(), self.analyzer)
        return store.load(self.analyzer)

    def stored_index(self, output: Output) -> IndexStore:
        """Build and save an index of all books, and return its store."""
        store = IndexStore(self.spark, output.path("index"))
        store.build(self.books(), self.analyzer)
        return store

    def stored_model(self, output: Output) -> IdfModel:
        """Fit the IDF model on all books, save it without vectors and reload it."""
        store = IndexStore(self.spark, output.path("models"))
        store.save_model(self.index().model)
        return store.load_model(self.analyzer)

    def indexes_around_edits(self) -> tuple[Index, Index]:
        """Return the indexes before and after all edits, analysing unedited texts only once."""
        edits = self.read("book_edits")
        counts_before = materialize(self.analyzer.count_books(self.books()))
        upserted_counts = self.analyzer.count_books(
            self.spread("book_edits", get_upserted_books(edits))
        )
        counts_after = replace_edited(
            counts_before, edits, materialize(upserted_counts)
        )
        return Index.from_counts(counts_before, self.analyzer), Index.from_counts(
            counts_after, self.analyzer
        )

    def standing_queries(self, datasets: Sequence[str]) -> DataFrame:
        """Pair every standing query with each of ``datasets``."""
        return build_dataset_queries(self.read("plot_queries"), datasets)

    def requests(self, built: Sequence[str]) -> DataFrame:
        """Return the logged requests, validated against the indexed datasets in ``built``."""
        return validate(
            self.read("search_requests"), self.analyzer, self.known_datasets, built
        )
