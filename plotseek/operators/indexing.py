"""TF-IDF models and vectors.

A *term counts* table has one row per text, with its ``dataset``, ``features`` and ``counts``. A
*vectors* table adds the parallel array ``weights`` and its L2 ``norm``. Datasets are independent
corpora that share tables, so every join key and grouping key here includes ``dataset``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    ln,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from plotseek.functions.fields import lookup_by_dataset
from plotseek.functions.vectors import array_sum, l2_norm, zip_arrays
from plotseek.operators.analysis import Analyzer
from plotseek.operators.scaling import Lookup, collect_small_table
from plotseek.workspace import materialize

VECTOR_COLUMNS = ("features", "counts", "weights", "norm")
MODEL_COLUMNS = ["dataset", "feature", "doc_freq", "num_docs", "idf"]
BOOK_KEY = ["doc_id", "dataset"]

_MODEL_ROW_BYTES = 96
_MAX_LIST_LENGTH = 2**20


class DatasetSize(NamedTuple):
    """The number of vectors in a dataset and their total number of entries."""

    rows: int
    entries: int


def compute_dataset_sizes(vectors: DataFrame) -> dict[str, DatasetSize]:
    """Compute the size of each dataset in a table with a ``features`` column."""
    totals = vectors.groupBy("dataset").agg(F.count("*"), F.sum(F.size("features")))
    return {
        dataset: DatasetSize(*size)
        for dataset, *size in sorted(collect_small_table(totals))
    }


def book_count(extents: Mapping[str, DatasetSize]) -> Column:
    """Return the number of books in the row's dataset."""
    return lookup_by_dataset({dataset: size.rows for dataset, size in extents.items()})


def document_frequencies(term_counts: DataFrame) -> DataFrame:
    """Count the books containing each feature. Each task shuffles at most one row per feature."""
    occurrences = term_counts.select(
        "dataset", explode_outer("features").alias("feature")
    )
    frequencies = occurrences.groupBy("dataset", "feature").agg(
        F.count("*").alias("doc_freq")
    )
    return frequencies.filter(col("feature").isNotNull())


def with_idf(frequencies: DataFrame, num_docs: Column) -> DataFrame:
    """Add ``num_docs`` and the smoothed ``idf`` to a table with ``doc_freq``."""
    idf = ln((col("num_docs") + 1) / (col("doc_freq") + 1))
    return frequencies.withColumn("num_docs", num_docs).withColumn("idf", idf)


def pack(entries: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate rows of ``feature``, ``weight`` and optionally ``tf`` into one vector per key.

    A row with a null feature yields an empty vector. Vector size is bounded by the feature space.
    """
    array_names = {"feature": "features", "tf": "counts", "weight": "weights"}
    fields = [field for field in array_names if field in entries.columns]
    entry = when(col("feature").isNotNull(), struct(*fields))
    aggregated = entries.groupBy(*keys, "dataset").agg(
        sort_array(collect_list(entry)).alias("entries"),
        coalesce(sqrt(F.sum(col("weight") * col("weight"))), lit(0.0)).alias("norm"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [col("entries")[field].alias(array_names[field]) for field in fields]
    return aggregated.select(*keys, "dataset", *columns, "norm", *aggregates)


def explode_normalized_weights(vectors: DataFrame, *carried: str) -> DataFrame:
    """Explode vectors into one row per ``feature`` with a nonzero, L2-normalized ``weight``."""
    entry = inline(zip_arrays(feature="features", weight="weights"))
    entries = vectors.select("*", entry).filter(col("weight") != 0)
    normalized_weight = try_divide("weight", "norm").alias("weight")
    return entries.select(*carried, "dataset", "feature", normalized_weight)


@dataclass(frozen=True)
class IdfModel:
    """IDF weights per dataset and feature, and the analyzer used to fit them."""

    analyzer: Analyzer
    extents: Mapping[str, DatasetSize]
    lookup: Lookup

    @classmethod
    def fit(cls, term_counts: DataFrame, analyzer: Analyzer) -> "IdfModel":
        """Fit on materialized term counts. The document count includes books without terms."""
        extents = compute_dataset_sizes(term_counts)
        table = with_idf(document_frequencies(term_counts), book_count(extents))
        return cls(analyzer, extents, Lookup.measured(table))

    @classmethod
    def of(
        cls, table: DataFrame, analyzer: Analyzer, extents: Mapping[str, DatasetSize]
    ) -> "IdfModel":
        """Wrap a model table. Feature hashing bounds its size regardless of the number of books."""
        size_bound = len(extents) * analyzer.num_features * _MODEL_ROW_BYTES
        return cls(analyzer, extents, Lookup(table, size_bound))

    @property
    def table(self) -> DataFrame:
        """The model table: ``dataset``, ``feature``, ``doc_freq``, ``num_docs`` and ``idf``."""
        return self.lookup.table

    @property
    def unseen_idf(self) -> Column:
        """The IDF of a feature absent from the row's dataset, which is the maximum possible."""
        return ln(book_count(self.extents) + 1)

    def weigh(self, term_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per text and feature, with ``tf``, ``doc_freq`` and TF-IDF ``weight``.

        A text without terms produces a single row with a null feature.
        """
        entry = inline_outer(zip_arrays(feature="features", tf="counts"))
        entries = term_counts.select(*keys, "dataset", entry)
        joined = self.lookup.join_to(entries, ["dataset", "feature"], keys[0], "left")
        weight = col("tf") * coalesce("idf", self.unseen_idf)
        return joined.select(
            *keys, "dataset", "feature", "tf", "doc_freq", weight.alias("weight")
        )

    def lists(self) -> DataFrame:
        """Return a dense ``idf`` array per dataset, indexed by feature up to the highest seen."""
        seen = col("seen")

        def fill_gap_before(entry: Column, position: Column) -> Column:
            previous_feature = coalesce(get(seen, position - 1)["feature"], lit(-1))
            padding = array_repeat("unseen", entry["feature"] - previous_feature - 1)
            return concat(padding, array(entry["idf"]))

        return (
            self.table.groupBy("dataset", self.unseen_idf.alias("unseen"))
            .agg(sort_array(collect_list(struct("feature", "idf"))).alias("seen"))
            .select("dataset", flatten(transform(seen, fill_gap_before)).alias("idf"))
        )

    def vectorize(self, term_counts: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add TF-IDF ``weights`` and ``norm`` to a term counts table.

        Broadcasting each dataset's IDF array lets weights be computed row-wise, without shuffling
        the corpus. If the model is too large for that, fall back to a join on feature.
        """
        num_features = self.analyzer.num_features
        idf_arrays = Lookup(self.lists(), 8 * num_features * len(self.extents))
        if num_features <= _MAX_LIST_LENGTH and not idf_arrays.fits_broadcast:
            # Arrays end at their last feature, so datasets with fewer hash buckets are far smaller.
            idf_arrays = Lookup.measured(idf_arrays.table)
        if num_features > _MAX_LIST_LENGTH or not idf_arrays.fits_broadcast:
            weighted = pack(self.weigh(term_counts, [key]), [key]).drop(
                "features", "counts"
            )
            return term_counts.join(weighted, [key, "dataset"])

        def compute_tfidf(feature: Column, count: Column) -> Column:
            return count * coalesce(get("idf", feature), self.unseen_idf)

        return (
            idf_arrays.join_to(term_counts, ["dataset"], key, "left")
            .select(
                *term_counts.columns,
                zip_with("features", "counts", compute_tfidf).alias("weights"),
            )
            .withColumn("norm", l2_norm("weights"))
        )


@dataclass(frozen=True)
class Index:
    """Book vectors, their metadata, and the IDF model used to weight them.

    ``books`` holds only the metadata and can be read without computing any weights.
    ``imported`` marks vectors from another installation. Their term counts are unknown, and a
    corrupt vector's magnitude may exceed its ``norm``. ``signed`` means that at least one weight is
    negative. ``written`` means that the vectors are read from storage rather than computed.
    """

    model: IdfModel
    books: DataFrame
    vectors: DataFrame
    imported: bool = False
    signed: bool = False
    written: bool = False

    @classmethod
    def build(cls, books: DataFrame, analyzer: Analyzer) -> "Index":
        """Index a table with ``doc_id``, ``dataset`` and ``text``. Other columns are metadata."""
        return cls.from_counts(materialize(analyzer.count_books(books)), analyzer)

    @classmethod
    def from_counts(cls, term_counts: DataFrame, analyzer: Analyzer) -> "Index":
        """Build an index from a materialized term counts table."""
        model = IdfModel.fit(term_counts, analyzer)
        return cls(
            model, term_counts.drop(*VECTOR_COLUMNS), model.vectorize(term_counts)
        )

    @property
    def datasets(self) -> list[str]:
        """The names of the non-empty datasets."""
        return list(self.model.extents)

    @property
    def posting_count(self) -> int:
        """The number of (book, feature) pairs across all datasets."""
        return sum(size.entries for size in self.model.extents.values())

    def materialized(self) -> "Index":
        """Return this index with its vectors materialized, for jobs that read them repeatedly."""
        if self.written:
            return self
        return replace(self, vectors=materialize(self.vectors), written=True)

    def postings(self) -> DataFrame:
        """Return the inverted index: one row per feature and book that contains it."""
        entry = inline(zip_arrays(feature="features", tf="counts", weight="weights"))
        return self.vectors.select("dataset", "doc_id", "norm", entry).select(
            "dataset", "feature", "doc_id", col("tf").cast("bigint"), "weight", "norm"
        )

    def statistics(self) -> DataFrame:
        """Compute ``documents``, ``features``, ``postings`` and ``weight_sum`` per dataset."""
        vector_stats = self.vectors.groupBy("dataset").agg(
            F.count("*").alias("documents"),
            F.sum(F.size("weights")).alias("postings"),
            F.sum(array_sum("weights")).alias("weight_sum"),
        )
        model_stats = self.model.table.groupBy("dataset").agg(
            F.count("*").alias("features")
        )
        stats = vector_stats.join(model_stats, "dataset", "left").fillna(0)
        return stats.select(
            "dataset", "documents", "features", "postings", "weight_sum"
        )
