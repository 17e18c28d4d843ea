"""Portable dumps of vectors and IDF models for moving an index between installations.

A dump is a directory with two tables. ``dump_vectors`` stores each book's metadata and vector as
the parallel arrays ``tfidf_indices`` and ``tfidf_values``; ``dump_models`` stores one dense ``idf``
array per dataset. External dumps may be corrupt, so their arrays are treated as untrusted input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    exists,
    explode,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    try_mod,
    when,
)

from plotseek.functions.fields import finite, matching_labels
from plotseek.functions.vectors import l2_norm, zip_arrays
from plotseek.operators.analysis import Analyzer
from plotseek.operators.indexing import (
    BOOK_KEY,
    IdfModel,
    Index,
    book_count,
    document_frequencies,
    compute_dataset_sizes,
    pack,
)
from plotseek.operators.scaling import Lookup, list_datasets, with_column_no_pushdown
from plotseek.operators.staging import METADATA
from plotseek.sources.tables import ParquetTables
from plotseek.workspace import materialize_observed, create_local_dataframe

# Maximum allowed difference between a weight and an integer multiple of its feature's IDF.
WEIGHT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Dump:
    """The vector and model tables of a dump."""

    vectors: DataFrame
    models: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Dump":
        """Read a dump, filling missing metadata columns with nulls."""
        tables = ParquetTables(spark, path)
        return cls(tables.read("dump_vectors"), tables.read("dump_models"))

    @classmethod
    def of(cls, index: Index) -> "Dump":
        """Create a dump from an index. Book text is not included."""
        vectors = index.vectors.select(
            col("doc_id").alias("vector_id"),
            "dataset",
            *(name for name in METADATA if name in index.books.columns),
            col("features").alias("tfidf_indices"),
            col("weights").alias("tfidf_values"),
        )
        return cls(vectors, _build_dense_models(index.model))

    def write(self, path: str) -> None:
        """Write both tables as compressed Parquet. ``path`` must not already contain a dump."""
        tables = ParquetTables(self.vectors.sparkSession, path)
        self.vectors.write.parquet(tables.path("dump_vectors"), compression="zstd")
        self.models.write.parquet(tables.path("dump_models"), compression="zstd")

    def contents(self, num_features: int) -> DataFrame:
        """Summarize each dataset: ``documents``, ``model_size`` and any ``refusal`` reason."""
        counts = self.vectors.groupBy("dataset").agg(count("*").alias("documents"))
        rejection_reason = (
            when(col("documents") == 0, "no_vectors")
            .when(col("model_size").isNull(), "no_model")
            .when(col("model_size") != num_features, "feature_count")
        )
        summary = counts.join(self._model_sizes(), "dataset", "full").fillna(
            {"documents": 0}
        )
        return summary.withColumn("refusal", rejection_reason)

    def to_index(self, analyzer: Analyzer) -> Index:
        """Build an index from the accepted datasets. Malformed vectors keep their valid entries."""
        accepted = self.contents(analyzer.num_features).filter(col("refusal").isNull())
        is_accepted = col("dataset").isin(list_datasets(accepted))
        raw_vectors = self.vectors.filter(is_accepted).withColumnRenamed(
            "vector_id", "doc_id"
        )
        vectors, vector_metrics = materialize_observed(
            _repair_vectors(raw_vectors, analyzer.num_features),
            lowest=F.min(array_min("weights")),
        )
        books = vectors.select(*BOOK_KEY, *METADATA)
        dataset_sizes = compute_dataset_sizes(vectors)
        idf_weights = explode_models(self.models.filter(is_accepted))
        doc_freqs = document_frequencies(vectors)
        model_df = idf_weights.join(doc_freqs, ["dataset", "feature"], "left").select(
            "dataset",
            "feature",
            coalesce("doc_freq", lit(0)).alias("doc_freq"),
            book_count(dataset_sizes).alias("num_docs"),
            coalesce(finite(col("idf")), lit(0.0)).alias("idf"),
        )
        table, model_metrics = materialize_observed(model_df, lowest=F.min("idf"))
        has_negatives = min(vector_metrics["lowest"], model_metrics["lowest"]) < 0
        model = IdfModel.of(table, analyzer, dataset_sizes)
        return Index(
            model, books, vectors, imported=True, signed=has_negatives, written=True
        )

    def model_faults(self, num_features: int) -> DataFrame:
        """Return datasets that need a refit, with the ``reason`` and any blocker in ``refusal``."""
        problem = col("problem")
        problems_by_dataset = self.problems(num_features).groupBy("dataset")
        return problems_by_dataset.agg(
            F.max(when(problem.isin("no_model", "other_build"), problem)).alias(
                "reason"
            ),
            F.max(when(problem == "feature_count", problem)).alias("refusal"),
        ).filter(col("reason").isNotNull())

    def fit_model(self, datasets: Sequence[str], analyzer: Analyzer) -> IdfModel:
        """Fit an IDF model for ``datasets`` from their feature indices, ignoring the weights."""
        indices = array_distinct(coalesce("tfidf_indices", array()))
        features = F.filter(
            indices, lambda index: index.between(0, analyzer.num_features - 1)
        )
        vectors = self.vectors.filter(col("dataset").isin(list(datasets)))
        return IdfModel.fit(
            vectors.select("dataset", features.alias("features")), analyzer
        )

    def with_model(self, model: IdfModel) -> "Dump":
        """Return a copy of the dump with ``model`` upserted into the model table by dataset."""
        other_models = self.models.filter(~col("dataset").isin(list(model.extents)))
        return Dump(self.vectors, other_models.unionByName(_build_dense_models(model)))

    def problems(self, num_features: int) -> DataFrame:
        """Return one row per vector and ``problem`` that would produce incorrect scores."""
        output_cols = ["vector_id", "problem", "dataset"]
        with_sizes = Lookup.measured(self._model_sizes()).join_to(
            self.vectors, ["dataset"], "vector_id", "left"
        )
        malformed = with_sizes.withColumn(
            "problem", explode(_detect_shape_errors(num_features))
        )

        pairs = self.vectors.select(
            "vector_id", "dataset", inline(_zip_feature_weights())
        )
        idf_weights = explode_models(self.models).filter(finite(col("idf")).isNotNull())
        idf_mismatches = (
            Lookup.measured(idf_weights)
            .join_to(pairs, ["dataset", "feature"], "vector_id")
            .filter(
                _distance_to_multiple(finite(col("weight")), col("idf"))
                > WEIGHT_TOLERANCE
            )
            .withColumn("problem", lit("other_build"))
        )
        return malformed.select(output_cols).union(
            idf_mismatches.select(output_cols).distinct()
        )

    def _model_sizes(self) -> DataFrame:
        return self.models.select("dataset", size("idf").alias("model_size"))


def explode_models(models: DataFrame) -> DataFrame:
    """Explode a dump's models into one row per ``dataset`` and ``feature``."""
    return models.select("dataset", posexplode("idf").alias("feature", "idf"))


def _zip_feature_weights() -> Column:
    return zip_arrays(feature="tfidf_indices", weight="tfidf_values")


def _build_dense_models(model: IdfModel) -> DataFrame:
    """Build one dense IDF array of length ``num_features`` per dataset."""
    datasets = create_local_dataframe(
        model.table.sparkSession, zip(model.extents), "dataset string"
    )
    idf = coalesce("idf", array())
    padding = array_repeat(model.unseen_idf, model.analyzer.num_features - size(idf))
    return datasets.join(model.lists(), "dataset", "left").select(
        "dataset",
        current_timestamp().alias("saved_at"),
        concat(idf, padding).alias("idf"),
    )


def _repair_vectors(raw_vectors: DataFrame, num_features: int) -> DataFrame:
    """Drop invalid (feature, weight) pairs and sum the weights of duplicate features.

    The norm includes every finite input value. Only vectors whose features are not strictly
    increasing are exploded and shuffled.
    """

    def is_valid(pair: Column) -> Column:
        return (
            pair["feature"].between(0, num_features - 1)
            & finite(pair["weight"]).isNotNull()
        )

    norm = l2_norm(array_compact(transform("tfidf_values", finite)))
    cleaned = with_column_no_pushdown(
        raw_vectors,
        "pairs",
        coalesce(F.filter(_zip_feature_weights(), is_valid), array()),
    )
    vectors = cleaned.select(
        *BOOK_KEY,
        *METADATA,
        col("pairs.feature").alias("features"),
        col("pairs.weight").alias("weights"),
        coalesce(norm, lit(0.0)).alias("norm"),
    )
    is_canonical = _is_strictly_increasing(col("features"))
    non_canonical = vectors.filter(~is_canonical)
    entries = (
        non_canonical.select(
            *BOOK_KEY, inline(zip_arrays(feature="features", weight="weights"))
        )
        .groupBy(*BOOK_KEY, "feature")
        .agg(F.sum("weight").alias("weight"))
    )
    merged = pack(entries, ["doc_id"]).drop("norm")
    return vectors.filter(is_canonical).unionByName(
        non_canonical.drop("features", "weights").join(merged, BOOK_KEY)
    )


def _is_strictly_increasing(indices: Column) -> Column:
    return indices == sort_array(array_distinct(indices))


def _detect_shape_errors(num_features: int) -> Column:
    indices = coalesce("tfidf_indices", array())
    values = coalesce("tfidf_values", array())
    non_null = array_compact(indices)
    return matching_labels(
        no_model=col("model_size").isNull(),
        feature_count=col("model_size") != num_features,
        null_array=col("tfidf_indices").isNull() | col("tfidf_values").isNull(),
        unequal_lengths=size(indices) != size(values),
        null_entry=exists(indices, isnull)
        | exists(values, lambda v: finite(v).isNull()),
        out_of_range=(array_min(non_null) < 0) | (array_max(non_null) >= num_features),
        not_ascending=~_is_strictly_increasing(non_null),
    )


def _distance_to_multiple(value: Column, step: Column) -> Column:
    """Return the distance from ``value`` to the nearest ``k * step`` for integer ``k >= 1``."""
    remainder = F.abs(try_mod(value, step))
    nearest_distance = least(remainder, F.abs(step) - remainder)
    return when(try_divide(value, step) > 1, nearest_distance).otherwise(
        F.abs(value - step)
    )
