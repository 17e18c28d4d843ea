"""Jobs that build, update and inspect indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, size

from plotseek import maintenance
from plotseek.functions.fields import dataset_sort_keys
from plotseek.functions.vectors import array_sum
from plotseek.operators.indexing import MODEL_COLUMNS, Index, book_count
from plotseek.operators.staging import METADATA, get_upserted_books, replace_edited
from plotseek.plans.inputs import Inputs
from plotseek.service import SearchService
from plotseek.sources.corpus_csv import read_records, rejected_files
from plotseek.sources.index_store import IndexBuild, IndexStore
from plotseek.sources.reports import Output
from plotseek.workspace import create_local_dataframe


def build_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index each dataset with its own IDF model and return each book's stored vector."""
    inputs = Inputs(spark, data_dir)
    index = inputs.stored_index(Output(spark, out_dir)).load(inputs.analyzer)
    vector_cols = col("features").alias("tfidf_indices"), col("weights").alias(
        "tfidf_values"
    )
    return index.vectors.select("doc_id", "dataset", *METADATA, *vector_cols)


def index_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store an index from source CSV files, and return the size of each book's vector."""
    inputs = Inputs(spark, data_dir)
    output = Output(spark, out_dir)
    files = inputs.texts("corpus_files")
    output.csv("rejected_files", rejected_files(files))
    store = IndexStore(spark, output.path("index"))
    built_datasets = maintenance.index_records_without_ids(
        store, read_records(files), inputs.analyzer
    )
    # An empty index lacks the file_id and record_no lineage columns, so add them with a union.
    empty_lineage = create_local_dataframe(spark, [], "file_id bigint, record_no int")
    stored_vectors = store.load(inputs.analyzer, built_datasets).vectors
    vectors = stored_vectors.unionByName(empty_lineage, allowMissingColumns=True)
    feature_count = size("features").alias("features")
    return vectors.select(
        "file_id", "record_no", "dataset", "title", "book_id", feature_count, "norm"
    )


def build_known_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Index the given datasets (all known ones by default) and return the build status of each."""
    inputs = Inputs(spark, data_dir)
    store = IndexStore(spark, Output(spark, out_dir).path("index"))
    outcomes = maintenance.build_datasets(
        store,
        inputs.texts("raw_books"),
        inputs.analyzer,
        inputs.known_datasets,
        datasets,
    )
    built_datasets = [
        outcome.dataset for outcome in outcomes if outcome.status == "built"
    ]
    report = create_local_dataframe(
        spark, outcomes, "dataset string, status string, source_rows bigint"
    )
    statistics = store.load(inputs.analyzer, built_datasets).statistics()
    return (
        report.join(statistics, "dataset", "left")
        .fillna(0)
        .orderBy(dataset_sort_keys())
    )


def rebuild_changed_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all books, then rebuild only the edited datasets while the service is running."""
    inputs = Inputs(spark, data_dir)
    store = inputs.stored_index(Output(spark, out_dir))
    records = inputs.texts("raw_books")
    edits = inputs.read("book_edits")
    with SearchService(store, inputs.analyzer) as service:
        service.preload(inputs.preloaded_datasets)
        rebuilt_datasets = maintenance.rebuild_changed(
            store, records, edits, inputs.analyzer
        )
        service.refresh()
    datasets = (
        inputs.read("raw_books")
        .select("dataset")
        .union(edits.select("dataset"))
        .distinct()
    )
    report = datasets.withColumn("rebuilt", col("dataset").isin(rebuilt_datasets))
    return report.join(
        store.load(inputs.analyzer).statistics(), "dataset", "left"
    ).fillna(0)


def update_index_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all books, then apply the edits incrementally without rereading unchanged texts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.stored_index(Output(spark, out_dir))
    edits = inputs.read("book_edits")
    maintenance.apply_edits(store, edits, inputs.analyzer)
    edited_ids = edits.select("doc_id", lit(True).alias("edited")).distinct()
    vectors = (
        store.load(inputs.analyzer)
        .vectors.join(edited_ids, "doc_id", "left")
        .fillna(False)
    )
    return vectors.select(
        "doc_id",
        "dataset",
        "title",
        "edited",
        size("features").alias("features"),
        array_sum("weights").alias("weight_sum"),
        "norm",
    )


def resume_interrupted_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a rebuild interrupted after writing its models, resume it and checksum both stages.

    At the "stopped" stage, readers must see the complete original index. At the "resumed" stage,
    they must see the complete index with the edits applied.
    """
    inputs = Inputs(spark, data_dir)
    analyzer = inputs.analyzer
    edits = inputs.read("book_edits")
    store = inputs.stored_index(Output(spark, out_dir))
    tf_vectors = analyzer.count_books(
        replace_edited(inputs.books(), edits, get_upserted_books(edits))
    )

    partial_build = IndexBuild(store, analyzer, tf_vectors)
    partial_build.write_model()
    stopped_checksums = _get_stage_checksums("stopped", store.load(analyzer))

    IndexBuild(store, analyzer, tf_vectors, partial_build.build_id).finish(
        scope=list(store.entries())
    )
    return stopped_checksums.union(
        _get_stage_checksums("resumed", store.load(analyzer))
    )


def _get_stage_checksums(stage: str, index: Index) -> DataFrame:
    vector_checksums = index.vectors.groupBy("dataset").agg(
        count("*").alias("documents"), F.sum(array_sum("weights")).alias("weight_sum")
    )
    model_checksums = index.model.table.groupBy("dataset").agg(
        F.sum("idf").alias("idf_sum")
    )
    with_doc_counts = vector_checksums.withColumn(
        "model_documents", book_count(index.model.extents)
    )
    checksums = with_doc_counts.join(model_checksums, "dataset", "left").fillna(0)
    return checksums.select(lit(stage).alias("stage"), "*")


def stored_index_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all books, start a service on the index and return each known dataset's status."""
    inputs = Inputs(spark, data_dir)
    with SearchService(
        inputs.stored_index(Output(spark, out_dir)), inputs.analyzer
    ) as service:
        service.preload(inputs.preloaded_datasets)
        return service.status(inputs.known_datasets)


def fit_idf(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save each dataset's IDF model, and return the models reloaded from storage."""
    return (
        Inputs(spark, data_dir)
        .stored_model(Output(spark, out_dir))
        .table.select(MODEL_COLUMNS)
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for each feature, with the weights and norms needed for scoring."""
    return Inputs(spark, data_dir).index().postings()


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each dataset's IDF model caused by the edits."""
    before, after = (
        index.model for index in Inputs(spark, data_dir).indexes_around_edits()
    )
    old_idf, new_idf = col("old"), col("new")
    old_weights = before.table.select("dataset", "feature", col("idf").alias("old"))
    new_weights = after.table.select("dataset", "feature", col("idf").alias("new"))
    drift_stats = (
        old_weights.join(new_weights, ["dataset", "feature"], "full")
        .groupBy("dataset")
        .agg(
            count_if(old_idf.isNull()).alias("features_added"),
            count_if(new_idf.isNull()).alias("features_lost"),
            count(new_idf - old_idf).alias("features_kept"),
            avg(F.abs(new_idf - old_idf)).alias("mean_change"),
            F.max(F.abs(new_idf - old_idf)).alias("max_change"),
        )
    )
    dataset_rows = [(dataset,) for dataset in {*before.extents, *after.extents}]
    doc_counts = create_local_dataframe(
        spark, dataset_rows, "dataset string"
    ).withColumns(
        {
            "docs_before": book_count(before.extents),
            "docs_after": book_count(after.extents),
        }
    )
    count_cols = [
        "docs_before",
        "docs_after",
        "features_added",
        "features_lost",
        "features_kept",
    ]
    return doc_counts.join(drift_stats, "dataset", "left").fillna(0, count_cols)
