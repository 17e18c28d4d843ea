"""Jobs that export and import index dumps for transfer between installations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, transform

from plotseek.functions.fields import finite, lookup_by_dataset
from plotseek.functions.vectors import array_sum
from plotseek.operators.analysis import DEFAULT_NUM_FEATURES, Analyzer
from plotseek.operators.requests import (
    DEFAULT_DATASET,
    execute_requests,
    filter_rejected,
)
from plotseek.operators.scaling import Lookup, list_datasets
from plotseek.plans.inputs import Inputs
from plotseek.sources.dumps import Dump, explode_models
from plotseek.sources.index_store import IndexStore
from plotseek.sources.reports import Output
from plotseek.workspace import materialize


def export_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the index of all books as a dump and return checksums of the written data."""
    dump_dir = Output(spark, out_dir).new_path("dump")
    Dump.of(Inputs(spark, data_dir).index()).write(dump_dir)
    dump = Dump.read(spark, dump_dir)
    vector_checksums = dump.vectors.groupBy("dataset").agg(
        count("*").alias("vectors"),
        F.sum(size("tfidf_values")).alias("entries"),
        F.sum(array_sum("tfidf_values")).alias("value_sum"),
    )
    model_checksums = dump.models.select(
        "dataset",
        size("idf").alias("model_size"),
        array_sum("idf").alias("idf_sum"),
        array_sum(transform("idf", lambda idf, feature: idf * feature)).alias(
            "idf_moment"
        ),
    )
    return vector_checksums.join(model_checksums, "dataset")


def restore_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore a dump's valid datasets to an index, report rejected ones and summarize the vectors.

    Dumps do not record their analyzer settings, so the standard English analyzer is assumed.
    """
    dump = Dump.read(spark, data_dir)
    output = Output(spark, out_dir)
    analyzer = Analyzer.english()
    rejected_datasets = dump.contents(analyzer.num_features).filter(
        col("refusal").isNotNull()
    )
    output.csv("refused_datasets", rejected_datasets)
    store = IndexStore(spark, output.path("index"))
    restored_index = dump.to_index(analyzer)
    store.save(restored_index)
    return store.load(analyzer, restored_index.datasets).vectors.select(
        col("doc_id").alias("vector_id"),
        "dataset",
        "title",
        "author",
        "link",
        size("features").alias("features"),
        array_sum("weights").alias("weight_sum"),
        "norm",
    )


def audit_dump_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vectors in a dump that are malformed or inconsistent with its IDF models."""
    return Dump.read(spark, data_dir).problems(DEFAULT_NUM_FEATURES)


def recover_idf_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Use a dump's vectors to refit IDF models that are missing or come from a different build.

    Writes all models to a new ``dump_models`` table and reports datasets with a mismatched feature
    count. Returns the refitted and original IDF weights of the features in use.
    """
    dump = Dump.read(spark, data_dir)
    output = Output(spark, out_dir)
    faults = Lookup.measured(dump.model_faults(DEFAULT_NUM_FEATURES))
    output.csv("refused_datasets", faults.table.filter(col("refusal").isNotNull()))
    model = dump.fit_model(
        list_datasets(faults.table.filter(col("refusal").isNull())), Analyzer()
    )
    saved_models = output.table("dump_models.parquet", dump.with_model(model).models)
    join_keys = ["dataset", "feature"]
    original_idf = explode_models(dump.models).select(
        *join_keys, finite(col("idf")).alias("delivered_idf")
    )
    return (
        faults.join_to(model.table.drop("idf"), ["dataset"], "feature")
        .join(explode_models(saved_models), join_keys)
        .join(original_idf, join_keys, "left")
        .select(*join_keys, "reason", "doc_freq", "idf", "delivered_idf")
    )


def dataset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each known dataset's status for a service freshly started from the dump."""
    inputs = Inputs(spark, data_dir)
    contents = Dump.read(spark, data_dir).contents(DEFAULT_NUM_FEATURES)
    datasets = (
        inputs.read("known_datasets")
        .join(contents, "dataset", "left")
        .fillna({"documents": 0})
    )
    is_searchable = (col("documents") > 0) & col("refusal").isNull()
    positions = {
        dataset: position for position, dataset in enumerate(inputs.known_datasets, 1)
    }
    return datasets.select(
        "dataset",
        "documents",
        col("model_size").isNotNull().alias("idf_model"),
        is_searchable.alias("searchable"),
        (is_searchable & col("preload")).alias("loaded"),
        (col("dataset") == DEFAULT_DATASET).alias("is_default"),
        lookup_by_dataset(positions).cast("int").alias("list_order"),
    )


def search_stored_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute the logged requests using only a dump, and report rejected requests."""
    inputs = Inputs(spark, data_dir)
    index = Dump.read(spark, data_dir).to_index(inputs.analyzer)
    requests = materialize(inputs.requests(index.datasets))
    Output(spark, out_dir).table("rejected_requests", filter_rejected(requests))
    return execute_requests(requests, index).withColumnRenamed("doc_id", "vector_id")
