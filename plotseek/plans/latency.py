"""Jobs that report request latency from benchmark runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from plotseek.functions.fields import dataset_sort_keys
from plotseek.operators import latency
from plotseek.plans.inputs import Inputs
from plotseek.sources.reports import Output
from plotseek.workspace import materialize


def label_cache_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timed request with its cache phase, such as cold or warm."""
    timings = _load_timings_with_phases(spark, data_dir)
    return timings.select(
        "timing_id", "run_id", "dataset", "phase", "q", "rep", "time_s"
    )


def latency_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize cold and warm latency per run and dataset, and write the underlying measurements.

    Datasets that had no documents at the time of a run are excluded and reported separately.
    """
    timings = _load_timings_with_phases(spark, data_dir)
    output = Output(spark, out_dir)
    has_documents = coalesce(col("documents") > 0, lit(False))
    measurements = timings.filter(has_documents).withColumnRenamed("q", "query")
    output.csv(
        "measurements",
        measurements.select("dataset", "phase", "query", "rep", "time_s"),
    )
    summary = materialize(latency.summarize_series(timings))
    output.csv(
        "skipped_datasets", summary.filter(~has_documents).select(latency.SERIES_KEY)
    )
    return summary.filter(has_documents).orderBy("run_id", *dataset_sort_keys())


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per dataset and cache phase across all runs."""
    return latency.compute_percentiles(_load_timings_with_phases(spark, data_dir))


def latency_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per query to estimate the added warm latency per 1,000 books."""
    return latency.fit_latency_regressions(_load_timings_with_phases(spark, data_dir))


def _load_timings_with_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return latency.with_phases(inputs.read("timing_log"), inputs.read("health_checks"))
