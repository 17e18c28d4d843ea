"""Latency statistics from benchmark runs. A *series* is one run's timed requests to one dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    percentile_approx,
    regr_r2,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from plotseek.functions.fields import finite
from plotseek.operators.scaling import Lookup

SERIES_KEY = ["run_id", "dataset"]

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def with_phases(timings: DataFrame, health: DataFrame) -> DataFrame:
    """Deduplicate timings and add the cache ``phase`` and the dataset's ``documents`` count.

    The first request of a series is found by aggregation, which avoids sorting large series.
    """
    first_id = F.min(struct("measured_at", "timing_id"))["timing_id"]
    series = timings.groupBy(SERIES_KEY).agg(first_id.alias("first_id"))
    series_health = series.join(
        health.select(*SERIES_KEY, "loaded", "documents"), SERIES_KEY, "left"
    )
    phase = (
        when(col("timing_id") != col("first_id"), "warm")
        .when(col("loaded"), "already-warm")
        .when(~col("loaded"), "cold")
        .otherwise("unknown")
    )
    enriched = Lookup.measured(series_health).join_to(
        timings.distinct(), SERIES_KEY, "timing_id"
    )
    return enriched.withColumn("phase", phase).drop("first_id", "loaded")


def summarize_series(timings: DataFrame) -> DataFrame:
    """Summarize each series: first-request latency, whether it was cold, and warm statistics."""
    latency = finite(col("time_s"))
    is_warm = col("phase") == "warm"
    warm_latency = when(is_warm, latency)
    return timings.groupBy(*SERIES_KEY, "documents").agg(
        F.max(when(~is_warm, latency)).alias("cold_s"),
        bool_or(col("phase") == "cold").alias("cold_valid"),
        count(warm_latency).alias("warm_n"),
        avg(warm_latency).alias("warm_mean"),
        when(count(warm_latency) == 1, 0.0)
        .otherwise(stddev_samp(warm_latency))
        .alias("warm_std"),
    )


def compute_percentiles(timings: DataFrame) -> DataFrame:
    """Compute approximate median and tail latencies per dataset and phase."""
    quantiles = percentile_approx("time_s", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        timings.filter(finite(col("time_s")).isNotNull())
        .groupBy("dataset", "phase")
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
            F.max("time_s").alias("max_s"),
        )
    )


def fit_latency_regressions(timings: DataFrame) -> DataFrame:
    """Fit a linear regression per query of warm latency on dataset size (thousands of books)."""
    latency = col("time_s")
    size = col("documents") / 1000
    samples = timings.filter(
        (col("phase") == "warm") & (size > 0) & finite(latency).isNotNull()
    )
    # Comparing min and max is exact, whereas rounding can leave a variance slightly above 0.
    sizes_vary = F.min(size) < F.max(size)
    latencies_vary = F.min(latency) < F.max(latency)
    slope = when(
        sizes_vary, when(latencies_vary, regr_slope(latency, size)).otherwise(0.0)
    )
    return samples.groupBy("q").agg(
        count("*").alias("n"),
        (avg(latency) - slope * avg(size)).alias("intercept_s"),
        slope.alias("per_1000_books_s"),
        when(sizes_vary & latencies_vary, regr_r2(latency, size)).alias("r2"),
    )
