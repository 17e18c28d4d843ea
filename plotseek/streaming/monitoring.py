"""Streaming jobs that monitor traffic, latency and search quality.

Each job deduplicates by ID and maintains a table of running aggregates. A micro-batch writes only
the groups it updated, and late data can update any earlier window.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from plotseek.functions.fields import finite, utc_date
from plotseek.operators.analysis import Analyzer
from plotseek.operators.quality import logged_ranks, retrieval_metrics
from plotseek.operators.requests import validate
from plotseek.streaming.runner import StreamConfig
from plotseek.streaming.sinks import SinkTable


def watch_requests(
    requests: DataFrame,
    run: StreamConfig,
    analyzer: Analyzer,
    known: list[str],
    built: list[str],
    counts: SinkTable,
) -> StreamingQuery:
    """Count requests per hour, dataset and status. Unknown datasets are grouped under ''."""
    dataset = when(col("dataset").isin(known), col("dataset")).otherwise("")
    hourly_counts = (
        validate(requests, analyzer, known, built)
        .groupBy(window("received_at", "1 hour"), dataset.alias("dataset"), "status")
        .agg(count("*").alias("requests"), F.sum("top_n").alias("hits_wanted"))
        .select(col("window.start").alias("hour_start"), "*")
    )
    upsert_batch = partial(counts.update, ["hour_start", "dataset", "status"])
    return run.start(hourly_counts.drop("window"), upsert_batch, "update")


def watch_latency(
    timings: DataFrame, run: StreamConfig, windows: SinkTable
) -> StreamingQuery:
    """Aggregate latency per dataset over a one-hour window that slides every 15 minutes."""
    latency = finite(col("time_s"))
    window_stats = (
        timings.select("timing_id", "measured_at", "dataset", "time_s")
        .dropDuplicates(["timing_id"])
        .groupBy(window("measured_at", "1 hour", "15 minutes"), "dataset")
        .agg(
            count("*").alias("requests"),
            count_if(latency.isNull()).alias("failed"),
            avg(latency).alias("mean_s"),
            F.max(latency).alias("max_s"),
        )
        .select(col("window.start").alias("window_start"), "*")
    )
    upsert_batch = partial(windows.update, ["window_start", "dataset"])
    return run.start(window_stats.drop("window"), upsert_batch, "update")


def watch_probes(
    responses: DataFrame, run: StreamConfig, metrics: SinkTable
) -> StreamingQuery:
    """Track retrieval quality per day, dataset and excerpt length."""
    ranks = logged_ranks(responses).withColumn(
        "probe_date", utc_date(col("answered_at"))
    )
    keys = ["probe_date", "dataset", "query_words"]
    return run.start(
        retrieval_metrics(ranks, keys), partial(metrics.update, keys), "update"
    )
