"""SparkSession factory with settings tuned for plotseek jobs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may contain a whole book, so the default 4096-row batch can take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A single job exceeds the default of 100 generated classes, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Return the ``spark-submit`` session, or a local session with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("plotseek").config(map=_SETTINGS)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", local_memory)
        )
    return builder.getOrCreate()
