"""Parquet file streaming sources, and backfills from stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from plotseek.files import Folder
from plotseek.sources.tables import SCHEMAS, TEXT_TABLES, ParquetTables
from plotseek.streaming.runner import StreamConfig

BATCH_BYTES_PER_CORE = 128 * 2**20


def read_inbox(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Stream Parquet files arriving under ``folder``, using the schema of ``table``.

    A backlog is processed in micro-batches of about ``BATCH_BYTES_PER_CORE`` per core.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay(
    tables: ParquetTables,
    table: str,
    start: Callable[[DataFrame, StreamConfig], StreamingQuery],
    folder: str,
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, using ``folder`` as the working directory.

    Rows are split into chunks. After each chunk is written, the job resumes from its checkpoint
    and processes all available data, as it would under a scheduler. Rerunning the backfill in the
    same directory skips chunks that were already written.
    """
    inbox = f"{folder}/inbox"
    config = StreamConfig(f"{folder}/checkpoint")
    for chunk_id in range(num_chunks):
        chunk_path = f"{inbox}/delivery-{chunk_id}"
        if "_SUCCESS" not in Folder(tables.spark, chunk_path).names():
            df = tables.read(table).filter(
                col("_metadata.row_index") % num_chunks == chunk_id
            )
            (tables.spread(table, df) if table in TEXT_TABLES else df).write.parquet(
                chunk_path
            )
        start(read_inbox(tables.spark, table, inbox), config).awaitTermination()
