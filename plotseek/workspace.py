"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. Unlike caching, this
survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotseek.files import TempFolder

_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plotseek-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_folder(spark)}/plotseek-{label}-{uuid4().hex}"


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Required for long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. By default it is kept until application exit."""
    return _write(df, _cleanup_stack.get())


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_cleanup = _cleanup_stack.get()
    with short_lived_tables():
        return _write(compute(), outer_cleanup)


def _write(df: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    folder = TempFolder(spark, get_shared_folder(spark), "plotseek-scratch")
    df.write.options(**_COMPRESSION).parquet(folder.path)
    if cleanup:
        cleanup.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and compute aggregate metrics in the same pass. Null metrics become 0."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    return materialized_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
