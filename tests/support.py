"""Test helpers for building inputs, running jobs concurrently and comparing results with DuckDB."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from plotseek.operators.scaling import BROADCAST_LIMIT_SETTING
from plotseek.operators.search import JOIN_GROWTH_SETTING
from plotseek.operators.staging import to_books
from plotseek.plans.registry import get_all_jobs
from plotseek.sources.tables import SCHEMAS
from plotseek.workspace import create_local_dataframe
from tests.awkward_tables import book

# Force the large-data code paths, even on tiny test tables.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    JOIN_GROWTH_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return conn


@contextmanager
def running_jobs(
    spark: SparkSession,
    names: Iterable[str],
    data_dir: str,
    settings: Mapping[str, str],
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]] | None = None,
) -> Iterator[dict[str, Future]]:
    """Run jobs concurrently in separate sessions and yield their futures by job name.

    On small tables, running one job at a time would leave most cores idle.
    """

    def run_job(name: str) -> pa.Table:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return (jobs or get_all_jobs())[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(run_job, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set session config keys and unset them on exit. Previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def shuffle_meter(spark: SparkSession) -> Iterator[Counter]:
    """Measure the shuffle write ``rows`` and ``bytes`` of jobs this thread runs inside the block.

    The yielded counter is populated when the block exits.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    shuffle_metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield shuffle_metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )


def make_books_df(
    spark: SparkSession, texts: Mapping[int, str], dataset: str = "500"
) -> DataFrame:
    """Build a books DataFrame from an ID-to-text mapping, deriving each title from the ID."""
    records = [
        book(doc_id, dataset, f"Book {doc_id}", text) for doc_id, text in texts.items()
    ]
    return to_books(make_input_df(spark, "raw_books", records))


def make_vectors_df(
    spark: SparkSession, matrix: np.ndarray, id_col: str = "doc_id"
) -> DataFrame:
    """Convert matrix rows to sparse vectors in one dataset, with the row index in ``id_col``."""
    records = [
        (row_id, "500", np.flatnonzero(row), row[row != 0], np.linalg.norm(row))
        for row_id, row in enumerate(matrix)
    ]
    vector_schema = (
        "dataset string, features array<int>, weights array<double>, norm double"
    )
    return create_local_dataframe(spark, records, f"{id_col} bigint, {vector_schema}")


def generate_sparse_weights(
    num_rows: int, num_features: int, num_common: float, seed: int = 0
) -> np.ndarray:
    """Generate a random weight matrix.

    Every row has the first ``num_common`` features; later features are progressively rarer.
    """
    rng = np.random.default_rng(seed)
    shape = (num_rows, num_features)
    is_present = rng.random(shape) < num_common / np.arange(1, num_features + 1)
    return rng.random(shape) * is_present


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, records, SCHEMAS[table_name])


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_local_dataframe(spark, enumerate(texts), "place int, text string")
    return [
        value
        for _, value in sorted(df.select("place", function(col("text"))).collect())
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert _values_match(got, wanted), f"{got} != {wanted}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _to_sorted_rows(table: pa.Table) -> list[list]:
    sort_keys = [
        f.name
        for f in table.schema
        if not _normalize_type(f.type).startswith(("double", "list"))
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return [list(row.values()) for row in sorted_table.to_pylist()]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
