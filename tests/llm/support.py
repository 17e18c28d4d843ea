"""Helpers for testing with small corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plotseek.workspace import create_local_dataframe

# Column names that the operators use themselves, plus some edge-case names.
CONFLICTING_COLUMN_NAMES = (
    "id version start end size row page lines dropped place fields results words label content "
    "score copy draw source_key our_id their_doc_id n_words n_links hit_spans Payload a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with multiple partitions."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column missing from ``df``, using the column name as its value."""
    return df.withColumns(
        {n: lit(n) for n in CONFLICTING_COLUMN_NAMES if n not in df.columns}
    )


def assert_conflicting_columns_preserved(
    row: dict, overwritten: Iterable[str] = ()
) -> None:
    """Assert that conflicting columns are unchanged, except for documented output columns."""
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name} == set(
        overwritten
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
