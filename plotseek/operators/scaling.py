"""Joins, rankings and lookups that scale to large tables and skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from plotseek.functions.fields import lookup_by_dataset
from plotseek.workspace import materialize_observed

BROADCAST_LIMIT_SETTING = "spark.plotseek.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 2**20
MAX_SETTINGS_ROWS = 100_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 5_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def collect_small_table(df: DataFrame) -> list[Row]:
    """Collect a small table, such as stop words or per-dataset statistics, to the driver."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"Expected at most {MAX_SETTINGS_ROWS} rows of {df.columns}.")
    return rows


def list_datasets(df: DataFrame) -> list[str]:
    """Return the sorted distinct values of the ``dataset`` column."""
    return sorted(
        row.dataset for row in collect_small_table(df.select("dataset").distinct())
    )


def with_dataset_totals(
    df: DataFrame, source: DataFrame, **totals: Column
) -> DataFrame:
    """Add per-dataset integer aggregates of ``source`` as columns of ``df``.

    The values are inlined as literals because a join on ``dataset`` would have only hot keys.
    """
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    rows = collect_small_table(source.groupBy("dataset").agg(*agg_exprs))
    return df.withColumns(
        {
            name: lookup_by_dataset({row.dataset: row[name] for row in rows})
            for name in totals
        }
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of scalars, strings and numeric arrays."""
    size_bytes = lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            width = (
                16 + 8 * len(element_type)
                if isinstance(element_type, StructType)
                else 8
            )
            size_bytes += width * coalesce(array_size(field.name), lit(0)).cast(
                "bigint"
            )
    return size_bytes


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, by default a capped fraction of the smallest heap."""
    if configured := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(configured)
    heap_sizes = [spark._jvm.Runtime.getRuntime().maxMemory()]
    if spark.conf.get("spark.executor.memory", None):
        heap_sizes.append(spark._jsc.sc().executorMemory() * 2**20)
    return min(DEFAULT_BROADCAST_LIMIT, min(heap_sizes) // 16)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the limit."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if Lookup(df, size_bytes).fits_broadcast else df


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and an estimate or upper bound of its size."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size in the same pass."""
        table, metrics = materialize_observed(df, size=F.sum(estimate_row_bytes(df)))
        return cls(table, metrics["size"])

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= broadcast_limit(self.table.sparkSession)

    def join_to(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
        counted_in: str | None = None,
    ) -> DataFrame:
        """Join to possibly skewed ``rows``: broadcast the table if it fits, otherwise salt."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), list(join_keys), how)
        return salted_join(rows, self.table, join_keys, salt_by, how, counted_in)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Inner- or left-join two large tables, salting the keys that are skewed in ``rows``.

    Rows with a hot key are salted by a hash of the ``salt_by`` column, and the matching rows of
    ``lookup_df`` are replicated for each salt. Other keys are not split; none of them can exceed
    ``1 / MAX_HOT_KEYS`` of the rows. If ``lookup_df`` has one row per key and a column with the
    key's count in ``rows``, pass that column's name as ``counted_in`` to avoid recounting.
    """
    if counted_in:
        key_counts = lookup_df.select(*join_keys, col(counted_in).alias("rows"))
    else:
        key_counts = rows.groupBy(*join_keys).agg(count("*").alias("rows"))
    max_salts = 8 * partition_count(rows.sparkSession)
    salts_per_key = least(ceil(col("rows") / ROWS_PER_SALT), lit(max_salts))
    key_salts = key_counts.withColumn("salts", salts_per_key)
    hot_keys = (
        key_salts.filter(col("salts") > 1)
        .orderBy(desc("rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(hot_keys.drop("rows")), list(join_keys), "left"
        )
        return with_salt_counts.withColumn("salt", salt).drop("salts")

    salted_rows = add_salt(rows, pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. ``order`` must break all ties.

    No task processes a whole group, as Spark limits each input partition before the shuffle. That
    optimization only covers small limits, so larger ones are first applied to salted subgroups.
    """

    def rank_and_limit(rows: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return rows.withColumn(rank, row_number).filter(col(rank) <= limit)

    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        num_salts = lit(partition_count(df.sparkSession))
        df = rank_and_limit(df, *keys, pmod(xxhash64(*df.columns), num_salts))
    return rank_and_limit(df, *keys)


def partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` before a step that fans out rows or is compute-heavy.

    The partition count is explicit so that AQE does not coalesce partitions by their input size.
    """
    return df.repartition(partition_count(df.sparkSession), *keys)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without recomputing it.

    Predicate pushdown inlines a projected expression into every filter pushed below the
    projection. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)
