"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Only one row per source is shuffled. The per-source table stays in Spark, so there is no limit on
the number of sources.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode_outer,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from plotseek.llm.frames import unique_column_name
from plotseek.operators.scaling import Lookup
from plotseek.workspace import materialize, create_local_dataframe

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_dataframe(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        joined = sources.join(
            broadcast(weights_df), sources.source.eqNullSafe(weights_df.name), "left"
        )
        return joined.drop("name").fillna(default, "weight")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        local_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
        ordered = sources.orderBy(asc_nulls_last("source"))
        indexed = materialize(
            ordered.withColumns({"part": spark_partition_id(), "row": local_index})
        )
        counts = dict(indexed.groupBy("part").count().collect())
        partition_sizes = [
            counts.get(part, 0) for part in range(max(counts, default=0))
        ]
        global_index = lit(list(accumulate(partition_sizes, initial=0)))[
            col("part")
        ] + col("row")
        weight_array = lit([float(weight) for weight in weights])
        return indexed.withColumn(
            "weight", weight_array[global_index % len(weights)]
        ).drop("part", "row")

    return add_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    count = regexp_count(text, lit(r"\S+"))
    return when(text.isNotNull(), count).otherwise(0).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample ``docs`` (doc_id, source, text) by source weight, returning one row per copy.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each source
    is capped at ``max_repeats`` times its own size, and the excess is redistributed to the others.
    A source's sampling rate is its target divided by its size. Each document is emitted
    ``floor(rate)`` times, plus once more if a hash of the seed, its id and its text falls below
    the fractional part of the rate.

    Adds ``size`` (word count by default), ``source_size``, the source's ``target``, and a
    zero-based ``copy`` index. With ``keep_unused``, each unsampled document gets one row with a
    null ``copy``.

    Null is treated as a regular source. Null and empty texts have size 0, long texts are counted
    in full, and a source of size 0 is never sampled. Rows with null or duplicate ids are included,
    and identical rows get the same number of copies. Empty input produces empty output.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "The budget must not be negative, and max_repeats must be positive."
        )
    doc_size = word_count(col("text")) if size is None else coalesce(size, lit(0))
    with_sizes = docs.withColumn("size", doc_size.cast("bigint"))
    source_sizes = with_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(weighting(materialize(source_sizes)), budget, max_repeats)

    key_col = unique_column_name(with_sizes, "source_key")
    random_col = unique_column_name(with_sizes, "draw")
    # Wrap the join key in an array to make the join null-safe.
    source_key = array("source").alias(key_col)
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    keyed_docs = with_sizes.drop("source_size", "target").select(
        "*", source_key, uniform.alias(random_col)
    )
    lookup = Lookup.measured(targets.select(source_key, "source_size", "target"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    n_copies = floor(rate).cast("int") + (col(random_col) < rate - floor(rate)).cast(
        "int"
    )
    copy_indices = when(n_copies > 0, sequence(lit(0), n_copies - 1))
    explode = explode_outer if keep_unused else F.explode
    return (
        lookup.join_to(keyed_docs, [key_col], random_col)
        .withColumn("copy", explode(copy_indices))
        .drop(key_col, random_col)
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by raising the allocation per unit weight until no more sources are capped."""
    cap = float(max_repeats) * col("source_size")
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        remaining_budget, uncapped_weight = sources.agg(
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return sources.withColumn("target", least(cap, size_per_weight * weight))
        size_per_weight = remaining_budget / uncapped_weight
