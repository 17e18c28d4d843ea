"""DataFrame steps that the operators share."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    col,
    count,
    get,
    ifnull,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotseek.llm.arrays import find_run_offsets
from plotseek.operators.scaling import Lookup, repartition_by, with_column_no_pushdown

# Named columns of equal length, as lists, NumPy arrays or Arrow arrays.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SPANS = "array<struct<start: int, end: int>>"

_CHUNK_BYTES = 2**19


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a list of Spark columns."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    kernel: Callable[..., Columns], fields: str, text: Column, *more: Column
) -> Column:
    """A struct of ``fields``, which ``kernel`` computes from lists of the arguments' values.

    The kernel gets whole texts as UTF-8 bytes, null as empty, about half a megabyte at a time,
    so that its memory follows the longest text and not the size of a batch.
    """
    schema = arrow_schema(fields)

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null(b"")
        chunks = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
        results = [pa.array([], pa.struct(schema))]
        for start, end in pairwise(find_run_offsets(chunks)):
            values = [column[start:end].to_pylist() for column in (texts, *columns[1:])]
            results.append(
                pa.record_batch(kernel(*values), schema=schema).to_struct_array()
            )
        return pa.concat_arrays(results)

    apply.__name__ = getattr(kernel, "func", kernel).__name__
    return arrow_udf(apply, StructType.fromDDL(fields))(text.cast("binary"), *more)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], Columns],
    fields: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``kernel(rows, bounds)`` on many whole groups at a time, each sorted by ``order``.

    This suits millions of tiny groups. The keys are numbers, and the caller bounds a group's size.
    """
    schema = arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*last_group, batch])
            bounds = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
            if len(bounds) > 1:
                yield pa.record_batch(kernel(rows[: bounds[-1]], bounds), schema=schema)
            last_group = rows[bounds[-1] :].to_batches()
        if last_group:
            rows = pa.Table.from_batches(last_group)
            yield pa.record_batch(kernel(rows, np.array([0, len(rows)])), schema=schema)

    apply.__name__ = getattr(kernel, "func", kernel).__name__
    grouped = repartition_by(frame, *keys).sortWithinPartitions(*keys, *order)
    return grouped.mapInArrow(apply, fields)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, computing it once."""
    name = unique_column_name(frame, "fields")
    return _flatten_struct(with_column_no_pushdown(frame, name, struct), name)


def join_results(frame: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Add the other columns of ``results``, which has at most one row per key, to ``frame``.

    ``keys`` computes the key columns of ``results`` from ``frame``. Null keys match each other.
    """
    values = unique_column_name(frame, "results")
    ours = [unique_column_name(frame, f"our_{key}") for key in keys]
    theirs = [unique_column_name(frame, f"their_{key}") for key in keys]
    others = F.struct(*[column for column in results.columns if column not in keys])
    keyed = frame.withColumns(dict(zip(ours, keys.values())))
    packed = results.select(*keys, others).toDF(*theirs, values)
    matches = [col(our).eqNullSafe(col(their)) for our, their in zip(ours, theirs)]
    return _flatten_struct(
        keyed.join(packed, matches, "left").drop(*ours, *theirs), values
    )


def _flatten_struct(frame: DataFrame, struct: str) -> DataFrame:
    names = frame.schema[struct].dataType.names
    return frame.withColumns({name: col(struct)[name] for name in names}).drop(struct)


def document_key() -> dict[str, Column]:
    """The columns that tell documents apart, even two texts that were given the same id."""
    return {"doc_id": col("doc_id"), "version": F.hash("text")}


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """The rows that share their ``keys`` with another row, and the ``size`` of their group."""
    counts = rows.groupBy(*keys).agg(count("*").alias("size"))
    sizes = Lookup.measured(counts.where(col("size") > 1))
    return sizes.join_to(rows, keys, spread_by, counted_in="size")


def merge_spans(spans: Column) -> Column:
    """Unite the spans that overlap or touch, and put them in ascending order."""

    def unite(edges: Column) -> Column:
        starts, ends = edges["starts"], edges["ends"]
        opening = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        closing = F.filter(
            ends, lambda end, i: ifnull(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(opening, closing).cast(SPANS)

    sorted_edges = F.struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(sorted_edges), unite)[0]


def total_span_length(spans: Column) -> Column:
    """The total length of spans that do not overlap."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
