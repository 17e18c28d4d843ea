"""Exact cosine top-k for workloads in which a join on features would emit too many rows.

Long or numerous queries share a feature with most books, so a join would emit several rows for
most query-book pairs. Instead, each dataset's books are split into shards and its queries into
blocks, as in a document-partitioned search cluster. Each shard or block is serialized into one row
and paired by a nested-loop join, which avoids writing a copy per pairing. A task searches one block
against one partition of shards (a ``lane``) and emits only each query's top books, and a window
merges the results. The number of lanes never exceeds the core count, regardless of data size.

Blocks are hash-partitioned by row key and shards are split by size, so hot features and duplicates
cannot skew them, and their size is bounded for any dataset. No feature or book is dropped.
Shards are serialized by the task that reads the books, so each book is shuffled once, compressed.
Queries that fit in one block are broadcast to the book partitions, avoiding a shuffle. Data written
is O(queries + books), while compute is still O(queries * books). To reduce it, long queries start
with score thresholds derived from the largest weights in the whole dataset.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from plotseek.functions.fields import lookup_by_dataset
from plotseek.operators.indexing import (
    DatasetSize,
    compute_dataset_sizes,
    pack,
    explode_normalized_weights,
)
from plotseek.operators.packing import deserialize_vectors, serialize_vectors, regrouped
from plotseek.operators.scaling import Lookup, top_per_group
from plotseek.operators.shard_scoring import BlockSearch, are_long_queries

MIN_PART_ROWS = 1024
MAX_PART_ROWS = 16_384
MAX_PART_ENTRIES = 4_000_000

# A serialized block or shard is one row, which the JVM copies several times before a task reads it.
_MAX_PACKED_ENTRIES = 1_500_000
_BLOCK_ROWS_PER_SHARD_ROW = 4
_BLOCKS_PER_CORE = 6
_MIN_TASKS_PER_CORE = 2
_ENTRY_BYTES = 12
# Most weights are below this value and give thresholds too low for effective pruning.
_MIN_FLOOR_WEIGHT = 0.1
_VECTOR = ["features", "weights", "norm"]

_SearchFactory = Callable[[pa.Table], BlockSearch]


def fits_one_block(queries: DataFrame, extents: Mapping[str, DatasetSize]) -> bool:
    """Return whether ``queries``, with the sizes in ``extents``, can be broadcast as one block."""
    rows = sum(extent.rows for extent in extents.values())
    entries = sum(extent.entries for extent in extents.values())
    is_small = rows <= MAX_PART_ROWS and entries <= MAX_PART_ENTRIES
    return is_small and Lookup(queries, entries * _ENTRY_BYTES).fits_broadcast


def scanned_top_matches(
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    extents: Mapping[str, DatasetSize],
    limit: int,
    query_sizes: Mapping[str, DatasetSize] | None = None,
    min_score: float = -math.inf,
    signed: bool = True,
) -> DataFrame:
    """Return each query's ``top_n`` most similar books, including zero scores if no ``min_score``.

    ``limit`` is the largest ``top_n``. ``extents`` bounds the size of ``books``; ``query_sizes`` is
    computed if omitted. Output columns are ``keys``, ``dataset``, ``doc_id``, ``score`` and
    ``rank``. ``signed=False`` speeds up long queries but requires non-negative weights.
    """
    sizes = compute_dataset_sizes(queries) if query_sizes is None else query_sizes
    query_vectors = queries.select(*keys, "dataset", "top_n", *_VECTOR)
    book_vectors = books.filter(col("dataset").isin(list(sizes)))
    book_vectors = book_vectors.select(
        "doc_id", col("dataset").alias("dataset"), *_VECTOR
    )
    passthrough_columns = query_vectors.drop(*_VECTOR).columns
    make_search = partial(BlockSearch, carried=passthrough_columns, min_score=min_score)
    if fits_one_block(queries, sizes):
        candidates = _search_with_broadcast(query_vectors, book_vectors, make_search)
    else:
        long_datasets = [
            name
            for name, size in sizes.items()
            if are_long_queries(*size) and not signed
        ]
        thresholds = (
            _compute_weight_thresholds(book_vectors, long_datasets, limit)
            if long_datasets
            else None
        )
        candidates = _search_in_tiles(
            query_vectors, keys, book_vectors, sizes, extents, make_search, thresholds
        )
    ranked = top_per_group(
        candidates, [*keys, "dataset"], [desc("score"), "doc_id"], limit
    )
    return ranked.filter(col("rank") <= col("top_n")).drop("top_n")


def _hit_schema(queries: DataFrame) -> StructType:
    return queries.drop(*_VECTOR).schema.add("doc_id", "long").add("score", "double")


def _compute_weight_thresholds(
    books: DataFrame, datasets: list[str], limit: int
) -> Lookup:
    """Return each feature's ``limit``-th largest normalized weight per dataset, as ``reached``."""
    entries = explode_normalized_weights(
        books.filter(col("dataset").isin(datasets)), "doc_id"
    )
    eligible = entries.filter(col("weight").between(_MIN_FLOOR_WEIGHT, 1))
    ranked = top_per_group(
        eligible, ["feature", "dataset"], [desc("weight"), "doc_id"], limit
    )
    thresholds = pack(ranked.filter(col("rank") == limit), [])
    return Lookup.measured(
        thresholds.select("dataset", struct("features", "weights").alias("reached"))
    )


def _search_with_broadcast(
    queries: DataFrame, books: DataFrame, make_search: _SearchFactory
) -> DataFrame:
    block = queries.toArrow()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}
        for batch in batches:
            for dataset in pc.unique(batch["dataset"]).to_pylist():
                if dataset not in searches:
                    searches[dataset] = make_search(
                        block.filter(pc.equal(block["dataset"], dataset))
                    )
                searches[dataset].meet(
                    pa.table(batch.filter(pc.equal(batch["dataset"], dataset)))
                )
        for search in searches.values():
            yield from search.hits()

    coalesced_books = books.coalesce(books.sparkSession.sparkContext.defaultParallelism)
    return coalesced_books.mapInArrow(search_batches, _hit_schema(queries))


def _search_in_tiles(
    queries: DataFrame,
    keys: Sequence[str],
    books: DataFrame,
    query_sizes: Mapping[str, DatasetSize],
    extents: Mapping[str, DatasetSize],
    make_search: _SearchFactory,
    weight_thresholds: Lookup | None,
) -> DataFrame:
    cores = queries.sparkSession.sparkContext.defaultParallelism
    # Schedule the largest datasets first to avoid stragglers.
    datasets = sorted(
        query_sizes.keys() & extents.keys(), key=extents.get, reverse=True
    )
    target_rows = sum(query_sizes[name].rows for name in datasets) // (
        _BLOCKS_PER_CORE * cores
    )
    block_rows = min(
        max(target_rows, MAX_PART_ROWS), _BLOCK_ROWS_PER_SHARD_ROW * MAX_PART_ROWS
    )
    block_counts = {
        name: _estimate_partition_count(query_sizes[name], block_rows, cores)
        for name in datasets
    }
    num_blocks = max(1, sum(block_counts.values()))
    # Each lane builds its own thresholds and emits its own hits, so add lanes only for idle cores.
    num_lanes = min(cores, math.ceil(_MIN_TASKS_PER_CORE * cores / num_blocks))
    group_into_shards = partial(
        regrouped, max_rows=MAX_PART_ROWS, max_entries=_MAX_PACKED_ENTRIES
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}

        def iter_shards() -> Iterator[tuple[pa.Scalar, pa.Table]]:
            for batch in batches:
                for block_number, block, shard, thresholds in zip(*batch.columns):
                    if block_number not in searches:
                        searches[block_number] = make_search(deserialize_vectors(block))
                        if thresholds.is_valid:
                            searches[block_number].expect(
                                *(a.values.to_numpy() for a in thresholds.values())
                            )
                    yield block_number, deserialize_vectors(shard)

        # Merge shards: a task's last ones may be small, and each search has a fixed overhead.
        for block_number, shard in group_into_shards(iter_shards()):
            searches[block_number].meet(shard)
        for search in searches.values():
            yield from search.hits()

    query_blocks = _pack_query_blocks(queries, keys, block_counts)
    if weight_thresholds:
        query_blocks = weight_thresholds.join_to(
            query_blocks, ["dataset"], "block_number", "left"
        )
    else:
        query_blocks = query_blocks.withColumn("reached", lit(None))
    query_blocks = query_blocks.repartitionById(num_blocks, "block_number")
    book_shards = _pack_book_shards(
        books, num_lanes, group_into_shards
    ).repartitionById(num_lanes, "lane")
    # The join buffers its right side (one block) in memory and streams the shards.
    tiles = book_shards.hint("shuffle_replicate_nl").join(query_blocks, "dataset")
    tiles = tiles.select("block_number", "block", "shard", "reached")
    return tiles.mapInArrow(search_partition, _hit_schema(queries))


def _pack_query_blocks(
    queries: DataFrame, keys: Sequence[str], counts: Mapping[str, int]
) -> DataFrame:
    """Hash-partition each dataset's queries into numbered blocks, each serialized as one row."""
    *offsets, num_blocks = accumulate(counts.values(), initial=0)
    dataset_offset = lookup_by_dataset(dict(zip(counts, offsets)))
    block_number = (
        dataset_offset + pmod(xxhash64(*keys), lookup_by_dataset(counts))
    ).cast("int")
    key = "block_number"

    def serialize_block(block: pa.Table) -> pa.Table:
        payload = pa.array([serialize_vectors(block)])
        return block.select(["dataset", key]).take([0]).append_column("block", payload)

    numbered = queries.filter(col("dataset").isin(list(counts))).withColumn(
        key, block_number
    )
    blocks = numbered.repartitionById(max(1, num_blocks), key).groupBy(key)
    return blocks.applyInArrow(
        serialize_block, f"dataset string, {key} int, block binary"
    )


def _pack_book_shards(
    books: DataFrame, num_lanes: int, group_into_shards: Callable
) -> DataFrame:
    """Serialize books into one row per shard, grouped by dataset and ``lane`` without a shuffle."""

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.Table]]:
        for batch in map(pa.table, batches):
            for dataset in pc.unique(batch["dataset"]):
                rows = batch.filter(pc.equal(batch["dataset"], dataset))
                for lane in pc.unique(rows["lane"]):
                    yield (dataset.as_py(), lane.as_py()), rows.filter(
                        pc.equal(rows["lane"], lane)
                    )

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dataset, lane), shard in group_into_shards(split_batches(batches)):
            lane_array = pa.array([lane], pa.int32())
            yield pa.record_batch(
                {
                    "dataset": [dataset],
                    "lane": lane_array,
                    "shard": [serialize_vectors(shard)],
                }
            )

    # A retried task may split shards differently, but each book's lane is deterministic.
    with_lane = books.withColumn(
        "lane", pmod(xxhash64("doc_id"), lit(num_lanes)).cast("int")
    )
    return with_lane.mapInArrow(
        serialize_shards, "dataset string, lane int, shard binary"
    )


def _estimate_partition_count(extent: DatasetSize, max_rows: int, cores: int) -> int:
    """Return a partition count high enough to bound task memory and use all cores."""
    return max(
        math.ceil(extent.rows / max_rows),
        math.ceil(extent.entries / _MAX_PACKED_ENTRIES),
        min(math.ceil(extent.rows / MIN_PART_ROWS), math.ceil(math.sqrt(2 * cores))),
    )
