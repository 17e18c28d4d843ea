"""Cluster candidate buckets into near-duplicate classes without materializing all pairs.

Items are compared in tiles of bounded size. For each item, a tile emits only the link count and the
smallest reachable id. Very large groups are also assigned a centre. Items close enough to the
centre that any two must be linked form the group's *core*. Links within the core are counted
without pairwise comparison, so the cost is linear for a large group of near-identical copies.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from plotseek.llm.frames import Columns, map_groups, map_texts, with_struct_fields
from plotseek.operators.scaling import Lookup, salted_join, top_per_group
from plotseek.workspace import materialize, materialize_observed

# Compares two lists of payloads and returns a boolean matrix marking the linked pairs.
Comparison = Callable[[list[bytes], list[bytes]], np.ndarray]

_PARTITION_BYTES = 2**21
_MAX_PENDING_PAIRS = 2**18
_LARGE_GROUP_PARTITIONS = 8
_CENTRE_SAMPLE_SIZE = 15


class Similarity(Protocol):
    """Similarity criterion that determines whether two payloads are linked."""

    def linked(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a boolean matrix of the links between ``left`` and ``right``."""

    def centre(self, payloads: list[bytes]) -> bytes:
        """Compute a central point for the given payloads."""

    def in_core(self, payload: bytes, centre: bytes) -> bool:
        """Return whether a payload is in the core, where all pairs are guaranteed to be linked."""


@dataclass(frozen=True)
class Copies:
    """Items grouped into exact duplicates, with one representative per distinct content."""

    members: DataFrame
    representatives: DataFrame
    distinct_count: int

    @classmethod
    def collapse(cls, items: DataFrame) -> "Copies":
        """Deduplicate ``items`` (id, content, ...). A repeated id keeps its minimum content.

        Each representative has the smallest id for its content and a count of its ``copies``.
        """
        other_columns = [
            name for name in items.columns if name not in ("id", "content")
        ]
        min_item = F.min(struct("content", *other_columns)).alias("item")
        members = materialize(items.groupBy("id").agg(min_item).select("id", "item.*"))
        groups = members.groupBy("content").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *[any_value(name).alias(name) for name in other_columns],
        )
        representatives, metrics = materialize_observed(groups, rows=F.count("*"))
        return cls(members.select("id", "content"), representatives, metrics["rows"])

    def expand(self, components: DataFrame, comparisons: DataFrame) -> DataFrame:
        """Propagate the representatives' results to every item as (id, class_id, n_links).

        Takes ``components`` from ``connected_components``, ``comparisons`` from ``compare_groups``.
        """
        link_counts = comparisons.groupBy("id").agg(F.sum("links").alias("links"))
        joined = self.representatives.join(components, "id", "left").join(
            link_counts, "id", "left"
        )
        class_id = coalesce("root", "id").alias("class_id")
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        results = materialize(joined.select("content", "copies", class_id, n_links))
        expanded = salted_join(
            self.members, results, ["content"], "id", counted_in="copies"
        )
        return expanded.select("id", "class_id", "n_links")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each item in ``edges`` (id, root) to the smallest id in its connected component.

    The root of a component has no row of its own. Each iteration connects an item's smaller
    neighbours to the smallest of them and applies pointer jumping, so long chains shrink
    geometrically.
    """
    endpoints = [greatest("id", "root").alias("id"), least("id", "root").alias("root")]
    oriented_edges = edges.filter(col("id") != col("root")).select(endpoints).distinct()
    edges, metrics = materialize_observed(oriented_edges, moved=F.count("*"))
    while metrics["moved"]:
        min_roots = edges.groupBy("id").agg(F.min("root").alias("best"))
        is_rewired = col("root") != col("best")
        hooked = edges.join(min_roots, "id").select(
            when(is_rewired, col("root")).otherwise(col("id")).alias("id"),
            col("best").alias("root"),
            is_rewired.alias("moved"),
        )
        with_parents = salted_join(
            hooked, min_roots.withColumnRenamed("id", "root"), ["root"], "id", "left"
        )
        moved = bool_or(col("moved") | col("best").isNotNull()).alias("moved")
        compressed = with_parents.groupBy(
            "id", coalesce("best", "root").alias("root")
        ).agg(moved)
        edges, metrics = materialize_observed(compressed, moved=count_if("moved"))
    return edges.select("id", "root")


def group_members(components: DataFrame) -> DataFrame:
    """Return (id, root) for all items in a ``connected_components`` result, including the roots."""
    endpoints = explode(array("id", "root")).alias("id")
    return materialize(components.select(endpoints, "root").distinct())


def compare_groups(
    groups: DataFrame, items: DataFrame, similarity: Similarity, tile_items: int
) -> DataFrame:
    """Find each link between ``items`` (id, copies, payload) with the same root exactly once.

    ``groups`` comes from ``group_members``.
    """
    return materialize(
        compare_within_groups(
            groups.join(items, "id"), ["root"], similarity, tile_items
        )
    )


def compare_within_groups(
    members: DataFrame, keys: Sequence[str], similarity: Similarity, tile_items: int
) -> DataFrame:
    """Find the links between ``members`` (id, copies, payload) that share the same ``keys``.

    Each linked item gets one or more rows (id, root, links): ``root`` is a reachable item, and
    ``links`` sums to the total copies of its neighbours. Each group is hashed into partitions of
    about ``tile_items`` items, and each pair of partitions is compared in one tile.
    """
    members = materialize(members.select(*keys, "id", "copies", "payload"))
    aggregates = F.count("*").alias("size"), _group_partition_count(
        lit(True), tile_items
    ).alias("parts")
    is_large = col("parts") > _LARGE_GROUP_PARTITIONS
    sizes, metrics = materialize_observed(
        members.groupBy(*keys).agg(*aggregates), n=count_if(is_large)
    )
    with_sizes = salted_join(members, sizes, keys, "id", counted_in="size")
    partition_id = pmod(xxhash64("id"), col("parts"))
    comparisons = _compare_in_tiles(
        with_sizes.filter(~is_large),
        keys,
        partition_id,
        col("parts"),
        similarity.linked,
    )
    if metrics["n"]:
        return comparisons.union(
            _compare_large_groups(
                with_sizes.filter(is_large), keys, similarity, tile_items
            )
        )
    return comparisons


def compare_small_groups(
    members: DataFrame, keys: Sequence[str], linked: Comparison
) -> DataFrame:
    """Like ``compare_within_groups``, for groups that are each known to fit in a single tile."""
    return _compare_in_tiles(members, keys, lit(0), lit(1), linked)


def _group_partition_count(condition: Column, tile_items: int) -> Column:
    """Compute the partition count for members matching ``condition``, by row count and bytes."""
    count = count_if(condition)
    total_bytes = F.sum(when(condition, octet_length("payload")))
    return least(
        count, ceil(greatest(count / tile_items, total_bytes / _PARTITION_BYTES))
    )


def _compare_large_groups(
    members: DataFrame, keys: Sequence[str], similarity: Similarity, tile_items: int
) -> DataFrame:
    """Count the links within each core, and compare only pairs that include a non-core item.

    The centre is estimated from a small sample. This affects the core size but not the results.
    """

    def compute_centres(rows: pa.Table, bounds: np.ndarray) -> Columns:
        payloads = rows["payload"].to_pylist()
        centres = [
            similarity.centre(payloads[start:end]) for start, end in pairwise(bounds)
        ]
        return {key: rows[key].to_numpy()[bounds[:-1]] for key in keys} | {
            "centre": centres
        }

    def flag_core_members(payloads: list[bytes], centres: list[bytes]) -> Columns:
        return {"in_core": list(map(similarity.in_core, payloads, centres))}

    sample = top_per_group(members, keys, [xxhash64("id"), "id"], _CENTRE_SAMPLE_SIZE)
    schema = "".join(f"{key} bigint, " for key in keys) + "centre binary"
    centres = Lookup.measured(map_groups(sample, keys, compute_centres, schema))
    core_flag = map_texts(
        flag_core_members, "in_core boolean", col("payload"), col("centre")
    )
    flagged = materialize(
        with_struct_fields(centres.join_to(members, keys, "id"), core_flag).drop(
            "centre"
        )
    )

    in_core = col("in_core")
    inner_parts = col("inner_parts")
    outer_parts = col("outer_parts")
    group_stats = flagged.groupBy(*keys).agg(
        _group_partition_count(in_core, tile_items).alias("inner_parts"),
        _group_partition_count(~in_core, tile_items).alias("outer_parts"),
        F.min(when(in_core, col("id"))).alias("core_id"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    with_stats = Lookup.measured(group_stats).join_to(flagged, keys, "id")
    id_hash = xxhash64("id")
    partition_id = when(in_core, outer_parts + pmod(id_hash, inner_parts)).otherwise(
        pmod(id_hash, outer_parts)
    )
    partition_limit = when(in_core, outer_parts).otherwise(outer_parts + inner_parts)
    comparisons = _compare_in_tiles(
        with_stats.filter(outer_parts > 0),
        keys,
        partition_id,
        partition_limit,
        similarity.linked,
    )
    core_links = col("core_copies") - col("copies")
    return comparisons.union(
        with_stats.filter(in_core).select("id", "core_id", core_links)
    )


def _compare_in_tiles(
    members: DataFrame,
    keys: Sequence[str],
    partition_id: Column,
    partition_limit: Column,
    linked: Comparison,
) -> DataFrame:
    """Compare each partition of a group with all partitions numbered below ``partition_limit``."""
    other_partition = explode(sequence(lit(0), partition_limit - 1)).alias("other")
    replicated = members.select(
        *keys, "id", "copies", "payload", partition_id.alias("part"), other_partition
    )
    tile_keys = {"low": least("part", "other"), "high": greatest("part", "other")}
    return map_groups(
        replicated.withColumns(tile_keys).drop("other"),
        [*keys, *tile_keys],
        partial(_summarize_tiles, linked),
        "id bigint, root bigint, links bigint",
        order=["part"],
    )


def _summarize_tiles(linked: Comparison, rows: pa.Table, bounds: np.ndarray) -> Columns:
    ids, item_indices = np.unique(rows["id"].to_numpy(), return_inverse=True)
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left, right in _iter_linked_pairs(linked, rows, bounds):
        np.add.at(link_counts, item_indices[left], copies[right])
        np.add.at(link_counts, item_indices[right], copies[left])
        roots = _union_components(roots, item_indices[left], item_indices[right])
    has_links = link_counts > 0
    return {
        "id": ids[has_links],
        "root": ids[roots[has_links]],
        "links": link_counts[has_links],
    }


def _iter_linked_pairs(
    linked: Comparison, rows: pa.Table, bounds: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of linked pairs in batches of bounded size."""
    payloads, parts, low_parts, high_parts = (
        rows[c].to_pylist() for c in ("payload", "part", "low", "high")
    )
    pending, n_pending = [], 0
    for start, end in pairwise(bounds.tolist()):
        split = start + parts[start:end].count(low_parts[start])
        left_payloads = payloads[start:split]
        if low_parts[start] == high_parts[start]:
            left, right = linked(left_payloads, left_payloads).nonzero()
            pending.append(np.array([left, right])[:, left < right] + start)
        elif start < split < end:
            left, right = linked(left_payloads, payloads[split:end]).nonzero()
            pending.append(np.array([left + start, right + split]))
        else:
            continue
        n_pending += len(left)
        if n_pending >= _MAX_PENDING_PAIRS:
            yield np.hstack(pending)
            pending, n_pending = [], 0
    if pending:
        yield np.hstack(pending)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a flat union-find forest and compress paths to each set's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
