"""Find near-duplicate embeddings with locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and decodes each
block to its nearest E8 point; together these points identify a cell. The vector is also assigned
to the closest neighbouring cells (multi-probe LSH). Vectors that collide in a cell are candidate
pairs, which are verified by cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    md5,
    unhex,
    xxhash64,
)
from pyspark.sql.types import FloatType

from plotseek.llm.frames import Columns, join_results, filter_duplicate_keys, map_texts
from plotseek.llm.links import (
    Copies,
    compare_groups,
    compare_within_groups,
    connected_components,
    group_members,
)
from plotseek.operators.scaling import with_column_no_pushdown
from plotseek.workspace import materialize, materialize_result

# Standard deviation of the per-coordinate difference between a projected pair at the threshold,
# in lattice units.
_PAIR_DEVIATION = 0.1
_EXPECTED_RANDOM_COLLISIONS = 0.25
_MAX_BLOCKS = 8
_TRIAL_PAIRS = 4000


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    probes: int = 4,
    tile_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``vectors`` (vec_id, embedding).

    Two vectors are linked if they have the same value in the optional ``within`` column and their
    double-precision cosine similarity is at least ``threshold``; there are no false positives.
    ``component_id`` is the smallest id in the vector's connected component, and ``kept`` is true
    for the vector with that id.

    Cells get finer as the input grows. The number of hash tables is chosen to find a pair at the
    threshold with probability ``recall``, with each table probing ``probes`` neighbouring cells.
    All links within a component are then counted exactly. Large cells and components are compared
    in tiles of about ``tile_vectors`` per side, and identical vectors are compared only once.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null ``within`` value. Vectors of different dimensions are never linked. Rows sharing an id
    are treated as one vector, represented by one valid row. A row with a null id has no links and
    a null component, and is kept. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
    cosine = _Cosine("<f4" if is_float32 else "<f8", threshold)

    def find_components() -> DataFrame:
        copies = Copies.collapse(
            _usable(vectors, col(within) if within else lit(0), cosine)
        )
        hash_tables = _Tables.plan(cosine, copies.distinct_count, recall, probes, seed)
        cells = map_texts(hash_tables.cells, "cells array<bigint>", col("payload"))[
            "cells"
        ]
        cell_entries = copies.representatives.select(
            "id", "scope", explode(cells).alias("cell")
        )
        payloads = copies.representatives.select("id", "copies", "payload")
        candidates = filter_duplicate_keys(
            materialize(cell_entries), ["scope", "cell"], "id"
        ).join(payloads, "id")
        edges = compare_within_groups(
            candidates, ["scope", "cell"], cosine, tile_vectors
        )
        components = connected_components(edges)
        comparisons = compare_groups(
            group_members(components), payloads, cosine, tile_vectors
        )
        return copies.expand(components, comparisons)

    results = materialize_result(find_components).withColumnRenamed(
        "class_id", "component_id"
    )
    output_columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", col("vec_id").cast("bigint")),
        "kept": coalesce(col("component_id") == col("vec_id"), lit(True)),
    }
    return join_results(vectors, results, id=col("vec_id")).withColumns(output_columns)


def _usable(vectors: DataFrame, label: Column, cosine: "_Cosine") -> DataFrame:
    """Return the valid vectors packed as bytes, with a ``scope`` key that linked vectors share."""
    rows = vectors.select(col("vec_id").cast("bigint"), label, "embedding")
    rows = rows.toDF("id", "label", "embedding").dropna()
    packed = with_column_no_pushdown(
        rows, "payload", arrow_udf(cosine.pack, "binary")("embedding")
    )
    scope = xxhash64("label", F.size("embedding")).alias("scope")
    content_hash = unhex(md5(concat("payload", scope.cast("string").cast("binary"))))
    return packed.dropna().select("id", content_hash.alias("content"), scope, "payload")


@dataclass(frozen=True)
class _Cosine:
    """Cosine similarity comparator for vectors packed as bytes of one floating-point dtype."""

    dtype: str
    threshold: float

    def pack(self, vectors: pa.Array) -> pa.Array:
        """Serialize each vector to bytes, or to null if it is empty, zero or non-finite."""
        rows = (
            row.astype(self.dtype) for row in vectors.to_numpy(zero_copy_only=False)
        )
        packed = [
            row.tobytes() if np.isfinite(row).all() and row.any() else None
            for row in rows
        ]
        return pa.array(packed, pa.binary())

    def directions(self, vectors: list[bytes]) -> np.ndarray:
        """L2-normalize vectors of equal dimension, rescaling first so squaring cannot overflow."""
        matrix = np.frombuffer(b"".join(vectors), self.dtype).reshape(len(vectors), -1)
        matrix = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))

    def centre(self, vectors: list[bytes]) -> bytes:
        """Return the centroid of the unit vectors, or the first vector if the centroid is zero."""
        centroid = self.directions(vectors).mean(axis=0).astype(self.dtype)
        return centroid.tobytes() if centroid.any() else vectors[0]

    def in_core(self, vector: bytes, centroid: bytes) -> bool:
        """Return whether the vector's angle to the centroid is under half the threshold angle."""
        unit_vector, unit_centroid = self.directions([vector, centroid])
        return bool(
            unit_vector @ unit_centroid > math.sqrt((1 + self.threshold) / 2) + 1e-12
        )

    def linked(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose cosine similarity meets the threshold."""
        unit_left = self.directions(left)
        return (
            unit_left @ (unit_left if left is right else self.directions(right)).T
            >= self.threshold
        )


def _shortest_vectors() -> np.ndarray:
    """Return the 240 roots of E8, the nonzero lattice points closest to the origin."""
    ints = np.indices([3] * 8).reshape(8, -1).T - 1.0
    half_ints = np.indices([2] * 8).reshape(8, -1).T - 0.5
    return np.vstack(
        [ints[(ints**2).sum(axis=1) == 2], half_ints[half_ints.sum(axis=1) % 2 == 0]]
    )


E8_NEIGHBOURS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize each point (last axis) to its nearest E8 point with Conway and Sloane's decoder."""

    def round_to_even_sum(coords: np.ndarray) -> np.ndarray:
        rounded = np.rint(coords)
        errors = coords - rounded
        is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
        is_odd = rounded.sum(axis=-1, keepdims=True) % 2
        return rounded + is_odd * is_max_error * np.where(errors < 0, -1, 1)

    ints = round_to_even_sum(points)
    half_ints = round_to_even_sum(points - 0.5) + 0.5
    sq_dist_diff = ((points - ints) ** 2 - (points - half_ints) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(sq_dist_diff > 0, half_ints, ints)


def _probed_cells(
    points: np.ndarray, probes: int, hash_coeffs: np.ndarray
) -> np.ndarray:
    """Return the hashes of each point's cell and its ``probes`` closest neighbouring cells.

    ``points`` has shape (rows, blocks, 8). A cell's hash is a random linear combination of its
    coordinates, so moving to a neighbour adds a constant offset.
    """
    centres = nearest_e8(points)
    base_hash = ((2 * centres).astype(np.int64) * hash_coeffs).sum(axis=(1, 2))
    hash_offsets = (hash_coeffs @ (2 * E8_NEIGHBOURS).astype(np.int64).T).ravel()
    probe_scores = ((points - centres).reshape(-1, 8) @ E8_NEIGHBOURS.T).reshape(
        len(points), -1
    )
    cells = [base_hash]
    for _ in range(probes):
        closest = probe_scores.argmax(axis=1)
        probe_scores[np.arange(len(points)), closest] = -np.inf
        cells.append(base_hash + hash_offsets[closest])
    return np.stack(cells, axis=1)


@dataclass(frozen=True)
class _Tables:
    """Parameters of the LSH tables. Each task regenerates the projections from the seed."""

    cosine: _Cosine
    scale: float
    blocks: int
    count: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls, cosine: _Cosine, n_rows: int, recall: float, probes: int, seed: int
    ) -> "_Tables":
        """Choose enough blocks to separate unrelated vectors and enough tables to meet ``recall``.

        A projected pair at the threshold differs by Gaussian noise regardless of the data, so its
        per-table collision probability is estimated on random points.
        """
        scale = _PAIR_DEVIATION / math.sqrt(2 - 2 * cosine.threshold)
        cells_per_block = max(2.0, (4 * math.pi * scale**2) ** 4)
        cells_needed = max(n_rows, 1) * (1 + probes) ** 2 / _EXPECTED_RANDOM_COLLISIONS
        n_blocks = min(_MAX_BLOCKS, math.ceil(math.log(cells_needed, cells_per_block)))
        rng = np.random.default_rng(seed)
        hash_coeffs = rng.integers(2**63, size=(n_blocks, 8))
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, n_blocks, 8))
        left_cells = _probed_cells(points, probes, hash_coeffs)
        right_cells = _probed_cells(
            rng.normal(points, _PAIR_DEVIATION), probes, hash_coeffs
        )
        collision_prob = (
            (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2)).mean()
        )
        n_tables = math.ceil(math.log(1 - recall, 1 - collision_prob))
        return cls(cosine, scale, n_blocks, n_tables, probes, seed)

    def cells(self, vectors: list[bytes]) -> Columns:
        """Return each vector's cell hashes across all tables."""
        cells = np.empty((len(vectors), self.count, 1 + self.probes), np.int64)
        sizes = np.array([len(vector) for vector in vectors])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            unit_vectors = self.cosine.directions([vectors[row] for row in rows])
            for table_id in range(self.count):
                rng = np.random.default_rng([self.seed, table_id])
                hash_coeffs = rng.integers(2**63, size=(self.blocks, 8))
                projection = rng.normal(
                    0, self.scale, (unit_vectors.shape[1], hash_coeffs.size)
                )
                points = unit_vectors @ projection + rng.uniform(0, 2, hash_coeffs.size)
                blocks = points.reshape(len(rows), self.blocks, 8)
                cells[rows, table_id] = (
                    _probed_cells(blocks, self.probes, hash_coeffs) + table_id
                )
        return {"cells": list(cells.reshape(len(vectors), -1))}
