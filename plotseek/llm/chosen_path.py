"""Find near-duplicate documents with a Chosen Path Jaccard similarity join on word shingles.

Implements Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each
shingle set is embedded as 128 MinHash tokens. All sets in a run start in one bucket. A bucket
samples ``1 / threshold`` token positions on average and splits on those tokens, so a pair at the
threshold shares one child bucket in expectation. Small buckets are compared by brute force, as are
large ones whose members are too similar for splitting to help. Runs are added until a pair at the
threshold is found with the target probability at the maximum depth reached.

Brute force has two steps. Signatures select candidate pairs, which are grouped into connected
components; then the shingles within each group are compared exactly. This avoids shuffling texts
into the buckets and counts every link once.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    unhex,
    xxhash64,
)

from plotseek.llm.arrays import Words, lengths_to_offsets, mix, expand_runs
from plotseek.llm.frames import (
    Columns,
    join_results,
    filter_duplicate_keys,
    map_groups,
    map_texts,
    unique_column_name,
    with_struct_fields,
)
from plotseek.llm.links import (
    Copies,
    compare_groups,
    compare_small_groups,
    connected_components,
    group_members,
)
from plotseek.operators.scaling import Lookup, broadcast_if_small, union_all
from plotseek.workspace import materialize, materialize_observed, materialize_result

_SIGNATURE_LENGTH = 128
_MULTIPLIERS = (
    mix(np.arange(1, _SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Tree levels to descend before the first bucket size check, and between later checks.
_FIRST_LEVELS, _LATER_LEVELS = 3, 6
# The initial number of runs is sized for this depth, which few corpora exceed.
_EXPECTED_DEPTH = 21
_SIGNATURE_MISS_RATE = 1e-6
_DENSITY_PROBES = 48
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity and search settings for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold`` that stays in
    oversized buckets at every level; other pairs are almost always found. ``bucket_size`` is the
    maximum number of sets compared without further splitting.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_size: int = 512

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall <= 0.9999):
            raise ValueError(
                "Choose a threshold from 0.3 to 1 and a recall of at most 0.9999."
            )

    def agreement_odds(self) -> list[float]:
        """Return the probabilities that a pair at the threshold matches on 0, 1, 2, ... tokens."""
        p = self.threshold
        counts = range(_SIGNATURE_LENGTH + 1)
        return [
            math.comb(_SIGNATURE_LENGTH, n) * p**n * (1 - p) ** (_SIGNATURE_LENGTH - n)
            for n in counts
        ]

    def min_agreement(self) -> int:
        """Return the matching-token cutoff that almost every pair at the threshold meets."""
        return sum(
            cdf <= _SIGNATURE_MISS_RATE for cdf in accumulate(self.agreement_odds())
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall for paths up to ``depth``."""
        cutoff = self.min_agreement()
        pmf = self.agreement_odds()[cutoff:]
        similarity = np.arange(cutoff, _SIGNATURE_LENGTH + 1) / _SIGNATURE_LENGTH
        extra_child_prob, n_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(similarity))
        for _ in range(depth):
            child_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = child_miss_prob**n_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return next(
            n_runs
            for n_runs in count(1)
            if np.dot(pmf, 1 - miss_prob**n_runs) >= self.recall
        )


def link_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their shingles (word n-grams, tokenized on
    ASCII whitespace) reaches the threshold; there are no false positives. ``n_links`` counts a
    document's matches, including exact duplicates. ``class_id`` is the smallest id in its connected
    component, or its own id if it has no links.

    A text shorter than a shingle forms one shingle, and long texts are not truncated. Null and
    empty texts have no links. Rows with the same id are one document, represented by the text with
    the smallest MD5. A row with a null id has no links and a null class. Empty input returns no rows.
    """
    classes = materialize_result(lambda: _find_duplicate_classes(docs, config))
    singleton_defaults = {
        "class_id": coalesce("class_id", col("doc_id").cast("bigint")),
        "n_links": coalesce("n_links", lit(0)),
    }
    return join_results(docs, classes, id=col("doc_id")).withColumns(singleton_defaults)


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``link_near_duplicates`` class, keeping the smallest id.

    All rows with a null id are kept. The output has the same schema as ``docs``.
    """
    classes = materialize_result(lambda: _find_duplicate_classes(docs, config))
    ids_to_drop = classes.filter(col("id") != col("class_id")).select(
        col("id").alias("doc_id")
    )
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(
        materialize(id_counts.filter(col("count") > 1).drop("count"))
    )
    canonical_docs = docs.join(broadcast_if_small(ids_to_drop), "doc_id", "anti")
    deduplicated = _deduplicate_by_id(
        canonical_docs.join(duplicate_ids, "doc_id", "semi")
    )
    return (
        canonical_docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .to(docs.schema)
    )


def _content_hash() -> Column:
    return unhex(md5("text"))


def _has_words() -> Column:
    return col("text").rlike(r"[^\x20\x09-\x0D]")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        _has_words().desc_nulls_last(), _content_hash()
    )
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _find_duplicate_classes(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    shingle_sets = _ShingleSets(
        config.shingle_words, config.threshold, config.min_agreement()
    )
    texts = (
        docs.select(col("doc_id").cast("bigint"), "text").dropna().filter(_has_words())
    )
    with_signatures = with_struct_fields(
        texts, map_texts(shingle_sets.sign, "signature binary", col("text"))
    )
    copies = Copies.collapse(
        with_signatures.select(
            col("doc_id").alias("id"), _content_hash().alias("content"), "signature"
        )
    )
    signatures = copies.representatives.select(
        "id", "copies", col("signature").alias("payload")
    )

    edges, n_runs, max_depth = [], 0, _EXPECTED_DEPTH
    while n_runs < (n_required := config.runs_for(max_depth)):
        new_edges, depth = _find_candidate_pairs(
            signatures, range(n_runs, n_required), shingle_sets, config.bucket_size
        )
        edges.append(new_edges)
        n_runs = n_required
        max_depth = max(max_depth, depth)
    groups = group_members(connected_components(union_all(edges)))

    candidate_ids = broadcast_if_small(groups.select(col("id").alias("doc_id")))
    payloads = _deduplicate_by_id(texts.join(candidate_ids, "doc_id", "semi")).select(
        col("doc_id").alias("id"), col("text").cast("binary").alias("payload")
    )
    candidates = payloads.join(signatures.drop("payload"), "id")
    verified_links = compare_groups(
        groups, candidates, shingle_sets, config.bucket_size
    )
    return copies.expand(connected_components(verified_links), verified_links)


def _find_candidate_pairs(
    signatures: DataFrame, runs: range, shingle_sets: "_ShingleSets", bucket_size: int
) -> tuple[DataFrame, int]:
    """Execute ``runs`` together. Return edges (id, root) spanning the candidates, and the depth."""
    is_large = col("size") > bucket_size
    root_paths = sequence(lit(runs.start + 1), lit(runs.stop))
    frontier = signatures.withColumn("paths", root_paths)
    levels = _FIRST_LEVELS
    depth = 0
    small_buckets, edges = [], []
    while True:
        arguments = col("payload"), col("paths"), lit(levels)
        child_paths = map_texts(
            shingle_sets.descend, "paths array<bigint>", *arguments
        )["paths"]
        paths = materialize(frontier.select("id", explode(child_paths).alias("path")))
        bucketed, metrics = materialize_observed(
            filter_duplicate_keys(paths, ["path"], "id"), large=count_if(is_large)
        )
        small_buckets.append(bucketed.filter(~is_large))
        depth += levels
        if not metrics["large"]:
            break
        large_buckets = _with_dense_roots(
            bucketed.filter(is_large), signatures, shingle_sets
        )
        edges.append(large_buckets.filter(col("root").isNotNull()).select("id", "root"))
        to_split = large_buckets.filter(col("root").isNull()).groupBy("id")
        frontier = to_split.agg(collect_list("path").alias("paths")).join(
            signatures, "id"
        )
        levels = _LATER_LEVELS
    members = union_all(small_buckets).join(signatures, "id")
    edges.append(
        compare_small_groups(members, ["path"], shingle_sets.plausible).drop("links")
    )
    return union_all(edges), depth


def _with_dense_roots(
    large_buckets: DataFrame, signatures: DataFrame, shingle_sets: "_ShingleSets"
) -> DataFrame:
    """Assign one ``root`` to all members of a dense bucket so they are compared as one group.

    Density is estimated from a sample, which only affects the choice between brute force and
    splitting. The root is the smallest id, so that no member ends up with a large part of the
    bucket as lower-id neighbours.
    """
    is_sampled = pmod(xxhash64("id", "path"), col("size")) < _DENSITY_PROBES
    samples = large_buckets.filter(is_sampled).join(signatures, "id")
    dense_paths = map_groups(
        samples, ["path"], shingle_sets.dense_buckets, "path bigint"
    )
    roots = (
        large_buckets.groupBy("path")
        .agg(F.min("id").alias("root"))
        .join(dense_paths, "path", "semi")
    )
    return Lookup.measured(roots).join_to(large_buckets, ["path"], "id", "left")


def _decode_signatures(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, _SIGNATURE_LENGTH)


def _count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    chunk_size = max(1, _MATRIX_CELLS // right.size)
    chunks = [
        left[start : start + chunk_size, None]
        for start in range(0, len(left), chunk_size)
    ]
    return np.concatenate([(chunk == right).sum(2, dtype=np.uint8) for chunk in chunks])


@dataclass(frozen=True)
class _ShingleSets:
    """Shingling, MinHash and comparison kernels that run on the executors."""

    shingle_words: int
    threshold: float
    min_agreement: int

    def shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated shingle hashes and the count per text. Texts must contain words."""
        words = Words(texts)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - lengths + 1
        text_indices, positions = expand_runs(counts)
        return (
            words.sequence_hashes(
                words.bounds[text_indices] + positions, lengths[text_indices]
            ),
            counts,
        )

    def sign(self, texts: list[bytes]) -> Columns:
        """Compute each text's MinHash signature, keeping 16 bits per permutation."""
        shingles, counts = self.shingles(texts)
        hashes32 = shingles.astype(np.uint32) | 1
        offsets = lengths_to_offsets(counts)[:-1]
        min_hashes = [
            np.minimum.reduceat(hashes32 * multiplier, offsets)
            for multiplier in _MULTIPLIERS
        ]
        tokens = mix(np.stack(min_hashes, axis=1).astype(np.uint64)).astype("<u2")
        return {"signature": [row.tobytes() for row in tokens]}

    def descend(
        self, signatures: list[bytes], paths: list[list], levels: list[int]
    ) -> Columns:
        """Extend paths with sampled tokens. The positions depend only on the path, not the set."""
        tokens = _decode_signatures(signatures)
        row_indices, _ = expand_runs(np.array([len(row_paths) for row_paths in paths]))
        nodes = np.concatenate(paths).view(np.uint64)
        for _ in range(levels[0]):
            nodes = mix(nodes)
            parents, child_indices = expand_runs(
                (1 / self.threshold + nodes / 2.0**64).astype(np.int64)
            )
            row_indices = row_indices[parents]
            child_hashes = mix(nodes[parents] + child_indices.astype(np.uint64))
            nodes = child_hashes + tokens[row_indices, child_hashes % _SIGNATURE_LENGTH]
        offsets = np.searchsorted(row_indices, np.arange(len(signatures) + 1))
        return {"paths": pa.ListArray.from_arrays(offsets, nodes.view(np.int64))}

    def dense_buckets(self, samples: pa.Table, offsets: np.ndarray) -> Columns:
        """Return the buckets whose sampled pairs average at least ``min_agreement`` matches."""
        tokens = _decode_signatures(samples["payload"].to_pylist())
        dense_starts = []
        for start, end in pairwise(offsets):
            match_counts = _count_signature_matches(
                tokens[start:end], tokens[start:end]
            )
            pair_matches = match_counts[np.triu_indices(end - start, 1)]
            if len(pair_matches) and pair_matches.mean() >= self.min_agreement:
                dense_starts.append(start)
        return {"path": samples["path"].to_numpy()[dense_starts]}

    def plausible(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a mask of candidate pairs, whose signatures suggest they may reach the threshold."""
        return (
            _count_signature_matches(
                _decode_signatures(left), _decode_signatures(right)
            )
            >= self.min_agreement
        )

    def centre(self, texts: list[bytes]) -> bytes:
        """Return the serialized shingles that occur in more than half of ``texts``."""
        sets = [np.unique(self.shingles([text])[0]) for text in texts]
        shingles, doc_frequencies = np.unique(np.concatenate(sets), return_counts=True)
        return shingles[2 * doc_frequencies > len(texts)].tobytes()

    def in_core(self, text: bytes, centre: bytes) -> bool:
        """Check whether ``text`` is close enough to ``centre`` that any two such texts are linked.

        This holds even in the worst case, where their missing and extra shingles are disjoint.
        """
        text_shingles = np.unique(self.shingles([text])[0])
        centre_shingles = np.frombuffer(centre, np.uint64)
        n_shared = len(
            np.intersect1d(text_shingles, centre_shingles, assume_unique=True)
        )
        n_missing = len(centre_shingles) - n_shared
        n_extra = len(text_shingles) - n_shared
        return len(centre_shingles) - 2 * n_missing > self.threshold * (
            len(centre_shingles) + 2 * n_extra
        )

    def linked(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return a mask of pairs that reach the Jaccard threshold, via incidence matrix products."""
        texts = left if left is right else left + right
        shingles, counts = self.shingles(texts)
        _, columns = np.unique(shingles, return_inverse=True)
        cells = np.sort(columns * len(texts) + np.repeat(np.arange(len(texts)), counts))
        columns, rows = np.divmod(cells[np.diff(cells, prepend=-1) > 0], len(texts))
        sizes = np.bincount(rows)
        is_shared = np.bincount(columns) > 1
        cell_mask = is_shared[columns]
        rows = rows[cell_mask]
        columns = (np.cumsum(is_shared) - 1)[columns[cell_mask]]
        intersection = np.zeros((len(left), len(right)))
        n_shared = int(is_shared.sum())
        chunk_size = _MATRIX_CELLS // len(texts)
        for start in range(0, n_shared, chunk_size):
            chunk = slice(*columns.searchsorted([start, start + chunk_size]))
            incidence = np.zeros(
                (len(texts), min(chunk_size, n_shared - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersection += incidence[: len(left)] @ incidence[-len(right) :].T
        return (
            intersection
            / (sizes[: len(left), None] + sizes[-len(right) :] - intersection)
            >= self.threshold
        )
