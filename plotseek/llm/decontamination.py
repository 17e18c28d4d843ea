"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

Texts are normalized to their words, with A-Z lowercased and one space around each word. Every
sliding window of a benchmark item then becomes a byte pattern. The search tables are shipped to the
executors, so documents are searched without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)

from plotseek.llm.arrays import (
    Words,
    lengths_to_offsets,
    mix,
    read_bytes,
    find_run_offsets,
    expand_runs,
)
from plotseek.llm.frames import (
    SPANS,
    Columns,
    join_results,
    total_span_length,
    document_key,
    map_texts,
    merge_spans,
    with_struct_fields,
)
from plotseek.operators.scaling import union_all
from plotseek.workspace import materialize

# ASCII punctuation, whitespace and control characters delimit words; all other bytes are word bytes.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()
# Patterns are grouped by length so that one short pattern does not limit the shifts for all of them.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_SHIFT = 255
_CURSOR_BYTES = 512
_ARRAY_COLUMN_TYPES = {"hit_spans": SPANS, "item_ids": "array<string>"}
_HITS_SCHEMA = f"n_words bigint, hit_spans {SPANS}, item_ids array<string>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    max_benchmark_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the words in ``docs.text`` that match a window of ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. Adds
    ``n_words``; ``hit_spans``, the zero-based, end-exclusive ranges of matched words; ``n_hit``;
    ``item_ids``, the matched item ids as sorted strings; and ``contaminated``, whether at least one
    word in every ``words_per_hit`` is matched. A benchmark larger than ``max_benchmark_bytes`` is
    split into shards of about that size, with one pass over the documents per shard.

    Null and empty texts have no words, in both documents and items. Long texts are not truncated.
    Each document row is evaluated independently, so ids may be duplicated or null. Item ids are
    deduplicated; an item with a null id still matches but is not listed. An empty benchmark matches
    nothing, and empty ``docs`` returns no rows.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.filter(col("text").isNotNull()).distinct()
    benchmark_bytes = items.agg(F.sum(length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(benchmark_bytes / max_benchmark_bytes)

    def search_shard(texts: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        index = _WindowIndex(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].to_pylist(),
            window_words,
        )
        hits = map_texts(
            index.add_hits, _HITS_SCHEMA, *map(col, ["text", *_ARRAY_COLUMN_TYPES])
        )
        return with_struct_fields(texts, hits)

    empty_arrays = {
        name: array().cast(data_type) for name, data_type in _ARRAY_COLUMN_TYPES.items()
    }
    annotated = docs.withColumns(empty_arrays)
    if n_shards > 1:
        texts = docs.select("doc_id", "text").withColumns(document_key() | empty_arrays)
        shard_results = (
            search_shard(texts, shard).drop("text") for shard in range(1, n_shards)
        )
        hits = union_all(
            [materialize(df.filter(size("hit_spans") > 0)) for df in shard_results]
        )
        aggregations = [
            flatten(collect_set(name)).alias(name) for name in _ARRAY_COLUMN_TYPES
        ]
        annotated = join_results(
            docs, hits.groupBy(*document_key()).agg(*aggregations), **document_key()
        )
        annotated = annotated.withColumns(
            {name: coalesce(name, empty_arrays[name]) for name in _ARRAY_COLUMN_TYPES}
        )
    n_hit = col("n_hit")
    return (
        search_shard(annotated, 0)
        .withColumn("hit_spans", merge_spans(col("hit_spans")))
        .withColumn("n_hit", total_span_length(col("hit_spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= col("n_words"))
        )
    )


def _normalize_words(texts: Sequence[bytes]) -> Words:
    return Words(
        [
            b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""])
            for text in texts
        ]
    )


class _WindowIndex:
    """An index of the distinct windows in benchmark items, each with its surrounding spaces.

    Windows are deduplicated by 64-bit hash, so an instruction prefix shared by thousands of items
    is compared only once per occurrence.
    """

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ):
        words = _normalize_words(texts)
        sizes = np.minimum(words.counts, window_words)
        item_indices, positions = expand_runs(
            np.where(sizes > 0, words.counts - sizes + 1, 0)
        )
        first_words = words.bounds[item_indices] + positions
        sizes = sizes[item_indices]
        windows = np.unique_all(words.sequence_hashes(first_words, sizes))
        posting_windows, posting_items = np.unique(
            [windows.inverse_indices, item_indices], axis=1
        )
        self.holder_ids = np.array(item_ids, object)[posting_items]
        self.holder_bounds = lengths_to_offsets(np.bincount(posting_windows))

        first_words = first_words[windows.indices]
        self.sizes = sizes[windows.indices]
        starts = words.starts[first_words] - 1
        ends = words.ends[first_words + self.sizes - 1] + 1
        length_classes = np.digitize(ends - starts, _LENGTH_CLASSES)
        groups = [
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        ]
        self.searches = [
            (indices, WuManber(words.data, starts[indices], ends[indices]))
            for indices in groups
        ]

    def add_hits(
        self, texts: list[bytes], spans: list[list], item_ids: list[list]
    ) -> Columns:
        """Add the matches from this index to each text's existing hit spans and item ids."""
        words = _normalize_words(texts)
        offsets, windows = np.fromiter(self._occurrences(words.data), (np.int64, 2)).T
        first_words = words.starts.searchsorted(offsets)
        for text_index, start, end in _find_covered_spans(
            words, first_words, self.sizes[windows]
        ):
            spans[text_index].append({"start": start, "end": end})
        matched_ids = [set(ids) for ids in item_ids]
        for text_index, window in set(
            zip(words.texts_of(first_words).tolist(), windows.tolist())
        ):
            start, end = self.holder_bounds[window : window + 2]
            matched_ids[text_index].update(self.holder_ids[start:end])
        sorted_ids = [sorted(ids - {None}) for ids in matched_ids]
        return {"n_words": words.counts, "hit_spans": spans, "item_ids": sorted_ids}

    def _occurrences(self, data: bytes) -> Iterator[tuple[int, int]]:
        for windows, matcher in self.searches:
            for offset, pattern in matcher.occurrences(data):
                yield offset, windows[pattern]


def _find_covered_spans(
    words: Words, first_words: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple]:
    """Yield merged (text index, start, end) spans for matches of ``sizes`` words at ``first_words``."""
    match_indices, offsets = expand_runs(sizes)
    covered = np.unique(first_words[match_indices] + offsets)
    text_indices = words.texts_of(covered)
    positions = covered - words.bounds[text_indices]
    for start, end in pairwise(
        find_run_offsets(text_indices, covered - np.arange(len(covered)))
    ):
        yield text_indices[start], positions[start], positions[end - 1] + 1


class WuManber:
    """A Wu-Manber matcher for the patterns ``source[starts[i]:ends[i]]``.

    The tables index each pattern's first ``width`` bytes, limited by the shortest pattern. The shift
    table maps a block of bytes to the minimum distance from that block to the end of such a prefix.
    """

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self.source = source
        self.starts = starts
        self.ends = ends
        self.width = min(int((ends - starts).min()), _MAX_SHIFT)
        self.block = min(8, (self.width + 1) // 2)
        self.last_block = self.width - self.block
        self.bits = min(24, (8 * self.width * len(starts)).bit_length())
        self.shifts = np.full(2**self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(source, starts + offset)] = self.last_block - offset
        keys = self._bucket_keys(source, starts)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def occurrences(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Yield (offset, pattern index) for every match in ``data``, excluding its last 8 bytes."""
        offsets = self.stops(data)
        keys = self._bucket_keys(data, offsets)
        bucket_starts, bucket_ends = (
            self.bucket_keys.searchsorted(keys, side) for side in ("left", "right")
        )
        is_nonempty = bucket_starts < bucket_ends
        for offset, start, end in zip(
            offsets[is_nonempty], bucket_starts[is_nonempty], bucket_ends[is_nonempty]
        ):
            for pattern in self.by_bucket[start:end]:
                if data.startswith(
                    self.source[self.starts[pattern] : self.ends[pattern]], offset
                ):
                    yield offset, pattern

    def stops(self, data: bytes) -> np.ndarray:
        """Return candidate match offsets (zero shift), scanning with many cursors at once."""
        end = len(data) - 7 - self.width
        cursors = np.arange(0, end, _CURSOR_BYTES)
        limits = np.minimum(cursors + _CURSOR_BYTES, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(data, cursors + self.last_block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        return mix(read_bytes(data, offsets, self.block)) >> (64 - self.bits)

    def _bucket_keys(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Pack the hashes of each prefix's last block (its bucket) and first block into one key."""
        return self._slots(data, offsets + self.last_block) << 32 | self._slots(
            data, offsets
        )
