"""Remove passages duplicated from earlier documents, using relative Lempel-Ziv parsing.

Each window of ``min_words`` words has an *anchor* (a minimizer): the minimum hash of its shorter
word n-grams, so identical windows have identical anchors. Consecutive windows with the same anchor
form a *block*. All blocks in the corpus are indexed by anchor, so the reference blocks that can
share a window with a given block are exactly those in the same bucket.

Each block is greedily factorized against all blocks from earlier documents in its bucket. Long
factors are duplicate spans. A greedy parse may split a repeated window, so windows that cross a
factor boundary are checked as well.

Two steps bound the bucket size, however common a passage is. First, a block that occurs in full in
an earlier document is a single factor and is removed from the bucket. Second, a bucket that is
still oversized is reindexed with whole windows as anchors, so the first step resolves every block.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    struct,
)

from plotseek.llm.arrays import Words, find_run_offsets, expand_runs
from plotseek.llm.frames import (
    Columns,
    join_results,
    total_span_length,
    document_key,
    filter_duplicate_keys,
    map_groups,
    map_texts,
    merge_spans,
    with_struct_fields,
)
from plotseek.operators.scaling import broadcast_if_small, salted_join, union_all
from plotseek.workspace import materialize, materialize_observed, materialize_result

_KEY_COLUMNS = ["doc_id", "version"]
_SPAN_COLUMNS = [*_KEY_COLUMNS, "start", "end"]
_BLOCKS_SCHEMA = (
    "blocks array<struct<start: int, end: int, anchor: bigint, content: bigint>>"
)
_MAX_BLOCK_WINDOWS = 128


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_bucket_blocks: int = 256
) -> DataFrame:
    """Remove each run of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are separated by ASCII whitespace. Matches are based on the input text, and repeats
    within a single document are kept. Replaces ``text``, preserving the spacing of the remaining
    words, and adds ``removed_spans`` (zero-based word ranges, end exclusive), ``n_removed`` and
    ``n_words`` (counted before removal). ``max_bucket_blocks`` limits the work per task and does
    not affect the results.

    Null texts stay null and, like empty texts, have no words. Long texts are not truncated. Rows
    with the same id are not deduplicated against each other, and rows with a null id are neither
    modified nor used as references. Empty input produces empty output.
    """
    spans = materialize_result(
        lambda: _find_duplicate_spans(docs, min_words, max_bucket_blocks)
    )
    with_spans = join_results(docs, broadcast_if_small(spans), **document_key())
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    text = col("text")
    removed_spans = col("removed_spans")
    cleaned = map_texts(
        _remove_spans, "text binary, n_words bigint", text, removed_spans, text.isNull()
    )
    output_columns = {
        "text": text.cast("string"),
        "n_removed": total_span_length(removed_spans),
    }
    return with_struct_fields(with_spans, cleaned).withColumns(output_columns)


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, max_bucket_blocks: int
) -> DataFrame:
    texts = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .dropna()
        .withColumns(document_key())
    )
    blocks = _build_block_index(
        texts.withColumn("start", lit(0)), min_words, max(1, min_words // 3)
    )
    originals = blocks.filter(~col("repeated")).select(*_SPAN_COLUMNS, "anchor")
    is_oversized = col("size") > max_bucket_blocks
    passages, metrics = materialize_observed(
        _with_text(filter_duplicate_keys(originals, ["anchor"], "doc_id"), texts),
        crowded=count_if(is_oversized),
    )
    factors = map_groups(
        passages.filter(~is_oversized),
        ["anchor"],
        partial(_factorize_buckets, min_words),
        "doc_id bigint, version int, start int, end int",
        order=["doc_id"],
    )
    span_dfs = [blocks.filter("repeated").select(_SPAN_COLUMNS), factors]
    if metrics["crowded"]:
        windows = _build_block_index(
            passages.filter(is_oversized), min_words, min_words
        )
        span_dfs.append(windows.filter("repeated").select(_SPAN_COLUMNS))
    spans = collect_set(struct("start", "end")).alias("removed_spans")
    spans_by_doc = union_all(span_dfs).groupBy(_KEY_COLUMNS).agg(spans)
    return spans_by_doc.withColumn("removed_spans", merge_spans(col("removed_spans")))


def _build_block_index(
    passages: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return blocks in shared buckets, flagged ``repeated`` if found whole in an earlier doc."""
    split_result = map_texts(
        partial(_split_into_blocks, min_words, anchor_words),
        _BLOCKS_SCHEMA,
        col("text"),
    )
    blocks = passages.select(
        *_KEY_COLUMNS, col("start").alias("offset"), inline(split_result["blocks"])
    )
    absolute_bounds = {name: col(name) + col("offset") for name in ("start", "end")}
    indexed = materialize(blocks.withColumns(absolute_bounds).drop("offset"))
    candidates = materialize(
        filter_duplicate_keys(indexed, ["anchor"], "doc_id").drop("size")
    )
    # If the anchor is a whole window, a block of any length contains only that one distinct window.
    dedup_keys = ["anchor"] if anchor_words == min_words else ["anchor", "content"]
    first_occurrences = materialize(
        candidates.groupBy(dedup_keys).agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    joined = salted_join(
        candidates, first_occurrences, dedup_keys, "doc_id", counted_in="copies"
    )
    is_repeated = (col("doc_id") > col("first_id")).alias("repeated")
    return materialize(joined.select(*_SPAN_COLUMNS, "anchor", is_repeated))


def _split_into_blocks(
    min_words: int, anchor_words: int, texts: list[bytes]
) -> Columns:
    words = Words(texts)
    doc_indices, positions = expand_runs(np.maximum(words.counts - min_words + 1, 0))
    window_starts = words.bounds[doc_indices] + positions
    ngram_hashes = words.sequence_hashes(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    anchors = ngram_hashes[
        _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[window_starts]
    ]
    _, position_in_run = expand_runs(np.diff(find_run_offsets(doc_indices, anchors)))
    block_starts = np.flatnonzero(position_in_run % _MAX_BLOCK_WINDOWS == 0)
    lengths = np.diff(block_starts, append=len(window_starts)) + min_words - 1
    fields = {
        "start": positions[block_starts],
        "end": positions[block_starts] + lengths,
        "anchor": anchors[block_starts].view(np.int64),
        "content": words.sequence_hashes(window_starts[block_starts], lengths).view(
            np.int64
        ),
    }
    bounds = np.searchsorted(doc_indices[block_starts], np.arange(len(texts) + 1))
    return {
        "blocks": pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        )
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _with_text(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each block's text, tokenizing each document only once for all its blocks."""
    block = struct("start", "end", "anchor", "size")
    blocks_by_doc = materialize(
        blocks.groupBy(_KEY_COLUMNS).agg(collect_set(block).alias("blocks"))
    )
    excerpts = map_texts(
        _extract_excerpts, "text array<binary>", col("text"), col("blocks")
    )
    with_excerpts = with_struct_fields(
        texts.join(broadcast_if_small(blocks_by_doc), _KEY_COLUMNS), excerpts
    )
    exploded = with_excerpts.select(*_KEY_COLUMNS, inline(arrays_zip("blocks", "text")))
    return exploded.select(*_KEY_COLUMNS, "blocks.*", "text")


def _extract_excerpts(texts: list[bytes], spans: list[list[dict]]) -> Columns:
    excerpts = [
        [b" ".join(words[span["start"] : span["end"]]) for span in doc_spans]
        for words, doc_spans in zip(map(bytes.split, texts), spans)
    ]
    return {"text": excerpts}


def _factorize_buckets(min_words: int, blocks: pa.Table, bounds: np.ndarray) -> Columns:
    """Factorize blocks against earlier ones in their bucket, encoding each word as a character."""
    doc_ids = blocks["doc_id"].to_pylist()
    texts = blocks["text"].to_pylist()
    matches = []
    for bucket_start, bucket_end in pairwise(bounds):
        word_to_char = defaultdict(map(chr, count(1)).__next__)
        reference = ""
        for _, rows in groupby(range(bucket_start, bucket_end), doc_ids.__getitem__):
            encoded = {
                row: "".join(map(word_to_char.__getitem__, texts[row].split()))
                for row in rows
            }
            for row, block in encoded.items():
                matches += [
                    (row, *span)
                    for span in find_matching_spans(block, reference, min_words)
                ]
            reference = "\0".join([reference, *encoded.values()])
    rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    offsets = blocks["start"].to_numpy()[rows]
    keys = {name: blocks[name].to_numpy()[rows] for name in _KEY_COLUMNS}
    return keys | {"start": offsets + starts, "end": offsets + ends}


def find_matching_spans(
    target: str, reference: str, min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering every ``min_length`` substring of ``target`` found in ``reference``."""
    last_window = len(target) - min_length
    start = 0
    while reference and start <= last_window:
        suffix = target[start:]
        lengths = range(1, len(suffix) + 1)
        match_length = bisect_left(
            lengths, True, key=lambda length: suffix[:length] not in reference
        )
        end = start + max(match_length, 1)
        if match_length >= min_length:
            yield start, end
        for window_start in range(
            max(start, end - min_length) + 1, min(end, last_window + 1)
        ):
            if target[window_start : window_start + min_length] in reference:
                yield window_start, window_start + min_length
        start = end


def _remove_spans(
    texts: list[bytes], spans: list[list[dict]], missing: list[bool]
) -> Columns:
    """Remove each span, from the first byte of its first word to the last byte of its last word."""
    words = Words(texts)
    cleaned_texts, text_start = [], 1
    for text, doc_spans, word_offset, is_null in zip(
        texts, spans, words.bounds, missing
    ):
        boundaries = [text_start]
        for span in doc_spans:
            boundaries += [
                words.starts[word_offset + span["start"]],
                words.ends[word_offset + span["end"] - 1],
            ]
        boundaries.append(text_start + len(text))
        segments = [
            words.data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        cleaned_texts.append(None if is_null else b"".join(segments))
        text_start += len(text) + 1
    return {"text": cleaned_texts, "n_words": words.counts}
