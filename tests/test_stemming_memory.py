"""Test that the stemmer's memory usage stays bounded regardless of Spark's Arrow batch size."""

import numpy as np
import pyarrow as pa

from plotseek.functions.stemming import _stem_batches


def test_large_batch_is_stemmed_with_bounded_memory():
    words = pa.array(["running", "whales"]).take(np.arange(3_000_000) % 2)
    batch = pa.ListArray.from_arrays(np.arange(0, len(words) + 1, 300), words)
    baseline_bytes = pa.total_allocated_bytes()
    row_count = 0
    for stems in _stem_batches(iter([batch])):
        assert pa.total_allocated_bytes() - baseline_bytes < batch.nbytes / 4
        assert stems[-1].as_py() == ["run", "whale"] * 150
        row_count += len(stems)
    assert row_count == len(batch)


def test_row_order_is_preserved_with_empty_texts_and_batches():
    batch = pa.array([["ties"], [], ["cries", "gaps"], []])
    stemmed_chunks = _stem_batches(iter([batch[:0], batch[1:], batch[3:]]))
    assert [stems for chunk in stemmed_chunks for stems in chunk.to_pylist()] == [
        [],
        ["cri", "gap"],
        [],
        [],
    ]
