"""Serialize vector tables as compressed binary values that are cheap to send between tasks."""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

_MAX_BUFFERED_PARTS = 4

_KeyedTable = tuple[Hashable, pa.Table]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_vectors(vectors: pa.Table) -> bytes:
    """Serialize a table to Parquet, where dictionary encoding stores each distinct weight once."""
    stream = pa.BufferOutputStream()
    pq.write_table(vectors, stream, compression="zstd", write_statistics=False)
    return stream.getvalue().to_pybytes()


def deserialize_vectors(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_vectors``."""
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def regrouped(
    pieces: Iterable[_KeyedTable], max_rows: int, max_entries: int
) -> Iterator[_KeyedTable]:
    """Rebatch each key's vectors, emitting a batch as soon as it reaches either limit.

    At most a few batches' worth of vectors stay buffered across all keys. Beyond that, the largest
    buffers are flushed early.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush(key: Hashable) -> _KeyedTable:
        del buffer_sizes[key]
        return key, pa.concat_tables(buffers.pop(key))

    for key, chunk in pieces:
        lengths = pc.list_value_length(chunk["features"]).to_numpy()
        row_sizes = np.maximum(lengths, math.ceil(max_entries / max_rows))
        while len(row_sizes):
            num_rows = (
                np.searchsorted(np.cumsum(row_sizes), max_entries - buffer_sizes[key])
                + 1
            )
            buffers[key].append(chunk[:num_rows])
            buffer_sizes[key] += row_sizes[:num_rows].sum()
            chunk = chunk[num_rows:]
            row_sizes = row_sizes[num_rows:]
            if buffer_sizes[key] >= max_entries:
                yield flush(key)
        while buffer_sizes.total() > _MAX_BUFFERED_PARTS * max_entries:
            yield flush(max(buffer_sizes, key=buffer_sizes.get))
    yield from map(flush, list(buffers))
