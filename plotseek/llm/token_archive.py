"""Store a tokenized corpus in entropy-coded blocks that can be decoded in parallel.

An archive is a directory. ``blocks`` holds one Parquet file per shard (a range of ascending ids),
with one row per block of whole documents: their ids and lengths, the rANS words, the checkpoints
and the checksums. ``manifest.json`` holds the frequency table shared by all blocks and the token
offset of each shard. The manifest is written last, so its presence marks the archive as complete.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from plotseek.files import Folder
from plotseek.llm.arrays import lengths_to_offsets
from plotseek.llm.frames import arrow_schema
from plotseek.llm.rans import Block, Coder, CorruptBlockError
from plotseek.llm.tokenization import Vocabulary, tokenize
from plotseek.workspace import materialize, short_lived_tables

_MANIFEST = "manifest.json"
_BLOCK_COLUMNS = (
    "shard int, first_token bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "header_crc32 bigint, n_tokens bigint, "
    "checkpoints array<struct<token: bigint, word: bigint, states: binary, crc32: bigint>>, "
    "words binary"
)
_DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Rows are large and already compressed. Small row groups keep reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_archive(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    shard_tokens: int = 2**24,
    block_tokens: int = 2**20,
    checkpoint_tokens: int = 2**18,
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them, sorted by id, to a new archive at ``path``.

    The frequency table is computed over the whole corpus. Shard, block and checkpoint sizes are
    approximate: documents are never split, so a very long one produces a larger block with more
    checkpoints.

    Each row is one document. Null or empty text is encoded as just the end id. Null ids sort first,
    and duplicate ids are ordered by a hash of their tokens. Other columns are not stored. Empty
    input produces an empty archive. Fails if ``path`` already contains an archive.
    """
    spark = docs.sparkSession
    typecode = vocabulary.typecode
    with short_lived_tables():
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        tokens = materialize(tokenize(texts, vocabulary))
        counts = _count_tokens(tokens, typecode, vocabulary.size)
        coder = Coder.from_counts(counts)
        num_shards = max(1, math.ceil(counts.sum() / shard_tokens))
        sorted_docs = tokens.repartitionByRange(num_shards, "doc_id", xxhash64("ids"))
        sorted_docs = sorted_docs.sortWithinPartitions("doc_id", xxhash64("ids"))
        sizes = block_tokens, checkpoint_tokens
        encode = partial(
            _encode_shard, coder, typecode, *sizes, arrow_schema(_BLOCK_COLUMNS)
        )
        blocks = sorted_docs.withColumn("shard", spark_partition_id())
        blocks = blocks.mapInArrow(encode, _BLOCK_COLUMNS)
        blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")
    shard_totals = dict(
        read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_sizes = [
        shard_totals.get(shard, 0) for shard in range(max(shard_totals, default=0) + 1)
    ]
    manifest = {
        "end_id": vocabulary.end_id,
        "frequencies": coder.frequencies.tolist(),
        "shard_starts": lengths_to_offsets(shard_sizes).tolist(),
    }
    Folder(spark, path).create_text(_MANIFEST, json.dumps(manifest))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the encoded blocks of an archive."""
    return spark.read.schema(_BLOCK_COLUMNS).parquet(f"{path}/blocks")


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive into (doc_id, start, n_tokens, ids) without a shuffle.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its tokens, including the
    end id, as little-endian unsigned 32-bit integers. Missing or corrupt blocks raise an error.
    """
    manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
    blocks = read_blocks(spark, path)
    shard_starts = np.array(manifest["shard_starts"])
    if (blocks.agg(F.sum("n_tokens")).first()[0] or 0) != shard_starts[-1]:
        raise CorruptBlockError(f"The blocks in {path} do not add up to its manifest.")
    coder = Coder(np.array(manifest["frequencies"]))
    decode = partial(
        _decode_blocks, coder, shard_starts, arrow_schema(_DOCUMENT_COLUMNS)
    )
    return blocks.mapInArrow(decode, _DOCUMENT_COLUMNS)


def _count_tokens(tokens: DataFrame, typecode: str, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits at most one row per id."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                np.add.at(
                    totals, np.frombuffer(ids.as_buffer(), typecode).astype(np.intp), 1
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition_tokens, "token bigint, n bigint"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token, count in partial_counts.groupBy("token").sum("n").collect():
        counts[token] = count
    return counts


def _header_checksum(block: dict) -> int:
    header = [block[name] for name in ("shard", "first_token", "doc_ids", "lengths")]
    return zlib.crc32(json.dumps(header).encode())


def _group_documents_by_block(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list]:
    documents, buffered_bytes = [], 0
    for batch in batches:
        for document in batch.to_struct_array():
            documents.append(document.as_py())
            buffered_bytes += len(documents[-1]["ids"])
            if buffered_bytes >= block_bytes:
                yield documents
                documents, buffered_bytes = [], 0
    if documents:
        yield documents


def _encode_shard(
    coder: Coder,
    typecode: str,
    block_tokens: int,
    checkpoint_tokens: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for documents in _group_documents_by_block(
        batches, block_tokens * np.dtype(typecode).itemsize
    ):
        tokens = [np.frombuffer(document["ids"], typecode) for document in documents]
        block = coder.encode(np.concatenate(tokens), checkpoint_tokens)
        row = asdict(block) | {
            "shard": documents[0]["shard"],
            "first_token": token_offset,
            "doc_ids": [document["doc_id"] for document in documents],
            "lengths": [len(ids) for ids in tokens],
        }
        yield pa.RecordBatch.from_pylist(
            [row | {"header_crc32": _header_checksum(row)}], schema
        )
        token_offset += block.n_tokens


def _decode_blocks(
    coder: Coder,
    shard_starts: np.ndarray,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (block.as_py() for block in batch.to_struct_array()):
            if _header_checksum(row) != row["header_crc32"]:
                raise CorruptBlockError(
                    "The checksum of a block's header does not match."
                )
            ids = coder.decode(Block(row["n_tokens"], row["checkpoints"], row["words"]))
            offsets = lengths_to_offsets(row["lengths"])[:-1]
            documents = {
                "doc_id": row["doc_ids"],
                "start": shard_starts[row["shard"]] + row["first_token"] + offsets,
                "n_tokens": row["lengths"],
                "ids": [
                    tokens.tobytes()
                    for tokens in np.split(ids.astype("<u4"), offsets[1:])
                ],
            }
            yield pa.record_batch(documents, schema=schema)
