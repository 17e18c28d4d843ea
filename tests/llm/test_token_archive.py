"""Tests for the rANS entropy coder and the token ID archive."""

import os
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from plotseek.llm import jobs
from plotseek.llm.rans import Coder, CorruptBlockError
from plotseek.llm.token_archive import (
    read_blocks,
    read_token_archive,
    write_token_archive,
)
from plotseek.llm.tokenization import Vocabulary
from tests.llm.support import (
    collect_by_key,
    add_conflicting_columns,
    documents,
    records,
    stored,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 12.5% <|endoftext|>x <|ENDOFTEXT|> don't, 'twas. A... b,. (c), d!!",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul é ́ J̌ a\xa0b c\x1cd\x85e 漢字 🙂\0",
    "x" * 3000,
    "many words, " * 30_000,
]


def get_tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(0, 70_000), max_size=1500), st.integers(1, 500))
def test_encode_decode_round_trip(values, checkpoint_tokens):
    token_ids = np.array(values, np.uint32)
    coder = Coder.from_counts(np.bincount(token_ids))
    assert coder.decode(coder.encode(token_ids, checkpoint_tokens)).tolist() == values


def test_encoded_size_is_near_entropy_and_spans_decode_independently():
    token_ids = np.minimum(np.random.default_rng(0).zipf(1.3, 300_001), 5000)
    counts = np.bincount(token_ids)
    coder = Coder.from_counts(counts)
    block = coder.encode(token_ids, 100_000)
    assert len(block.words) == pytest.approx(
        -np.log2(counts[token_ids] / len(token_ids)).sum() / 8, rel=0.02
    )

    # Deliberately corrupt the first span by zeroing its first four bytes.
    corrupted_block = replace(block, words=bytes(4) + block.words[4:])
    start, end = (checkpoint["token"] for checkpoint in block.checkpoints[1:3])
    assert np.array_equal(coder.decode_span(corrupted_block, 1), token_ids[start:end])
    for invalid_block in (corrupted_block, replace(block, words=block.words[:-400])):
        with pytest.raises(CorruptBlockError):
            coder.decode(invalid_block)


def test_single_symbol_encodes_to_empty_payload_and_unknown_ids_raise():
    coder = Coder.from_counts(np.array([0, 0, 9]))
    block = coder.encode(np.full(5000, 2), 1000)
    assert (block.words, set(coder.decode(block))) == (b"", {2})
    with pytest.raises(ValueError, match="no frequency"):
        coder.encode(np.array([1]), 1000)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-4, "a tie"),
        (-4, "a tie"),
        (-4, "other"),
    ]
    vocabulary = Vocabulary.load(
        get_tokenizer_path(name), 2, by_word=name == jobs.TOKENIZER_FILE
    )
    size_options = {
        "shard_tokens": 20_000,
        "block_tokens": 50,
        "checkpoint_tokens": 9000,
    }
    write_token_archive(
        add_conflicting_columns(documents(spark, rows)),
        vocabulary,
        str(tmp_path),
        **size_options,
    )

    archived = records(read_token_archive(spark, str(tmp_path)).orderBy("start"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    actual = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in archived
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row["doc_id"] for row in archived] == [
        None,
        -4,
        -4,
        -4,
        *range(len(EDGE_CASE_TEXTS)),
    ]
    end_offsets = np.cumsum([row["n_tokens"] for row in archived]).tolist()
    assert [row["start"] for row in archived] == [0, *end_offsets[:-1]]
    assert read_blocks(spark, str(tmp_path)).select("shard").distinct().count() > 1


def test_by_word_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load(get_tokenizer_path("byte_bpe_50k.json"), 2, by_word=True)


def test_detects_corrupted_and_missing_blocks(spark, tmp_path):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    path = str(tmp_path)
    write_token_archive(docs_df, Vocabulary.load(get_tokenizer_path(), 2), path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_archive(docs_df, Vocabulary.load(get_tokenizer_path(), 2), path)

    # Deliberately corrupt the archive: delete the shard, then rewrite it with the doc IDs swapped.
    (shard,) = tmp_path.glob("blocks/*.parquet")
    blocks = pq.read_table(shard)
    shard.unlink()
    with pytest.raises(CorruptBlockError):
        read_token_archive(spark, path)
    corrupted_blocks = blocks.drop_columns("doc_ids").append_column(
        "doc_ids", pa.array([[2, 1]])
    )
    pq.write_table(corrupted_blocks, tmp_path / "blocks" / "swapped.parquet")
    with pytest.raises(PythonException, match="checksum"):
        read_token_archive(spark, path).collect()


def test_empty_input(spark):
    assert jobs.archive_tokens(documents(spark, [])).collect() == []


def test_job_matches_full_text_tokenization(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = {}
    offset = 0
    for doc_id, text in sorted(stored(sample_dir, "documents", "doc_id", "text")):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id] = (
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        offset += len(token_ids)
    assert collect_by_key(jobs.token_archive(spark, sample_dir)) == expected
