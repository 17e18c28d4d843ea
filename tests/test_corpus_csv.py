"""Tests for CSV parsing. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest

from plotseek.sources.corpus_csv import (
    HEADER_FIELDS,
    read_export,
    read_records,
    rejected_files,
)
from plotseek.sources.tables import ParquetTables
from tests.awkward_tables import at
from tests.support import rows, make_input_df


def make_corpus_files_df(spark, texts):
    files = [(file_id, "500", at(0), text) for file_id, text in enumerate(texts)]
    return make_input_df(spark, "corpus_files", files)


def test_stdlib_csv_output_round_trips(spark):
    rng = random.Random(7)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "\xe9", "\N{OPEN BOOK}", "NA"]
    texts, expected = [], []
    for file_id in range(200):
        header = ["Title", "Text", *rng.sample(["Author", "Link", "ID", "Notes"], 2)]
        rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for record_number in range(1, rng.randrange(5)):
            fields = [
                "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in header
            ]
            record = dict(zip(header, fields))
            writer.writerow(record)
            values = [record.get(name) or None for name in HEADER_FIELDS]
            expected.append((file_id, record_number, "500", *values))
        texts.append(buffer.getvalue())
    assert rows(read_records(make_corpus_files_df(spark, texts))) == expected


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    text = 'she said "go",\n' * 200_000
    escaped = text.replace('"', '""')
    files = make_corpus_files_df(spark, [f'Title,Text\nLong,"{escaped}"'])
    assert rows(read_records(files), "title", "text") == [("Long", text)]


def test_rejected_files_include_reason(spark, awkward_dir):
    rejected = rejected_files(ParquetTables(spark, awkward_dir).read("corpus_files"))
    reasons = ["bad_header", "truncated", "truncated", "empty", "empty", "empty"]
    assert rows(rejected, "file_id", "reason") == list(enumerate(reasons, 4))


def test_read_export_maps_columns_by_header(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text('Text,Notes,Title\n"x ""q"", y\nz",dropped, A \n')
    assert rows(read_export(spark, str(path), "500")) == [
        ("500", " A ", None, None, None, None, 'x "q", y\nz')
    ]


def test_read_export_rejects_missing_text_column(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text("Title\nA\n")
    with pytest.raises(ValueError, match="Text"):
        read_export(spark, str(path), "500")
